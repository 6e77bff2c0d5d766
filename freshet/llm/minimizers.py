"""Minimizer prefilter that cheaply excludes most of a corpus from substring deduplication.

A window's minimizer is the smallest hash of its k-grams (Schleimer et al., "Winnowing", 2003).
Equal windows have equal minimizers, so a window with a unique minimizer is itself unique.
Adjacent windows usually share a minimizer, so one key covers about ten windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.llm.buffers import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    split_batches_by_bytes,
)
from freshet.llm.groups import ExactDuplicates
from freshet.llm.shared_keys import Batches, mark_shared_keys
from freshet.llm.staging import Staged

_STRETCH_BYTES = 1 << 16
_SLICE_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimizer of each sliding window of ``window`` bytes (at least 8)."""
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy())
    k = 8
    while k < _kgram_length(window):
        hashes = (hashes[:-k] ^ hashes[:-k] >> 29) * _ODD_MULTIPLIER + hashes[k:]
        k *= 2
    covered, n_kgrams = 1, window - k + 1
    while step := min(covered, n_kgrams - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def find_candidate_passages(copies: ExactDuplicates, window: int) -> DataFrame:
    """Return the passages of distinct texts whose windows may be duplicated.

    Each row has ``doc_id``, ``start``, ``content`` of bounded length, and ``likeness``: the
    passage's smallest minimizer, which overlapping passages tend to share.
    """
    spans = mark_shared_keys(
        copies.originals,
        partial(_emit_minimizer_runs, window),
        fields={"start": "int", "windows": "int"},
        n_keys=2 * copies.n_bytes // (window - _kgram_length(window) + 2),
        conclude=partial(_merge_adjacent_runs, window),
        schema="doc_id long, places array<struct<start:int, length:int>>",
        only_shared=True,
    )
    candidate_docs = copies.texts.join(Staged(spans, "suspect-places").rows, "doc_id")
    schema = "doc_id long, start int, content binary, likeness long"
    return candidate_docs.mapInArrow(partial(_extract_passages, window), schema)


def _kgram_length(window: int) -> int:
    """Return the k-gram length: 8 times a power of two, up to two thirds of the window."""
    return 8 << max(0, (window // 12).bit_length() - 1)


def _emit_minimizer_runs(window: int, batches: Batches) -> Batches:
    """Yield one record per run of windows sharing a minimizer.

    Texts are processed in chunks, so memory use does not grow with text length.
    """
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for chunk_start in range(0, len(data) - window + 1, _STRETCH_BYTES):
            keys = compute_minimizers(
                data[chunk_start : chunk_start + _STRETCH_BYTES + window - 1], window
            )
            row_indices = np.repeat(
                np.arange(len(batch)),
                np.diff(offsets.clip(chunk_start, chunk_start + len(keys))),
            )
            run_starts = find_run_starts(keys, row_indices)
            max_windows = (
                offsets[row_indices[run_starts] + 1]
                - (chunk_start + run_starts)
                - window
                + 1
            )
            n_windows = np.minimum(np.diff(run_starts, append=len(keys)), max_windows)
            run_starts = run_starts[n_windows > 0]
            n_windows = n_windows[n_windows > 0]
            yield pa.record_batch(
                {
                    "key": keys[run_starts],
                    "doc_id": doc_ids[row_indices[run_starts]],
                    "start": (
                        chunk_start + run_starts - offsets[row_indices[run_starts]]
                    ).astype(np.int32),
                    "windows": n_windows.astype(np.int32),
                }
            )


def _merge_adjacent_runs(window: int, runs: pa.Table) -> pa.Table:
    """Merge adjacent runs into passage spans, grouped by document."""
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_id, start, n_windows = (
        runs[name].to_numpy() for name in ("doc_id", "start", "windows")
    )
    first_runs = find_run_starts(
        doc_id, start - lengths_to_offsets(n_windows)[:-1], start // _STRETCH_BYTES
    )
    length = np.add.reduceat(n_windows, first_runs, dtype=np.int32) + (window - 1)
    spans = pa.StructArray.from_arrays([start[first_runs], length], ["start", "length"])
    doc_offsets = find_run_starts(doc_id[first_runs])
    spans_by_doc = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(first_runs)), spans
    )
    return pa.table({"doc_id": doc_id[first_runs[doc_offsets]], "places": spans_by_doc})


def _extract_passages(window: int, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
        start, length = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        spans = zip(offsets[row_indices] + start, length, strict=True)
        content = [data[pos : pos + n_bytes].tobytes() for pos, n_bytes in spans]
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": start,
            "content": content,
        }
        for passages in split_batches_by_bytes(
            [pa.record_batch(columns)], _STRETCH_BYTES, "content"
        ):
            yield passages.append_column(
                "likeness", _smallest_minimizers(passages["content"], window)
            )


def _smallest_minimizers(contents: pa.Array, window: int) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(contents)
    ranges = np.column_stack([offsets[:-1], offsets[1:] - window + 1]).ravel()[:-1]
    return np.minimum.reduceat(compute_minimizers(data, window), ranges)[::2].astype(
        np.int64
    )
