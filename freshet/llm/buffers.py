"""NumPy views of Arrow batches for vectorized text processing."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Release unused Arrow memory when a task finishes; an idle worker would otherwise retain it."""

    @wraps(task)
    def wrapper(*args: object) -> Iterator:
        yield from task(*args)
        pa.default_memory_pool().release_unused()

    return wrapper


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of a non-null column."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes)
        for start, n_rows in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, n_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine small batches into non-empty tables of about ``target_rows`` rows."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            table = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            n_rows = 0
            yield table
    if n_rows:
        yield pa.Table.from_batches(buffered).combine_chunks()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Encode the non-empty strings in a list array as (row indices, codes, dictionary)."""
    flattened = pc.list_flatten(parts)
    is_non_empty = pc.greater(pc.binary_length(flattened), 0)
    encoded = pc.dictionary_encode(flattened.filter(is_non_empty))
    row_idx = pc.list_parent_indices(parts).filter(is_non_empty)
    return row_idx.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and encode the words; see :func:`dictionary_encode_parts`."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    mixed = values ^ values >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
