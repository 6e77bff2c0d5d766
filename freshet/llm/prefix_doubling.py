"""Find repeated windows in many byte strings by distributed prefix doubling.

Each position holds the rank of the ``width`` bytes that start there. Each step pairs that rank with
the one ``offset`` positions ahead and sorts the pairs across the cluster, which gives the ranks for
``width + offset`` bytes. A suffix is pruned as soon as its rank is unique, and iteration stops when
no suffixes remain or the window size is reached.

Like a map-side combine, the steps first run within each block, which resolves windows that occur in
an earlier document of the same block. A window is shuffled only for the first document in the block
that contains it, and only if its minimizer also occurs in another block. As a result, even a string
that appears in every document does not create a hot key.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.buffers import (
    coalesce_batches,
    releases_memory,
    find_run_starts,
    mix64,
)
from freshet.llm.minimizers import compute_minimizers
from freshet.llm.shared_keys import (
    Batches,
    mark_shared_keys,
    pack_by_bucket,
    packed_schema,
    unpack_records,
)
from freshet.llm.staging import Staged
from freshet.llm.suffix_blocks import (
    BLOCK_SCHEMA,
    UNIQUE_RANK,
    RankPairs,
    DoublingStep,
    current_ranks,
    doubling_steps,
    iter_rows,
    stage_blocks,
)
from freshet.runtime.session import shuffle_partitions, create_small_df

_POSITIONS_PER_MINIMIZER = 8
_PAIRS_PER_RANGE = 500_000
_MOST_RANGES = 50_000
_SAMPLES_PER_RANGE = 40

_SPAN_SCHEMA = "doc_id long, start int, length int"
_PAIR_FIELDS = dict(
    left="long",
    right="long",
    doc_id="long",
    several="boolean",
    block="long",
    slot="int",
)


def repeated_spans(strings: DataFrame, window: int) -> DataFrame:
    """Find spans covered by ``window``-byte substrings that also occur under a smaller ``doc_id``.

    Input rows have ``doc_id``, ``start`` and ``content``, which must be at least ``window`` bytes.
    The result has ``doc_id``, ``start`` and ``length``; spans may overlap. Placing similar strings
    in adjacent rows improves performance but does not affect the result.
    """
    blocks = stage_blocks(strings)
    marked_blocks = blocks.rows.join(
        _find_shared_minimizers(blocks, window), "block", "left"
    )
    local_spans = marked_blocks.mapInArrow(
        partial(_prefix_double_within_block, window), f"{_SPAN_SCHEMA}, content binary"
    )
    staged_spans = Staged(local_spans, "block-repeats").rows
    blocks.discard()
    is_resolved = F.col("content").isNull()
    cross_block_spans = _prefix_double_across_blocks(
        stage_blocks(staged_spans.where(~is_resolved)), window
    )
    return staged_spans.where(is_resolved).drop("content").union(cross_block_spans)


def _find_shared_minimizers(blocks: Staged, window: int) -> DataFrame:
    """Return, per block, the code (``number``) of each distinct minimizer shared with another."""

    def extract_keys(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            keys = _factorize_minimizers(block, window)[1]
            codes = np.arange(len(keys), dtype=np.int32)
            block_ids = np.full(len(keys), block["block"])
            yield pa.record_batch({"key": keys, "doc_id": block_ids, "number": codes})

    def pack_by_block(shared: pa.Table) -> pa.Table:
        return pack_by_bucket(
            "block", shared["doc_id"].to_numpy(), shared.select(["number"])
        )

    n_keys = (blocks.figures["n_tied"] or 0) // _POSITIONS_PER_MINIMIZER
    fields = {"number": "int"}
    schema = packed_schema("block", **fields)
    return mark_shared_keys(
        blocks.rows, extract_keys, fields, n_keys, pack_by_block, schema, True
    )


def _factorize_minimizers(block: dict, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each window that fits within its string, and the minimizer of each code."""
    string_ids = np.repeat(
        np.arange(len(block["lengths"]), dtype=np.int32), block["lengths"]
    )
    in_bounds = string_ids[: 1 - window] == string_ids[window - 1 :]
    keys = compute_minimizers(np.frombuffer(block["ranks"], np.uint8), window)[
        in_bounds
    ]
    run_starts = find_run_starts(keys)
    codes, uniques = pd.factorize(keys[run_starts])
    return np.repeat(codes, np.diff(run_starts, append=len(keys))), uniques


def _prefix_double_within_block(window: int, batches: Batches) -> Batches:
    """Yield spans repeated within each block, then unresolved spans with their ``content``."""
    for block in iter_rows(batches):
        ranks = content = block["ranks"]
        for step in doubling_steps(window):
            pairs = RankPairs(block | {"ranks": ranks}, step)
            ranks = pairs.next_ranks(np.arange(pairs.n_slots))
        is_repeated = pairs.first_docs()[pairs.slots] < pairs.doc_ids
        spans, _ = pairs.spans(is_repeated)
        yield spans.append_column("content", pa.nulls(len(spans), pa.binary()))
        has_shared_minimizer = np.isin(
            _factorize_minimizers(block, window)[0], block["number"] or []
        )
        spans, offsets = pairs.spans(has_shared_minimizer & ~is_repeated)
        substrings = (
            content[offset : offset + n]
            for offset, n in zip(offsets, spans["length"].to_numpy())
        )
        yield spans.append_column("content", pa.array(substrings, pa.binary()))


def _prefix_double_across_blocks(state: Staged, window: int) -> DataFrame:
    spark = state.rows.sparkSession
    for step in doubling_steps(window):
        prev_state = state
        n_tied = state.figures["n_tied"]
        if not n_tied:
            prev_state.discard()
            return create_small_df(spark, [], _SPAN_SCHEMA)
        results = _sort_pairs(prev_state.rows, step, n_tied).groupBy("block")
        cogrouped = prev_state.rows.groupBy("block").cogroup(results)
        if step.last:
            spans = cogrouped.applyInArrow(
                lambda x, y: _find_repeats(step, x, y), _SPAN_SCHEMA
            )
            state = Staged(spans, "repeated-spans")
        else:
            schema = f"block long, {BLOCK_SCHEMA}, n_tied long"
            ranked = cogrouped.applyInArrow(
                lambda x, y: _update_ranks(step, x, y), schema
            )
            state = Staged(ranked, "suffix-ranks", n_tied=F.sum("n_tied"))
        prev_state.discard()
    return state.rows


def _sort_pairs(blocks: DataFrame, step: DoublingStep, n_tied: int) -> DataFrame:
    """Sort the rank pairs of all blocks and return the results for tied pairs, packed by block.

    Uses a sample sort: packed pairs are shuffled into ranges of roughly equal size, and one task
    sorts and ranks each range. If ranges are still too large at the maximum range count, each is
    further hash-partitioned, which keeps equal pairs in the same partition.
    """
    n_tasks = max(
        shuffle_partitions(blocks.sparkSession), math.ceil(n_tied / _PAIRS_PER_RANGE)
    )
    n_subpartitions = math.ceil(n_tasks / _MOST_RANGES)
    bounds = _sample_range_bounds(
        blocks, step, n_tied, math.ceil(n_tasks / n_subpartitions)
    )

    @releases_memory
    def partition_by_range(batches: Batches) -> Batches:
        for pairs in coalesce_batches(
            _emit_rank_pairs(step, batches), _PAIRS_PER_RANGE
        ):
            hashes = mix64(np.add(pairs["left"], pairs["right"]).view(np.uint64))
            range_ids = np.searchsorted(bounds, _encode_sort_keys(pairs)).view(
                np.uint64
            )
            yield from pack_by_bucket(
                "range", range_ids * n_subpartitions + hashes % n_subpartitions, pairs
            ).to_batches()

    ranges = blocks.mapInArrow(
        partition_by_range, packed_schema("range", **_PAIR_FIELDS)
    ).groupBy("range")
    result_schema = packed_schema("block", slot="int", answer="long")
    return ranges.applyInArrow(
        lambda packed_pairs: _rerank(step, packed_pairs), result_schema
    )


def _sample_range_bounds(
    blocks: DataFrame, step: DoublingStep, n_tied: int, n_ranges: int
) -> np.ndarray:
    """Pick evenly spaced sort keys from a bounded sample. They affect partitioning, not results."""
    fraction = _SAMPLES_PER_RANGE * n_ranges / n_tied

    def sample_pairs(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            ranks = current_ranks(block, step)
            rng = np.random.default_rng(block["block"])
            positions = np.flatnonzero(rng.random(len(ranks) - step.offset) < fraction)
            left = ranks[positions]
            right = ranks[positions + step.offset]
            is_tied = (left != UNIQUE_RANK) & (right != UNIQUE_RANK)
            yield pa.record_batch({"left": left[is_tied], "right": right[is_tied]})

    sample = np.sort(
        _encode_sort_keys(
            blocks.mapInArrow(sample_pairs, "left long, right long").toArrow()
        )
    )
    return sample[:: max(1, len(sample) // n_ranges)]


def _encode_sort_keys(pairs: pa.Table) -> np.ndarray:
    """Encode rank pairs as order-preserving byte strings."""
    stacked = np.column_stack([pairs["left"].to_numpy(), pairs["right"].to_numpy()])
    return stacked.astype(">u8").view("S16").ravel()


def _emit_rank_pairs(step: DoublingStep, batches: Batches) -> Batches:
    """Yield each block's distinct pairs with their first document and a multi-document flag."""
    for block in iter_rows(batches):
        pairs = RankPairs(block, step)
        first_docs = pairs.first_docs()
        slot_positions = np.zeros(pairs.n_slots, np.intp)
        in_multiple_docs = np.zeros(pairs.n_slots, bool)
        slot_positions[pairs.slots] = pairs.positions
        in_multiple_docs[pairs.slots[pairs.doc_ids != first_docs[pairs.slots]]] = True
        yield pa.record_batch(
            {
                "left": pairs.ranks[slot_positions],
                "right": pairs.ranks[slot_positions + step.offset],
                "doc_id": first_docs,
                "several": in_multiple_docs,
                "block": np.full(pairs.n_slots, block["block"]),
                "slot": np.arange(pairs.n_slots, dtype=np.int32),
            }
        )


def _rerank(step: DoublingStep, packed_pairs: pa.Table) -> pa.Table:
    """Sort a range and give equal pairs the same rank, or their minimum doc id in the last step.

    Pairs that occur in only one document are treated as unique and omitted.
    """
    pairs = unpack_records(packed_pairs)
    pairs = pairs.take(
        np.lexsort([pairs["right"].to_numpy(), pairs["left"].to_numpy()])
    )
    left, right, doc_id = (
        pairs[name].to_numpy() for name in ("left", "right", "doc_id")
    )
    run_starts = find_run_starts(left, right)
    run_ids = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(pairs))
    )
    values = np.minimum.reduceat(doc_id, run_starts)[run_ids]
    should_emit = (doc_id != values) | pairs["several"].to_numpy()
    if not step.last:
        values = packed_pairs["range"][0].as_py() << 32 | run_ids
        should_emit = np.logical_or.reduceat(should_emit, run_starts)[run_ids]
    results = pa.table({"slot": pairs["slot"], "answer": values}).filter(should_emit)
    return pack_by_bucket("block", pairs["block"].to_numpy()[should_emit], results)


def _scatter_results_by_slot(
    pairs: RankPairs, packed_results: pa.Table, fill_value: int
) -> np.ndarray:
    values = np.full(pairs.n_slots, fill_value)
    if len(packed_results):
        results = unpack_records(packed_results)
        values[results["slot"].to_numpy()] = results["answer"].to_numpy()
    return values


def _update_ranks(
    step: DoublingStep, state: pa.Table, packed_results: pa.Table
) -> pa.Table:
    pairs = RankPairs(state.to_pylist()[0], step)
    ranks = pairs.next_ranks(
        _scatter_results_by_slot(pairs, packed_results, UNIQUE_RANK)
    )
    n_tied = np.count_nonzero(ranks != UNIQUE_RANK)
    metadata = state.select(["block", "doc_ids", "starts", "lengths"])
    ranked = metadata.append_column("ranks", [[ranks.tobytes()]]).append_column(
        "n_tied", [[n_tied]]
    )
    return ranked.filter([n_tied > 0])


def _find_repeats(
    step: DoublingStep, state: pa.Table, packed_results: pa.Table
) -> pa.Table:
    pairs = RankPairs(state.to_pylist()[0], step)
    first_docs = _scatter_results_by_slot(pairs, packed_results, np.iinfo(np.int64).max)
    return pa.table(pairs.spans(first_docs[pairs.slots] < pairs.doc_ids)[0])
