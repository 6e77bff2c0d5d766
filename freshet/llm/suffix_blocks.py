"""Blocks of concatenated byte strings, sized so one task can hold a rank for every position."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.buffers import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    split_batches_by_bytes,
)
from freshet.llm.shared_keys import Batches
from freshet.llm.staging import Staged

# A suffix's initial rank is its first seven bytes, interpreted as an integer.
SEED_WIDTH_BYTES = 7
UNIQUE_RANK = -1

# ``ranks`` holds the raw bytes until the first doubling step replaces them with 64-bit ranks.
BLOCK_SCHEMA = (
    "doc_ids array<long>, starts array<int>, lengths array<int>, ranks binary"
)

_BLOCK_BYTES = 128 << 10


class DoublingStep(NamedTuple):
    """A step that pairs each rank of ``width`` bytes with the rank ``offset`` positions ahead."""

    width: int
    offset: int
    last: bool


def doubling_steps(window: int) -> Iterator[DoublingStep]:
    """Yield steps that double the width, from the seed width up to exactly ``window`` bytes."""
    width = SEED_WIDTH_BYTES
    while offset := min(width, window - width):
        yield DoublingStep(width, offset, width + offset == window)
        width += offset


def stage_blocks(strings: DataFrame) -> Staged:
    """Stage adjacent rows of ``doc_id``, ``start`` and ``content`` as blocks with unique ids."""
    blocks = strings.select("doc_id", "start", "content").mapInArrow(
        _build_blocks, BLOCK_SCHEMA
    )
    blocks_with_ids = blocks.select(F.monotonically_increasing_id().alias("block"), "*")
    return Staged(blocks_with_ids, "suffix-blocks", n_tied=F.sum(F.length("ranks")))


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row (block) as a dict, converting one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def current_ranks(block: dict, step: DoublingStep) -> np.ndarray:
    """Return the rank at each position in the block at the start of ``step``."""
    buffer = block["ranks"]
    if step.width > SEED_WIDTH_BYTES:
        return np.frombuffer(buffer, np.int64)
    prefixes_u64 = np.ndarray(len(buffer), ">u8", buffer + bytes(7), strides=(1,))
    return (prefixes_u64 >> 8 * (8 - SEED_WIDTH_BYTES)).view(np.int64)


class RankPairs:
    """A block's rank pairs for one doubling step.

    ``positions`` holds the offsets where a pair fits within its string and neither rank is unique.
    For each position, ``slots`` holds the index of its distinct pair and ``doc_ids`` its document.
    """

    def __init__(self, block: dict, step: DoublingStep):
        self._block = block
        self._width = step.width + step.offset
        self.ranks = current_ranks(block, step)
        string_ids = np.repeat(
            np.arange(len(block["lengths"]), dtype=np.int32), block["lengths"]
        )
        in_bounds = string_ids[: 1 - self._width] == string_ids[self._width - 1 :]
        is_tied = self.ranks != UNIQUE_RANK
        self.positions = np.flatnonzero(
            in_bounds
            & is_tied[: len(in_bounds)]
            & is_tied[step.offset :][: len(in_bounds)]
        )
        self._strings = string_ids[self.positions]
        self.doc_ids = np.array(block["doc_ids"])[self._strings]
        rank_codes = (
            self.ranks if self.ranks.max() < 2**31 else _factorize(self.ranks)[0]
        )
        pairs = (
            rank_codes[self.positions] << 32 | rank_codes[self.positions + step.offset]
        )
        self.slots, self.n_slots = _factorize(pairs)

    def first_docs(self) -> np.ndarray:
        """Return the minimum ``doc_id`` for each slot in this block."""
        min_doc_ids = np.full(self.n_slots, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, self.slots, self.doc_ids)
        return min_doc_ids

    def next_ranks(self, slot_ranks: np.ndarray) -> np.ndarray:
        """Return the block's ranks for the next step, given the rank of each distinct pair."""
        ranks = np.full(len(self.ranks), UNIQUE_RANK)
        ranks[self.positions] = slot_ranks[self.slots]
        return ranks

    def spans(self, chosen: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Merge consecutive pairs selected by the ``chosen`` mask into spans.

        Returns the spans (``doc_id``, ``start``, ``length``) and their start offsets in the block.
        """
        positions = self.positions[chosen]
        string_ids = self._strings[chosen]
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        block_to_doc_offsets = (
            np.array(self._block["starts"])
            - lengths_to_offsets(self._block["lengths"])[:-1]
        )
        spans = {
            "doc_id": self.doc_ids[chosen][run_starts],
            "start": (
                positions[run_starts] + block_to_doc_offsets[string_ids[run_starts]]
            ).astype(np.int32),
            "length": (
                np.diff(run_starts, append=len(positions)) + self._width - 1
            ).astype(np.int32),
        }
        return pa.record_batch(spans), positions[run_starts]


def _build_blocks(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, _BLOCK_BYTES, "content"):
        yield pa.record_batch(
            {
                "doc_ids": [batch["doc_id"].to_numpy()],
                "starts": [batch["start"].to_numpy()],
                "lengths": [
                    pc.binary_length(batch["content"]).to_numpy().astype(np.int32)
                ],
                "ranks": [get_bytes_and_offsets(batch["content"])[0].tobytes()],
            }
        )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    codes, uniques = pd.factorize(mix64(values.view(np.uint64)))
    return codes, len(uniques)
