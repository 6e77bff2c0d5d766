"""Best-fit packing of whole documents into fixed-length sequences, with almost no padding.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are
hash-partitioned into shards of bounded size, each with the corpus's length distribution, and each
shard is packed with best-fit decreasing. At most one sequence per shard is left half empty.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.staging import Staged

_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


class OpenBins:
    """Open bins, indexed by free space in a segment tree.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, otherwise 0. An internal
    node holds the maximum of its children. Both operations are O(log capacity), regardless of the
    number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting (bin id, free space) for ``length``; return None if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def put(self, bin_id: int, free_space: int) -> None:
        """Add a bin to the index unless it is full."""
        if free_space:
            self._bins[free_space].append(bin_id)
            self._set_leaf(free_space, free_space)

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each length, using the best-fitting open bin or a new one."""
    bins, n_bins = OpenBins(capacity), 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit a capacity of {capacity}"
            )
        bin_id, free_space = bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins.put(bin_id, free_space - length)
        yield bin_id, capacity - free_space


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece.

    Takes the output of :func:`~freshet.llm.tokens.tokenize_into_pieces`. Only ``doc_id``, ``piece``
    and ``length`` are sent to the packing tasks; other columns are preserved, and existing
    placements are overwritten. Ties in length are broken by id, so the result does not depend on
    partitioning. Empty input produces empty output.
    """
    staged = Staged(pieces.drop("sequence_id", "offset"), "pieces")
    n_shards = max(1, math.ceil(staged.count / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bin_id, offset = np.array(
            list(best_fit(shard["length"].to_pylist(), capacity))
        ).T
        sequence_id = bin_id * n_shards + shard["shard"].to_numpy()
        placements = shard.select(["doc_id", "piece"]).append_column(
            "sequence_id", [sequence_id]
        )
        return placements.append_column("offset", [offset])

    shard_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard")
    shards = staged.rows.select("doc_id", "piece", "length", shard_id).groupBy("shard")
    return staged.rows.join(
        shards.applyInArrow(pack_shard, _PLACEMENT_SCHEMA), ["doc_id", "piece"]
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and ``pieces`` as attention boundaries."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), pieces.alias("pieces")
    )
