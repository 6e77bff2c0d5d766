"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Item-length windows are fingerprinted with a weighted SimHash. Multi-index hashing (Norouzi et al.,
2012) finds every item of that length whose fingerprint is within a Hamming radius, and candidates
are verified by the exact weighted Jaccard similarity of their shingles. Windows with too few
benchmark shingles to pass verification are pruned before fingerprinting, which does not affect the
result. Only built-in Spark functions are used.

Words are lowercased runs of letters, marks and digits. A document or item whose text is null or
shorter than one shingle never matches. Rows with a null id are dropped, and duplicate ids keep the
text that sorts last. Other columns are ignored, and either table may be empty.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.expressions import (
    inclusive_range,
    let,
    expand_struct_once,
    extract_words,
)
from freshet.llm.staging import Staged, stage_result
from freshet.llm.tables import deduplicate_by_id, texts_by_id

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_FINGERPRINT_BITS = 64
_WINDOW_KEY = ["doc_id", "start", "size"]


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: minimum ``percent`` similarity and maximum Hamming ``radius`` (of 64 bits)."""

    shingle_words: int = 5
    percent: int = 80
    radius: int = 14
    blocks: int = 5


def find_matches(
    docs: DataFrame, benchmark: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window for each matching document and item pair.

    The columns are ``doc_id``, ``item_id``, ``similarity``, ``start`` (zero-based word offset),
    ``n_words`` and the Hamming ``distance``. Similarity ties go to the earliest window.
    """
    return _find_best_matches(texts_by_id(docs), benchmark, how)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and maximum ``similarity`` per document."""
    texts = texts_by_id(docs)
    matches_by_doc = _find_best_matches(texts, benchmark, how).groupBy("doc_id")
    match_stats = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    with_stats = texts.join(match_stats, "doc_id", "left").fillna(
        0, ["n_items", "similarity"]
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return with_stats.select("doc_id", contaminated, "n_items", "similarity")


def simhash(token_col: str, weight_col: str) -> Column:
    """Aggregate tokens into a SimHash: each bit is the weighted majority of that bit in the tokens."""
    votes = (
        F.expr(f"sum({weight_col} * (2 * getbit({token_col}, {bit}) - 1))")
        for bit in range(_FINGERPRINT_BITS)
    )
    return F.aggregate(
        F.reverse(F.array(*votes)),
        F.lit(0).cast("long"),
        lambda acc, vote: F.shiftleft(acc, 1).bitwiseOR((vote > 0).cast("long")),
    )


def join_by_hamming_distance(
    probes: DataFrame, indexed: DataFrame, how: MatchConfig
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` differs in at most ``how.radius`` bits.

    Such fingerprints differ in at most ``radius // blocks`` bits in at least one block. The indexed
    side enumerates all those block variants, so an equi-join has no false negatives. Each pair is
    emitted once, for its first matching block, along with its ``distance``.
    """
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, how.blocks))
        for block in range(how.blocks)
    ]
    mask_array = _to_signed_long_array(block_masks)
    block_radius = how.radius // how.blocks
    flip_masks = F.array(
        *(
            _to_signed_long_array(_enumerate_submasks(mask, block_radius))
            for mask in block_masks
        )
    )

    def explode_blocks(df: DataFrame) -> DataFrame:
        blocks = F.transform(mask_array, F.col("fingerprint").bitwiseAND)
        return df.select("*", F.posexplode(blocks).alias("block", "bits"))

    variants = (
        explode_blocks(indexed)
        .withColumn("flip", F.explode(flip_masks[F.col("block")]))
        .withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip")))
        .withColumnRenamed("fingerprint", "indexed")
    )
    index = Staged(variants.drop("flip"), "hamming-index")
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    block_matches = F.transform(
        mask_array, lambda mask: F.bit_count(diff_bits.bitwiseAND(mask)) <= block_radius
    )
    return (
        explode_blocks(probes)
        .join(index.as_lookup(), ["size", "block", "bits"])
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(F.col("distance") <= how.radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
        .drop("block", "bits", "indexed")
    )


class _BenchmarkIndex:
    """Weighted shingles and fingerprints of the items. ``size`` counts shingles, with duplicates.

    Shingles are IDF-weighted across items. An unseen shingle is weighted as if it were in one item.
    """

    def __init__(self, benchmark: DataFrame, how: MatchConfig):
        items = deduplicate_by_id(benchmark.select("item_id", "text"))
        item_shingles = items.select("item_id", _shingle_array(how))
        distinct_shingles = item_shingles.select(
            "item_id",
            F.size("shingles").alias("size"),
            F.explode(F.array_distinct("shingles")).alias("shingle"),
        )
        self.shingles = Staged(
            distinct_shingles.withColumn("token", F.xxhash64("shingle")), "items"
        ).rows
        self._n_items = self.shingles.select("item_id").distinct().count()
        self._holders = Staged(
            self.shingles.groupBy("token").count(), "item-shingle-counts"
        )
        weighted_by_item = self.weigh(self.shingles).groupBy("item_id", "size")
        self.items = Staged(
            weighted_by_item.agg(
                simhash("token", "weight").alias("fingerprint"),
                F.sum("weight").alias("item_weight"),
                F.ceil(how.percent * F.sum("weight") / (100 * F.max("weight"))).alias(
                    "needed"
                ),
            ),
            "item-fingerprints",
        ).rows

    def weigh(self, tokens: DataFrame) -> DataFrame:
        """Add the integer IDF ``weight`` of each ``token``."""
        idf = F.log1p(self._n_items / F.coalesce("count", F.lit(1)))
        with_counts = tokens.join(self._holders.as_lookup(), "token", "left")
        return with_counts.withColumn("weight", F.round(100 * idf).cast("long")).drop(
            "count"
        )

    def sizes_by_token(self) -> DataFrame:
        """Return the minimum hits ``needed`` for a match, per ``token`` and item ``size``."""
        with_min_hits = self.shingles.join(
            self.items.select("item_id", "needed"), "item_id"
        )
        min_hits = with_min_hits.groupBy("token", "size").agg(
            F.min("needed").cast("int").alias("needed")
        )
        return Staged(min_hits, "item-sizes").as_lookup()


@stage_result("matches")
def _find_best_matches(
    texts: DataFrame, benchmark: DataFrame, how: MatchConfig
) -> DataFrame:
    index = _BenchmarkIndex(benchmark, how)
    candidate_windows = _find_candidate_windows(texts, index.sizes_by_token(), how)
    window_starts = Staged(
        candidate_windows, "window-starts", n_windows=F.sum(F.size("windows"))
    )
    window_shingles = _explode_window_shingles(
        texts, window_starts.as_lookup("n_windows"), how
    )
    weighted_shingles = Staged(index.weigh(window_shingles), "window-shingles")
    windows = weighted_shingles.rows.groupBy(*_WINDOW_KEY).agg(
        simhash("token", "weight").alias("fingerprint"),
        F.sum("weight").alias("window_weight"),
    )
    candidates = join_by_hamming_distance(windows, index.items, how)
    intersection = F.sum("weight")
    union = F.first(F.col("window_weight") + F.col("item_weight")) - intersection
    is_similar = 100 * intersection >= how.percent * union
    verified = (
        candidates.join(weighted_shingles.rows, _WINDOW_KEY)
        .join(index.shingles, ["item_id", "shingle"], "left_semi")
        .groupBy(*_WINDOW_KEY, "item_id", "distance")
        .agg((intersection / union).alias("similarity"), is_similar.alias("similar"))
        .filter("similar")
        .withColumn("n_words", F.col("size") + how.shingle_words - 1)
    )
    window = F.struct("similarity", "start", "n_words", "distance")
    best_window = F.max_by(window, F.struct("similarity", -F.col("start"))).alias(
        "best"
    )
    return (
        verified.groupBy("doc_id", "item_id")
        .agg(best_window)
        .select("doc_id", "item_id", "best.*")
    )


def _find_candidate_windows(
    texts: DataFrame, sizes_by_token: DataFrame, how: MatchConfig
) -> DataFrame:
    """Return each document's ``windows`` that share enough shingles with items of the same size.

    Each window is generated once, from its first hit: it must start after the previous hit, and
    late enough to include the last required hit.
    """
    hits = (
        texts.select("doc_id", _shingle_array(how))
        .withColumn("n_shingles", F.size("shingles"))
        .select(
            "doc_id", "n_shingles", F.posexplode("shingles").alias("place", "shingle")
        )
        .withColumn("token", F.xxhash64("shingle"))
        .join(sizes_by_token, "token")
        .groupBy("doc_id", "n_shingles", "size")
        .agg(
            F.sort_array(F.collect_list("place")).alias("places"),
            F.min("needed").alias("needed"),
        )
        .select(expand_struct_once(F.struct("*")))
    )
    positions, size = F.col("places"), F.col("size")

    def get_window_starts(position: Column, i: Column) -> Column:
        last_required_hit = F.get(positions, i + F.col("needed") - 1)
        earliest = F.greatest(
            last_required_hit - size + 1, F.get(positions, i - 1) + 1, F.lit(0)
        )
        latest = F.least(position, F.greatest(F.col("n_shingles") - size, F.lit(0)))
        return inclusive_range(earliest, F.when(last_required_hit.isNotNull(), latest))

    start = F.explode(F.flatten(F.transform(positions, get_window_starts))).alias(
        "start"
    )
    windows = hits.select("doc_id", "size", start).groupBy("doc_id")
    return windows.agg(F.collect_list(F.struct("start", "size")).alias("windows"))


def _explode_window_shingles(
    texts: DataFrame, window_starts: DataFrame, how: MatchConfig
) -> DataFrame:
    """Return one row per distinct shingle in each window."""

    def add_shingles(window: Column) -> Column:
        window_shingles = F.slice("shingles", window["start"] + 1, window["size"])
        return window.withField("inside", F.array_distinct(window_shingles))

    return (
        texts.join(window_starts, "doc_id")
        .select("doc_id", "windows", _shingle_array(how))
        .select("doc_id", F.inline(F.transform("windows", add_shingles)))
        .select(*_WINDOW_KEY, F.explode("inside").alias("shingle"))
        .withColumn("token", F.xxhash64("shingle"))
    )


def _shingle_array(how: MatchConfig) -> Column:
    """Build the ``shingles`` column: the word shingles of ``text``, in order."""

    def build_shingles(words: Column) -> Column:
        starts = inclusive_range(F.lit(1), F.size(words) - how.shingle_words + 1)
        return F.transform(
            starts,
            lambda start: F.concat_ws(" ", F.slice(words, start, how.shingle_words)),
        )

    return expand_struct_once(
        F.struct(
            let(extract_words(F.lower("text"), _WORD_PATTERN), build_shingles).alias(
                "shingles"
            )
        )
    )


def _enumerate_submasks(mask: int, max_bits: int) -> list[int]:
    """Return all submasks of ``mask`` with at most ``max_bits`` bits set."""
    bits = [1 << bit for bit in range(_FINGERPRINT_BITS) if mask >> bit & 1]
    return [
        sum(subset)
        for n_bits in range(max_bits + 1)
        for subset in combinations(bits, n_bits)
    ]


def _to_signed_long_array(unsigned: list[int]) -> Column:
    signed = (
        value - (value >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)
        for value in unsigned
    )
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")
