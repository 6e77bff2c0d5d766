"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With shingles sorted by
ascending document frequency, similar documents must share a shingle in their prefixes. Extending
the prefixes by ``k`` requires ``k`` more matches. Each document uses the prefix length with the
lowest estimated cost, and a pair is verified only if its prefix overlap meets the smaller of the
two required match counts.

Exact duplicates are joined once, and documents with too many unique shingles are pruned before
candidate generation. No filter introduces false negatives. Shingles are compared as 64-bit hashes.

A null text, or one without words, has no shingles and matches nothing. Rows with a null id are
dropped; for duplicate ids, the maximum text is used. Other columns are ignored, and empty input
produces empty output. The ``percent`` threshold is inclusive.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.buffers import (
    lengths_to_offsets,
    releases_memory,
    split_batches_by_bytes,
)
from freshet.llm.components import connected_components
from freshet.llm.expressions import expand_struct_once
from freshet.llm.groups import ExactDuplicates
from freshet.llm.shared_keys import Batches, mark_shared_keys
from freshet.llm.shingles import compute_shingle_sets
from freshet.llm.staging import Staged, stage_result
from freshet.llm.tables import texts_by_id
from freshet.operators.skew import HotKeys

_MAX_MATCHES = 6
_PARITY_WORDS = 8
_BYTES_PER_WORD = 6
_SLICE_BYTES = 1 << 20


@stage_result("duplicate-groups")
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component. Cost is roughly linear in the
    cluster size: each document is first compared with one centre document per prefix shingle, and
    further candidates are generated only between documents that are not yet connected.
    """
    index = PrefixIndex(docs, shingle_words, percent)
    seed_components = connected_components(
        index.verify(index.pairs_with_centres()).select("x", "y")
    )
    cross_edges = index.verify(index.pairs_across(seed_components)).select("x", "y")
    components = connected_components(
        cross_edges.union(seed_components)
    ).withColumnRenamed("node", "first_id")
    component_id = F.when(F.col("size") > 0, F.coalesce("component", "first_id"))
    return index.members(index.sizes.join(components, "first_id", "left")).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce(component_id, F.col("doc_id")).alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    Pairs have ``x`` < ``y``, ``n_common`` and ``n_union``, with each text identified by its
    smallest document id. The mapping has one row per document: ``doc_id`` and that ``first_id``.
    """
    index = PrefixIndex(docs, shingle_words, percent)
    empty_components = docs.sparkSession.createDataFrame(
        [], "node long, component long"
    )
    similar_pairs = index.verify(index.pairs_across(empty_components))
    return similar_pairs, index.members(index.sizes).select("doc_id", "first_id")


class PrefixIndex:
    """Staged shingle sets and prefixes for the distinct texts that could have a match."""

    def __init__(self, docs: DataFrame, shingle_words: int, percent: int):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )
        self._percent = percent
        self._copies = ExactDuplicates(texts_by_id(docs))
        counts = Staged(
            _count_shared_shingles(self._copies, shingle_words), "shingle-counts"
        ).rows
        self.sizes = counts.select(F.col("doc_id").alias("first_id"), "size")
        candidate_docs = counts.filter(
            100 * F.col("n_shared") >= percent * F.col("size")
        )
        candidate_docs = Staged(
            candidate_docs.select("doc_id"), "hopeful-ids"
        ).as_lookup()
        shingle_sets = self._copies.texts.join(
            candidate_docs, "doc_id", "left_semi"
        ).mapInArrow(
            partial(_emit_shingle_sets, shingle_words),
            "doc_id long, size long, tokens array<long>, parity array<long>",
        )
        self._sets = Staged(shingle_sets, "shingle-sets").rows
        tokens = self._sets.select("doc_id", F.explode("tokens").alias("token"))
        doc_freqs = Staged(
            tokens.groupBy("token").count().filter("count > 1"), "shingle-holders"
        )
        tokens_with_freq = HotKeys(doc_freqs.rows).join(
            tokens, doc_freqs.rows, ["token"], "doc_id"
        )
        self.prefixes = Staged(self._prefixes(tokens_with_freq), "prefixes").rows
        doc_freqs.discard()
        centre = F.min(F.struct("position", "doc_id", "size", "reach")).alias("centre")
        centres = (
            self._postings().groupBy("token").agg(centre, F.count("*").alias("count"))
        )
        self._centres = Staged(centres, "centres").rows
        self._hot_tokens = HotKeys(self._centres.drop("centre"))

    def pairs_with_centres(self) -> DataFrame:
        """Pair each posting with its shingle's centre: the document with fewest rarer shingles."""
        centres = _alias_pair_side(self._centres.select("token", "centre.*"), "y")
        candidates = self._hot_tokens.join(
            _alias_pair_side(self._postings(), "x"), centres, ["token"], "x"
        )
        return _distinct_pairs(candidates.filter(_passes_length_filter()))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that pass the prefix and positional filters.

        Each shingle's postings are aggregated by component. A document is joined to these
        summaries, then paired only with members of larger components that pass the length filter.
        """
        doc_components = components.withColumnRenamed("node", "doc_id")
        postings = self._postings(self.prefixes.join(doc_components, "doc_id", "left"))
        postings = postings.withColumn("component", F.coalesce("component", "doc_id"))
        summaries = postings.groupBy("token", "component").agg(
            F.count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        summaries = Staged(summaries, "component-postings").rows
        member_counts = summaries.drop("size", "reach")
        hot_keys = HotKeys(member_counts.withColumnRenamed("members", "count"))
        probes = hot_keys.join(
            postings, member_counts, ["token", "component"], "doc_id"
        )
        x_sort_key, y_sort_key = (
            F.array(f"{side}_members", f"{side}_component") for side in "xy"
        )
        matched = self._hot_tokens.join(
            _alias_pair_side(probes, "x"),
            _alias_pair_side(summaries, "y"),
            ["token"],
            "x",
        )
        matched = matched.filter(
            (x_sort_key < y_sort_key) & _passes_length_filter()
        ).drop("y_size", "y_reach")
        candidates = hot_keys.join(
            _alias_pair_side(postings, "y"), matched, ["token", "y_component"], "y"
        )
        return _distinct_pairs(
            candidates.filter(_passes_length_filter() & self._parities_agree())
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet both the required prefix overlap and the Jaccard threshold."""
        prefix_overlap = F.size(F.array_intersect("x_prefix", "y_prefix"))
        candidates = _look_up(pairs, self.prefixes).filter(
            self._parities_agree()
            & (prefix_overlap >= F.least("x_matches", "y_matches"))
        )
        n_common = F.size(F.array_intersect("x_tokens", "y_tokens")).cast("long")
        return (
            _look_up(candidates, self._sets)
            .select(
                "x",
                "y",
                "x_size",
                "y_size",
                expand_struct_once(F.struct(n_common.alias("n_common"))),
            )
            .withColumn(
                "n_union", F.col("x_size") + F.col("y_size") - F.col("n_common")
            )
            .filter(100 * F.col("n_common") >= self._percent * F.col("n_union"))
            .drop("x_size", "y_size")
        )

    def members(self, text_attrs: DataFrame) -> DataFrame:
        """Join each document to its text's row on ``first_id``; ``size`` is 0 if unmatched."""
        first_id = F.coalesce("first_id", "doc_id").alias("first_id")
        documents = self._copies.texts.join(
            self._copies.later.as_lookup(), "doc_id", "left"
        )
        joined = documents.select("doc_id", first_id).join(
            text_attrs, "first_id", "left"
        )
        return joined.fillna({"size": 0})

    def _prefixes(self, tokens_with_freq: DataFrame) -> DataFrame:
        """Choose each document's required ``matches`` and build the corresponding ``prefix``.

        Shingles unique to a document sort first and cannot match, so only their count is stored.
        With ``m`` required matches, each candidate accounts for ``m`` entries in the prefix's
        posting lists. This bounds the number of candidates, each of which costs a full set scan.
        """
        sorted_shingles = F.sort_array(
            F.collect_list(F.struct("count", "token"))
        ).alias("shared")
        size, shared = F.col("size"), F.col("shared")
        min_length = (F.size(shared) - _ceil_div(self._percent * size, 100) + 1).cast(
            "int"
        )

        def estimate_cost(matches: Column) -> Column:
            doc_freqs = F.slice(shared, 1, min_length + matches - 1)["count"]
            entries = F.aggregate(
                doc_freqs, F.lit(0.0), lambda acc, count: acc + count - 1
            )
            return F.struct(
                (entries + entries / matches * size).alias("cost"), matches.alias("m")
            )

        max_matches = F.least(F.lit(_MAX_MATCHES), F.size(shared) - min_length + 1)
        return (
            tokens_with_freq.groupBy("doc_id")
            .agg(sorted_shingles)
            .join(self._sets.drop("tokens"), "doc_id")
            .filter(min_length >= 1)
            .withColumn(
                "matches",
                F.array_min(
                    F.transform(F.sequence(F.lit(1), max_matches), estimate_cost)
                )["m"],
            )
            .withColumn(
                "prefix", F.slice(shared, 1, min_length + F.col("matches") - 1)["token"]
            )
            .withColumn("n_own", size - F.size(shared))
            .drop("shared")
        )

    def _postings(self, prefixes: DataFrame | None = None) -> DataFrame:
        """Return one posting per shingle that could be a similar pair's first common shingle.

        Only the shingles from ``position`` onward can then overlap, which limits the other
        document to at most ``reach`` shingles.
        """
        prefixes = self.prefixes if prefixes is None else prefixes
        size = F.col("size")
        position = F.col("n_own") + F.col("place")
        max_match_size = (
            F.floor((100 + self._percent) * (size - position) / self._percent) - size
        )
        return (
            prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
            .withColumns({"position": position, "reach": max_match_size})
            .filter(100 * F.col("reach") >= self._percent * size)
            .drop("prefix", "place", "n_own", "matches")
        )

    def _parities_agree(self) -> Column:
        """Build the bitmap filter: differing parity bits lower-bound the symmetric difference."""
        hamming_distance = sum(
            F.bit_count(F.col("x_parity")[word].bitwiseXOR(F.col("y_parity")[word]))
            for word in range(_PARITY_WORDS)
        )
        total_size = F.col("x_size") + F.col("y_size")
        return (100 + self._percent) * hamming_distance <= (
            100 - self._percent
        ) * total_size


def _count_shared_shingles(duplicates: ExactDuplicates, width: int) -> DataFrame:
    """Return each distinct text's ``size`` and an upper bound on its shared shingle count."""

    def emit_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            row_indices, hashes = compute_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {"key": hashes, "doc_id": batch["doc_id"].take(row_indices)}
            )

    def count_by_doc(shingles: pa.Table) -> pa.Table:
        grouped = shingles.group_by("doc_id", use_threads=False)
        totals = grouped.aggregate([("shared", "count"), ("shared", "sum")])
        names = ["doc_id", "size", "n_shared"]
        return totals.rename_columns(names).cast(
            pa.schema([(name, "int64") for name in names])
        )

    n_keys = duplicates.n_bytes // _BYTES_PER_WORD
    schema = "doc_id long, size long, n_shared long"
    return mark_shared_keys(
        duplicates.originals, emit_shingles, {}, n_keys, count_by_doc, schema
    )


@releases_memory
def _emit_shingle_sets(width: int, batches: Batches) -> Batches:
    """Yield shingle sets with a ``parity`` bit per hash bucket, set if its count is odd."""
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        row_indices, hashes = compute_shingle_sets(batch["text"], width)
        sizes = np.bincount(row_indices, minlength=len(batch))
        parity = np.zeros((len(batch), _PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(
            parity, (row_indices, (hashes >> 6) % _PARITY_WORDS), 1 << (hashes & 63)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "tokens": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), hashes.view(np.int64)
                ),
                "parity": list(parity.view(np.int64)),
            }
        )


def _alias_pair_side(df: DataFrame, side: str) -> DataFrame:
    """Rename columns for one side of a pair, e.g. ``doc_id`` to ``x``, ``size`` to ``x_size``."""
    aliases = {"doc_id": side, "token": "token"}
    return df.toDF(*(aliases.get(name, f"{side}_{name}") for name in df.columns))


def _look_up(pairs: DataFrame, doc_attrs: DataFrame) -> DataFrame:
    """Join both documents' attributes to each pair, without shuffling unreferenced rows."""
    pairs = Staged(pairs.select("x", "y"), "pairs").as_lookup()
    x_attrs = _alias_pair_side(doc_attrs, "x").join(pairs, "x", "left_semi")
    return pairs.join(_alias_pair_side(doc_attrs, "y"), "y").join(x_attrs, "x")


def _passes_length_filter() -> Column:
    return (F.col("x_size") <= F.col("y_reach")) & (F.col("y_size") <= F.col("x_reach"))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")
    )
    return ordered.filter(F.col("x") < F.col("y")).distinct()


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.ceil(dividend / divisor)
