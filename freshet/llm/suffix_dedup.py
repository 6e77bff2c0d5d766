"""Deduplicate long substrings across documents by suffix sorting, keeping the earliest document's.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Sorting one
record per byte would shuffle a hundred times the corpus size, so identical texts are deduplicated
first and provably unique suffixes are pruned (``minimizers``). Prefix doubling then ranks the
remaining suffixes by their actual bytes to find the repeats (``prefix_doubling``).

Texts are compared as UTF-8 without normalization, and repeats within a document are preserved.
Null text is treated as empty. Rows with a null id are dropped; for duplicate ids, the
lexicographically greatest text is used. Other columns are ignored. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.expressions import let
from freshet.llm.groups import ExactDuplicates
from freshet.llm.minimizers import find_candidate_passages
from freshet.llm.prefix_doubling import repeated_spans
from freshet.llm.staging import Staged, stage_result
from freshet.llm.tables import texts_by_id


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (see :func:`find_repeats`), ``kept`` (the remaining
    bytes) and ``text`` (see :func:`remove_text_spans`).
    """
    texts = texts_by_id(docs)
    text = F.col("text")
    removed_spans = F.coalesce("removed", F.array())
    remaining_bytes = let(
        text.cast("binary"), lambda data: _remove_byte_spans(data, removed_spans)
    ).cast("binary")
    return texts.join(
        _compute_repeated_spans(texts, min_bytes), "doc_id", "left"
    ).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        remaining_bytes.alias("kept"),
        remove_text_spans(text, removed_spans).alias("text"),
    )


def find_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return the merged byte spans (``begin``, ``end``) per affected ``doc_id`` as ``removed``."""
    return _compute_repeated_spans(texts_by_id(docs), min_bytes)


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove byte spans from the text, including any UTF-8 characters they partially cover."""
    return let(
        text.cast("binary"),
        lambda data: _remove_byte_spans(data, _align_to_utf8_boundaries(data, spans)),
    )


@stage_result("removed-spans")
def _compute_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    duplicates = ExactDuplicates(texts)
    passages = Staged(find_candidate_passages(duplicates, min_bytes), "passages")
    passage_spans = repeated_spans(
        passages.rows.orderBy("likeness", "doc_id", "start"), min_bytes
    )
    passages.discard()
    full_doc_spans = duplicates.later.rows.filter(F.col("n_bytes") >= min_bytes)
    full_doc_spans = full_doc_spans.select("doc_id", F.lit(0), "n_bytes")
    bounds = {"begin": F.col("start"), "end": F.col("start") + F.col("length")}
    return _merge_spans(passage_spans.union(full_doc_spans).withColumns(bounds))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as a sorted array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("begin") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("removed"))
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as a string. The spans must be sorted."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["begin"], F.length(data)),
        lambda begin, end: F.substring(
            data, begin + 1, F.greatest(end - begin, F.lit(0))
        ),
    )
    return F.array_join(gaps.cast("array<string>"), "")


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand spans to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = (offset + direction * step for step in range(4))
        boundaries = (
            F.when(
                ~F.substring(data, position + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                ),
                position,
            )
            for position in candidates
        )
        return F.coalesce(*boundaries, offset)

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["begin"], -1).alias("begin"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )
