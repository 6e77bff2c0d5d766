"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``labels`` and ``benchmark``. All stages but the last return the ``documents`` schema.

Every stage treats null text as empty and passes through nulls in other columns. Rows with a null
id are dropped, and duplicate ids are resolved by keeping the row whose text sorts last. Extra
columns are dropped regardless of name. Texts are never truncated; empty input gives empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.decontamination import find_matches
from freshet.llm.jaccard_join import near_duplicate_groups
from freshet.llm.jobs import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    train_and_score_quality,
)
from freshet.llm.packing import pack_pieces
from freshet.llm.staging import Staged, stage_with_cleanup
from freshet.llm.suffix_dedup import remove_text_spans, find_repeats
from freshet.llm.tables import deduplicate_by_id, read_table_parallel, read_table
from freshet.llm.tokens import tokenize_into_pieces


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = _select_unique_documents(docs)
    scores = train_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, scores.filter(F.col("predicted") == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard on five-word shingles)."""
    docs = _select_unique_documents(docs)
    clusters = near_duplicate_groups(docs, shingle_words=5, percent=80)
    return _exclude_documents(
        docs, clusters.filter(F.col("component_id") != F.col("doc_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; drop documents this empties."""
    docs = _select_unique_documents(docs)
    with_spans = docs.join(find_repeats(docs, min_bytes=50), "doc_id", "left")
    is_unchanged = F.col("removed").isNull()
    text = F.when(is_unchanged, F.col("text")).otherwise(
        remove_text_spans(F.col("text"), F.col("removed"))
    )
    return (
        with_spans.withColumn("text", text)
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .filter(is_unchanged | (F.col("text") != ""))
        .drop("removed")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    docs = _select_unique_documents(docs)
    return _exclude_documents(
        docs, find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ids and sequence position."""
    pieces = tokenize_into_pieces(
        docs, TOKENIZER_FILE, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet that the next stage reads."""
    docs = read_table_parallel(spark, sf_dir, "documents")
    staged = None
    for name, stage in STAGES:
        previous = staged
        staged = stage_with_cleanup(partial(stage, spark, docs, sf_dir), name)
        docs = staged.rows
        if previous:
            previous.discard()
    return docs


def _select_unique_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select("doc_id", "text", "lang", "source", "n_chars"))


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Ids are staged first so their count decides broadcast vs. shuffle."""
    excluded_ids = Staged(excluded.select("doc_id"), "dropped-ids")
    return docs.join(excluded_ids.as_lookup(), "doc_id", "left_anti")
