"""Jobs that run the corpus operators on a data directory's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.decontamination import flag_contaminated
from freshet.llm.html_extraction import extract_main_text
from freshet.llm.jaccard_join import near_duplicate_groups
from freshet.llm.packing import pack_pieces
from freshet.llm.preferences import format_preferences
from freshet.llm.quality_classifier import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from freshet.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
)
from freshet.llm.staging import Staged
from freshet.llm.suffix_dedup import remove_repeats
from freshet.llm.tables import read_table_parallel, read_table
from freshet.llm.tokens import tokenize_into_pieces
from freshet.llm.url_filter import Rule, classify_urls, train_url_model
from freshet.llm.warc import assemble_captures, read_records, write_archives
from freshet.operators.skew import HotKeys
from freshet.runtime.output import JobOutput

DEFAULT_URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def url_verdicts(spark: SparkSession, data_dir: str, labels_dir: str) -> DataFrame:
    """Allow or block each page's URL, training on a Parquet table of ``url`` and ``verdict``."""
    model = train_url_model(spark.read.parquet(labels_dir))
    return classify_urls(read_table(spark, data_dir, "pages"), DEFAULT_URL_RULES, model)


def preference_texts(spark: SparkSession, pairs_dir: str) -> DataFrame:
    """Render a Parquet table of chosen and rejected conversations as prompts and completions."""
    return format_preferences(spark.read.parquet(pairs_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    texts = extract_main_text(read_table_parallel(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new ``archives`` directory and return a manifest."""
    archive_dir = JobOutput(spark, "archived_pages", out_dir).path("archives")
    write_archives(read_table_parallel(spark, data_dir, "pages"), archive_dir)
    fields = F.map_from_entries(F.flatten("metadata.fields"))
    manifest = assemble_captures(
        read_records(spark, archive_dir, keep_payloads=False)
    ).select(
        "capture_id",
        fields["page-id"].cast("long").alias("page_id"),
        "content.payload_bytes",
        "content.payload_digest",
        "response.record_type",
        F.coalesce("response.refers_to", "capture_id").alias("original"),
    )
    captures = Staged(manifest, "captures").rows
    originals = captures.select("capture_id", "page_id").toDF("original", "refers_to")
    is_revisit = F.col("record_type") == "revisit"
    hot_keys = HotKeys(captures.filter(is_revisit).groupBy("original").count())
    resolved = hot_keys.join(
        captures, originals, ["original"], "page_id", keep_unmatched=True
    )
    resolved = resolved.withColumn("refers_to", F.when(is_revisit, F.col("refers_to")))
    return resolved.drop("capture_id", "original")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_table_parallel(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove substrings seen in earlier documents; return counts and a hash of what remains."""
    deduped = remove_repeats(
        read_table_parallel(spark, data_dir, "documents"), min_bytes
    )
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["begin"]
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Group documents into connected components of near-duplicates."""
    return near_duplicate_groups(
        read_table_parallel(spark, data_dir, "documents"), shingle_words, percent
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER_FILE,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into training sequences; return each piece's placement and token checksum."""
    docs = read_table_parallel(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, tokenizer, capacity, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the quality rules on each document and apply the current policy.

    Writes the ``ledger`` and ``ablations`` tables. ``base_failed`` is the base policy's verdict.
    """
    output = JobOutput(spark, "rule_verdicts", out_dir)
    rule_results = output.table(
        "ledger", evaluate_rules(read_table_parallel(spark, data_dir, "documents"))
    )
    output.table("ablations", compute_rule_ablations(rule_results))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (~BASE_POLICY.keeps(F.col("failures"))).alias("base_failed")
    return apply_policy(rule_results).select(
        "doc_id", *metric_cols, base_failed, "kept", "failures"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a tree model trained without the 20% holdout labels."""
    docs = read_table_parallel(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = train_and_score_quality(docs, labels)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute statistics once, train on the non-holdout labels, and score all documents."""
    statistics = Staged(compute_document_statistics(docs), "document-statistics").rows
    return score_quality(
        statistics, train_quality_model(statistics, labels.filter(~_is_held_out()))
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
