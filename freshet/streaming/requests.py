"""Streaming jobs that score and monitor incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.rain import risk_class
from freshet.models.packages import EventPackage, load_current_event_package
from freshet.models.scoring import with_flood_scores
from freshet.models.store import ModelStore
from freshet.operators.requests import accepted, rejected, deduplicate_requests
from freshet.stores.table import StoredTable, partition_by_month
from freshet.streaming.feeds import replay_table
from freshet.streaming.job import StreamJob, await_queries

_SCORE_SCHEMA = (
    "request_id bigint, posto string, gated boolean, probability double, band string"
)
_HOUR_SCHEMA = """
    request_date date, request_hour int, rule_class int, n_requests bigint, max_chuva_mm double"""


def start_quarantine(requests: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a query that appends deduplicated invalid requests to ``quarantine``."""
    return job.append("quarantine", deduplicate_requests(rejected(requests)))


def start_event_scores(
    requests: DataFrame, package: EventPackage, job: StreamJob
) -> StreamingQuery:
    """Start a query that appends flood predictions for deduplicated valid requests to ``scores``."""
    scored = with_flood_scores(accepted(deduplicate_requests(requests)), package)
    scores = scored.select("request_id", "posto", "gated", "probability", "band")
    return job.append("scores", scores)


def stream_event_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each valid incoming request exactly once with the current flood model."""
    package = load_current_event_package(
        ModelStore(spark, model_dir or data_dir).read("event_models")
    )
    job = StreamJob(spark, "stream_event_scores", out_dir, every)
    requests = replay_table(job, data_dir, "score_requests")
    await_queries(
        start_event_scores(requests, package, job), start_quarantine(requests, job)
    )
    return job.appended("scores", _SCORE_SCHEMA)


def hourly_counts_table(job: StreamJob) -> StoredTable:
    """Return the output table of :func:`start_hourly_request_risk`, keyed by hour and rule class."""
    key = ["request_date", "request_hour", "rule_class"]
    return StoredTable(
        job.spark,
        job.path("hours"),
        _HOUR_SCHEMA,
        key,
        partition_by_month("request_date"),
    )


def start_hourly_request_risk(requests: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a query that upserts valid request counts per UTC hour and rule class."""
    grouped = accepted(deduplicate_requests(requests)).groupBy(
        F.col("requested_at").cast("date").alias("request_date"),
        F.hour("requested_at").alias("request_hour"),
        risk_class(F.col("chuva_mm")).alias("rule_class"),
    )
    counts = grouped.agg(
        F.count("*").alias("n_requests"), F.max("chuva_mm").alias("max_chuva_mm")
    )
    return job.merge("hours", counts, hourly_counts_table(job).commit)


def stream_hourly_request_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Count incoming requests per hour and rule-based risk class to monitor developing storms."""
    job = StreamJob(spark, "stream_hourly_request_risk", out_dir, every)
    await_queries(
        start_hourly_request_risk(replay_table(job, data_dir, "score_requests"), job)
    )
    return hourly_counts_table(job).read()
