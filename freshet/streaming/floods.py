"""Streaming flood counts and labels from late, duplicate or revised reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freshet.operators.districts import DistrictMatcher, with_report_date
from freshet.operators.labels import DISTRICT_DAY_KEY, placed_readings
from freshet.operators.readings import pack_days
from freshet.runtime.workspace import cached
from freshet.sources.tables import read_table
from freshet.stores.labels import LabelStore
from freshet.stores.reports import DayCounts, RevisedDayCounts
from freshet.streaming.feeds import replay_table
from freshet.streaming.job import StreamJob, await_queries

_SHEET_COLUMNS = ["sheet_id", "posto", "ano", "mes", "cells"]
_REPORT_DETAIL_COLUMNS = ["logradouro", "descricao", "geom"]


def start_district_daily_events(
    reports: DataFrame, count_store: RevisedDayCounts, job: StreamJob
) -> StreamingQuery:
    """Start a query that merges a stream of reports into ``count_store``."""
    projected = reports.select(
        "report_id", "dt_carga", "nm_subprefeitura", "dt_ocorrencia"
    )
    return job.merge("reports", projected, count_store.merge)


def stream_district_daily_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Count floods per district and day, using each report's latest revision and ignoring duplicates."""
    job = StreamJob(spark, "stream_district_daily_events", out_dir, every)
    count_store = RevisedDayCounts(
        spark, job.path("events"), read_table(spark, data_dir, "districts")
    )
    reports = replay_table(
        job, data_dir, "flood_reports", without=_REPORT_DETAIL_COLUMNS
    )
    await_queries(start_district_daily_events(reports, count_store, job))
    return count_store.read()


def start_flood_labels(
    wide_sheets: DataFrame,
    reports: DataFrame,
    stations: DataFrame,
    districts: DataFrame,
    job: StreamJob,
) -> StreamingQuery:
    """Start a query that updates the ``labels`` table from the sheet and report streams.

    A stream-stream join cannot retract a "no flood" label once emitted. The streams are therefore
    unioned into one query, and each micro-batch updates the counts, then labels the affected rows.
    """
    floods = with_report_date(reports).select("nm_subprefeitura", "data_obs")
    combined = (
        pack_days(wide_sheets)
        .select(_SHEET_COLUMNS)
        .unionByName(floods, allowMissingColumns=True)
    )
    matcher = DistrictMatcher(districts)
    count_store = DayCounts(job.spark, job.path("counts"))
    label_store = LabelStore(job.spark, job.path("labels"))

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        with cached(matcher.daily_counts(batch_df.dropna(subset="data_obs"))) as counts:
            count_store.add(batch_name, counts)
            readings = placed_readings(
                batch_df.select(_SHEET_COLUMNS), stations, districts, packed=True
            )
            affected_keys = counts.select(DISTRICT_DAY_KEY).union(
                readings.select("district_id", "month")
            )
            label_store.merge(
                batch_name,
                label_store.read(counts),
                count_store.of_months(affected_keys),
                packed=readings,
            )

    return job.merge("labels", combined, merge_batch)


def stream_flood_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Label daily rainfall from the sheet and report streams, regardless of arrival order."""
    job = StreamJob(spark, "stream_flood_labels", out_dir, every)
    sheets = replay_table(job, data_dir, "rain_sheets", without=["obs"])
    reports = replay_table(
        job, data_dir, "flood_reports", without=_REPORT_DETAIL_COLUMNS
    )
    stations, districts = (
        read_table(spark, data_dir, name) for name in ("stations", "districts")
    )
    await_queries(start_flood_labels(sheets, reports, stations, districts, job))
    return LabelStore(spark, job.path("labels")).read().drop("district_id")
