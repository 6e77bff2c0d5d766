"""Streaming jobs for daily rainfall and per-station antecedent wetness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freshet.operators.readings import (
    DROPPED_CELL_COLUMNS,
    READING_COLUMNS,
    daily_readings,
    dropped_cells,
    pack_days,
)
from freshet.stores.wetness import WetnessStore
from freshet.streaming.feeds import replay_table
from freshet.streaming.job import StreamJob, await_queries

_READING_SCHEMA = "sheet_id bigint, data_obs date, posto string, chuva_mm double"


def start_daily_rain(wide_sheets: DataFrame, job: StreamJob) -> list[StreamingQuery]:
    """Start queries that append valid readings to ``daily_rain`` and rejected cells to ``quarantine``."""
    sheets = pack_days(wide_sheets)
    return [
        job.append("daily_rain", daily_readings(sheets).select(READING_COLUMNS)),
        job.append("quarantine", dropped_cells(sheets).select(DROPPED_CELL_COLUMNS)),
    ]


def stream_daily_rain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Unpivot incoming sheets into daily rainfall, quarantining amounts without a station or date."""
    job = StreamJob(spark, "stream_daily_rain", out_dir, every)
    await_queries(
        *start_daily_rain(
            replay_table(job, data_dir, "rain_sheets", without=["obs"]), job
        )
    )
    return job.appended("daily_rain", _READING_SCHEMA)


def stream_station_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Track each station's recent rainfall and antecedent precipitation index from out-of-order data."""
    job = StreamJob(spark, "stream_station_state", out_dir, every)
    wetness_store = WetnessStore(spark, job.folder)
    days = replay_table(job, data_dir, "labelled_days").select(
        "row_id", "posto", "data_obs", "chuva_mm"
    )
    await_queries(job.merge("stations", days, wetness_store.merge))
    return wetness_store.read()
