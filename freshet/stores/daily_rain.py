"""Daily rainfall store in which a corrected sheet replaces its entire month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.ordering import get_latest_records
from freshet.operators.readings import (
    SHEET_VERSION_COLUMNS,
    explode_calendar_days,
    valid_sheets,
)
from freshet.runtime.session import run_concurrently
from freshet.runtime.workspace import cached
from freshet.stores.table import StoredTable, partition_by_month

_DAY_SCHEMA = "posto string, data_obs date, chuva_mm double, sheet_id bigint"
_MONTH_SCHEMA = "posto string, month date, received_at timestamp_ntz, sheet_id bigint"
_MONTH_KEY = ["month", "posto"]


class DailyRainStore:
    """Stores one row per station and day, taken from the latest sheet for that month.

    A small table tracks each month's sheet version, so a merge never has to read the daily rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._months = StoredTable(
            spark,
            f"{path}/months",
            _MONTH_SCHEMA,
            _MONTH_KEY,
            partition_by_month("month"),
        )
        self._days = StoredTable(
            spark,
            f"{path}/days",
            _DAY_SCHEMA,
            ["data_obs", "posto"],
            partition_by_month("data_obs"),
        )

    def merge(self, batch_id: str, sheets_df: DataFrame) -> None:
        """Upsert and delete daily rows for the months that have a newer sheet in the batch."""
        if self._months.has(batch_id):
            return
        months_df = valid_sheets(
            sheets_df.select("posto", "ano", "mes", "cells", *SHEET_VERSION_COLUMNS)
        )
        version = F.struct(*SHEET_VERSION_COLUMNS)
        stored_df = self._months.read(months_df.select(_MONTH_KEY)).select(
            *_MONTH_KEY, version.alias("stored")
        )
        incoming_df = get_latest_records(
            months_df, _MONTH_KEY, SHEET_VERSION_COLUMNS
        ).join(stored_df, _MONTH_KEY, "left")
        is_new_month = F.col("stored").isNull()
        is_missing = F.col("chuva_mm").isNull()
        with cached(
            incoming_df.filter(is_new_month | (version > F.col("stored")))
        ) as changes_df:
            days_df = explode_calendar_days(changes_df).filter(
                ~(is_new_month & is_missing)
            )
            publish_days, publish_months = run_concurrently(
                self._days.spark,
                partial(
                    self._days.prepare,
                    batch_id,
                    days_df.withColumn("deleted", is_missing),
                ),
                partial(self._months.prepare, batch_id, changes_df),
            )
        # Publish the days first: a retry needs the previous sheet versions to select them.
        publish_days()
        publish_months()

    def read(self) -> DataFrame:
        """Return ``posto``, ``data_obs``, ``chuva_mm`` and the source ``sheet_id``."""
        return self._days.read()
