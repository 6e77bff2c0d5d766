"""Stores that handle late, duplicate and revised flood reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.districts import DistrictMatcher, with_report_date
from freshet.operators.labels import DISTRICT_DAY_KEY
from freshet.operators.ordering import get_latest_records
from freshet.runtime.session import run_concurrently
from freshet.runtime.workspace import cached
from freshet.sources.tables import SCHEMAS
from freshet.stores.table import StoredTable, partition_by_id_range, partition_by_month

_VERSION_KEY = ["report_id", "dt_carga"]


class ReportStore:
    """Stores the full latest version of each report and tracks its version count."""

    def __init__(self, spark: SparkSession, path: str):
        partition = partition_by_id_range("report_id")
        self._reports = StoredTable(
            spark, f"{path}/reports", SCHEMAS["flood_reports"], ["report_id"], partition
        )
        # Use a separate table because an array of versions on the report could grow without bound.
        self._versions = StoredTable(
            spark,
            f"{path}/versions",
            "report_id bigint, dt_carga timestamp_ntz",
            _VERSION_KEY,
            partition,
        )

    def merge(self, batch_id: str, reports_df: DataFrame) -> None:
        """Insert new reports and update those that have a newer version in the batch."""
        incoming_df = get_latest_records(reports_df, ["report_id"], ["dt_carga"])
        stored_df = self._reports.read(reports_df.select("report_id"))
        run_concurrently(
            reports_df.sparkSession,
            lambda: self._reports.commit(
                batch_id,
                _new_or_updated_reports(incoming_df, stored_df.select(_VERSION_KEY)),
            ),
            lambda: self._versions.commit(
                batch_id, reports_df.select(_VERSION_KEY).distinct()
            ),
        )

    def read(self) -> DataFrame:
        """Return the current reports with ``n_versions``."""
        counts_df = (
            self._versions.read()
            .groupBy("report_id")
            .agg(F.count("*").alias("n_versions"))
        )
        return self._reports.read().join(counts_df, "report_id")


class DayCounts:
    """Stores ``n_eventos`` per district and day, updated by applying deltas."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "district_id bigint, data_obs date, n_eventos bigint"
        self._counts = StoredTable(
            spark, path, schema, DISTRICT_DAY_KEY, partition_by_month("data_obs")
        )

    def add(self, batch_id: str, deltas_df: DataFrame) -> None:
        """Apply ``n_eventos`` deltas, which may be negative. Skips batches already committed."""
        stored_df = self.of_days(deltas_df).withColumnRenamed("n_eventos", "before")
        joined_df = deltas_df.join(stored_df, DISTRICT_DAY_KEY, "left")
        total = F.col("n_eventos") + F.coalesce("before", F.lit(0))
        self._counts.commit(batch_id, joined_df.withColumn("n_eventos", total))

    def of_days(self, days_df: DataFrame) -> DataFrame:
        """Return the counts for the given districts and days."""
        return self._counts.read(days_df.select(DISTRICT_DAY_KEY))

    def of_months(self, days_df: DataFrame) -> DataFrame:
        """Return the counts for the given districts in every month present in ``days_df``."""
        return self._counts.read_around(
            days_df.select(DISTRICT_DAY_KEY), on="district_id"
        )

    def read(self) -> DataFrame:
        """Return the counts for days with at least one report."""
        return self._counts.read().filter(F.col("n_eventos") > 0)


class RevisedDayCounts:
    """Stores counts per district and day, counting only the latest version of each report."""

    def __init__(self, spark: SparkSession, path: str, districts: DataFrame):
        schema = "report_id bigint, dt_carga timestamp_ntz, nm_subprefeitura string, data_obs date"
        self._counted = StoredTable(
            spark,
            f"{path}/counted_reports",
            schema,
            ["report_id"],
            partition_by_id_range("report_id"),
        )
        self._counts = DayCounts(spark, f"{path}/counts")
        self._matcher = DistrictMatcher(districts)

    def merge(self, batch_id: str, reports_df: DataFrame) -> None:
        """Increment counts for new report versions and decrement them for superseded versions."""
        if self._counted.has(batch_id):
            return
        versions_df = with_report_date(reports_df).select(self._counted.schema.names)
        incoming_df = get_latest_records(versions_df, ["report_id"], ["dt_carga"])
        stored_df = self._counted.read(reports_df.select("report_id"))
        with cached(_new_or_updated_reports(incoming_df, stored_df)) as changes_df:
            increment = F.struct("nm_subprefeitura", "data_obs", F.lit(1).alias("step"))
            decrement = F.struct(
                "old.nm_subprefeitura", "old.data_obs", F.lit(-1).alias("step")
            )
            deltas_df = changes_df.select(
                F.inline(F.array(increment, decrement))
            ).dropna()
            # Commit the counts first: a retry needs the previous report versions to derive deltas.
            self._counts.add(
                batch_id, self._matcher.daily_counts(deltas_df, n_eventos=F.sum("step"))
            )
            self._counted.commit(batch_id, changes_df)

    def read(self) -> DataFrame:
        """Return ``district_id``, ``data_obs`` and ``n_eventos`` for days that have a report."""
        return self._counts.read()


def _new_or_updated_reports(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return reports that are new or newer than the stored row, which is attached as ``old``."""
    previous_df = stored_df.select("report_id", F.struct("*").alias("old"))
    is_new_or_updated = F.col("old").isNull() | (
        F.col("dt_carga") > F.col("old.dt_carga")
    )
    return incoming_df.join(previous_df, "report_id", "left").filter(is_new_or_updated)
