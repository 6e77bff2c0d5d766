"""Per-station recent rainfall and antecedent precipitation index (API), updated incrementally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import missing_to_zero
from freshet.operators.ordering import get_latest_records
from freshet.runtime.workspace import materialize
from freshet.settings import DECAY, SUMS
from freshet.stores.table import StoredTable, partition_by_hash, partition_by_month

_DAY_KEY = ["data_obs", "posto"]
_DAY_SCHEMA = "posto string, data_obs date, row_id bigint, amount double"
_STATE_SCHEMA = (
    "posto string, last_day date, n_days bigint, api double, recent array<double>"
)


class WetnessStore:
    """Stores one state row per station, with its latest daily amounts in ``recent``, newest first.

    The index is linear in the amounts, so a new or corrected day only adds its decayed delta, without
    reading other days. Any day may be corrected, so one amount is stored per station and date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._days = StoredTable(
            spark, f"{path}/days", _DAY_SCHEMA, _DAY_KEY, partition_by_month("data_obs")
        )
        self._stations = StoredTable(
            spark,
            f"{path}/stations",
            _STATE_SCHEMA,
            ["posto"],
            partition_by_hash("posto"),
        )

    def merge(self, batch_name: str, days: DataFrame) -> None:
        """Upsert daily records, keeping the highest ``row_id`` per station and date."""
        if self._days.has(batch_name):
            return
        amount = missing_to_zero(F.col("chuva_mm")).alias("amount")
        incoming = get_latest_records(
            days.select(*_DAY_KEY, "row_id", amount), _DAY_KEY, ["row_id"]
        )
        old = F.struct("row_id", "amount").alias("old")
        stored = self._days.read(days.select(_DAY_KEY)).select(*_DAY_KEY, old)
        is_newer = F.col("old").isNull() | (F.col("row_id") > F.col("old.row_id"))
        changes = materialize(
            incoming.join(stored, _DAY_KEY, "left").filter(is_newer), "day-changes"
        )
        # Commit station state first: its deltas are computed against the pre-update daily records.
        self._stations.commit(batch_name, self._advanced(changes))
        self._days.commit(batch_name, changes)

    def read(self) -> DataFrame:
        """Return ``posto``, ``last_day``, ``n_days``, rolling sums as of ``last_day``, and ``api``."""
        sums = (
            _array_sum(F.slice("recent", 1, span)).alias(name)
            for name, span in SUMS.items()
        )
        return self._stations.read().select("posto", "last_day", "n_days", *sums, "api")

    def _advanced(self, changes: DataFrame) -> DataFrame:
        """Compute the new state of affected stations, given at most one change per station and date."""
        delta = (F.col("amount") - F.zeroifnull("old.amount")).alias("step")
        station_changes = changes.groupBy("posto").agg(
            F.max("data_obs").alias("newest"),
            F.count_if(F.col("old").isNull()).alias("n_new"),
            F.sort_array(
                F.collect_list(F.struct("data_obs", "amount", delta)), False
            ).alias("days"),
        )
        last_day = F.greatest("before", "newest")
        lookback_days = max(SUMS.values())
        elapsed_days = F.datediff(last_day, "before")
        latest_changes = F.slice("days", 1, lookback_days)

        def decayed_delta(day: Column) -> Column:
            return day["step"] * F.pow(
                F.lit(DECAY), F.datediff(last_day, day["data_obs"])
            )

        def amount_at(age: Column) -> Column:
            updated_amount = F.try_element_at("latest", F.date_sub(last_day, age))
            return F.coalesce(
                updated_amount, F.get("recent", age - elapsed_days), F.lit(0.0)
            )

        decayed_api = F.zeroifnull(F.col("api") * F.pow(F.lit(DECAY), elapsed_days))
        return (
            station_changes.join(
                self._stations.read(changes.select("posto")), "posto", "left"
            )
            .withColumnRenamed("last_day", "before")
            .withColumn(
                "latest",
                F.map_from_arrays(latest_changes["data_obs"], latest_changes["amount"]),
            )
            .select(
                "posto",
                last_day.alias("last_day"),
                (F.zeroifnull("n_days") + F.col("n_new")).alias("n_days"),
                (decayed_api + _array_sum(F.transform("days", decayed_delta))).alias(
                    "api"
                ),
                F.transform(F.lit(list(range(lookback_days))), amount_at).alias(
                    "recent"
                ),
            )
        )


def _array_sum(amounts: Column) -> Column:
    return F.aggregate(amounts, F.lit(0.0), lambda total, amount: total + amount)
