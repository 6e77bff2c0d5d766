"""Feature table for the flood model, updated incrementally for late-arriving data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import is_rainy
from freshet.operators.features import STATION_DAY_SERIES, has_lags, with_row_features
from freshet.operators.skew import HotKeys
from freshet.runtime.session import SPLIT_SKEWED_JOINS, default_settings
from freshet.runtime.workspace import materialize
from freshet.stores.table import StoredTable, partition_by_hash

_KEY = ["posto", "row_id"]
_DAY_COLUMNS = ["row_id", "posto", "data_obs", "chuva_mm", "flag_evento"]
_SCHEMA = """
    row_id bigint, posto string, data_obs date, chuva_mm double, flag_evento int,
    chuva_lag1 double, chuva_lag2 double, chuva_lag3 double,
    acum_3d double, acum_7d double, acum_30d double, api double,
    mes int, dia_semana int, added_by string"""


class FeatureStore:
    """Stores features for rainy days. ``added_by`` is the batch that made a day a feature row.

    Each station's first three rainy days are stored but not returned by :meth:`read`. They provide
    lag history for later rows, and become feature rows themselves if earlier days are backfilled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = StoredTable(spark, path, _SCHEMA, _KEY, partition_by_hash("posto"))

    def merge(self, batch_id: str, days_df: DataFrame) -> None:
        """Upsert the batch's days and recompute subsequent rows for the affected stations.

        Unchanged days do not trigger a write, and days that are no longer rainy are deleted.
        """
        if self._rows.has(batch_id):
            return
        sort_key = F.struct(*STATION_DAY_SERIES.order)
        stored_df = self._rows.read(days_df.select(_KEY)).select(_DAY_COLUMNS)
        incoming_df = days_df.filter(is_rainy(F.col("chuva_mm"))).select(_DAY_COLUMNS)
        signed_df = incoming_df.withColumn("step", F.lit(1)).union(
            stored_df.withColumn("step", F.lit(-1))
        )
        diff_df = (
            signed_df.groupBy(_DAY_COLUMNS)
            .agg(F.sum("step").alias("step"))
            .filter(F.col("step") != 0)
        )
        diff_df = materialize(diff_df, "changed-days")
        # Spark splits a skewed join only if neither side comes directly from an aggregation.
        stations_df = materialize(
            diff_df.groupBy("posto").agg(F.min(sort_key).alias("first")), "stations"
        )

        history_df = self._rows.read(stations_df.select("posto")).select(
            *_DAY_COLUMNS, "added_by"
        )
        upserts_df = diff_df.filter(F.col("step") > 0).select(_DAY_COLUMNS)
        deletes_df = diff_df.join(upserts_df, _KEY, "left_anti").select(
            *_KEY, F.lit(True).alias("deleted")
        )
        merged_df = history_df.join(diff_df, _KEY, "left_anti").unionByName(
            upserts_df.join(history_df.select(*_KEY, "added_by"), _KEY, "left")
        )
        added_by = F.when(has_lags(), F.coalesce("added_by", F.lit(batch_id)))
        with default_settings(self._rows.spark, SPLIT_SKEWED_JOINS):
            station_keys_df = history_df.select("posto").union(
                upserts_df.select("posto")
            )
            lengths_df = materialize(
                station_keys_df.groupBy("posto").count(), "station-lengths"
            )
            features_df = with_row_features(
                merged_df, replace(STATION_DAY_SERIES, lengths=lengths_df)
            )
            changes_df = HotKeys(lengths_df).join(
                features_df, stations_df, ["posto"], "row_id"
            )
            changes_df = changes_df.filter(sort_key >= F.col("first")).withColumns(
                {"added_by": added_by, "deleted": F.lit(False)}
            )
            self._rows.commit(
                batch_id, changes_df.unionByName(deletes_df, allowMissingColumns=True)
            )

    def read(self) -> DataFrame:
        """Return the feature rows, which match those of a full rebuild."""
        return self._rows.read().filter(has_lags())
