"""Label table, updated incrementally as rain readings and reports arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.labels import DISTRICT_DAY_KEY, LABELS_SCHEMA, label_readings
from freshet.stores.table import StoredTable, partition_by_month


class LabelStore:
    """Stores one labelled row per reading."""

    def __init__(self, spark: SparkSession, path: str):
        key = [*DISTRICT_DAY_KEY, "sheet_id"]
        self._labels = StoredTable(
            spark, path, LABELS_SCHEMA, key, partition_by_month("data_obs")
        )

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch, if any."""
        return self._labels.last_batch()

    def rebuild(
        self, batch_id: str, readings_df: DataFrame, counts_df: DataFrame
    ) -> None:
        """Label the readings and overwrite the entire table."""
        self._labels.replace(batch_id, _relabel_readings(readings_df, counts_df))

    def merge(
        self,
        batch_id: str,
        readings_df: DataFrame,
        counts_df: DataFrame,
        packed: DataFrame | None = None,
    ) -> None:
        """Label the readings and upsert them.

        ``counts_df`` must hold daily totals rather than increments, which prevents double counting.
        ``packed`` holds additional readings as whole sheets.
        """
        labels_df = _relabel_readings(readings_df, counts_df)
        if packed is not None:
            labels_df = labels_df.unionByName(_relabel_readings(packed, counts_df))
        self._labels.commit(batch_id, labels_df)

    def read(self, days_df: DataFrame | None = None) -> DataFrame:
        """Return the labelled rows, optionally filtered to the given districts and days."""
        return self._labels.read(
            None if days_df is None else days_df.select(DISTRICT_DAY_KEY)
        )

    def read_flood_days(self, days_df: DataFrame) -> DataFrame:
        """Like :meth:`read`, for days known to be stored as flooded. Shuffles only flooded rows."""
        return self._labels.read(
            days_df.select(DISTRICT_DAY_KEY), known=F.col("flag_evento") == 1
        )


def _relabel_readings(readings_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    return label_readings(readings_df.drop("n_eventos", "flag_evento"), counts_df)
