"""A versioned, directory-based model store. Each training run appends a new version."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.models.packages import EVENT_PACKAGE_SCHEMA
from freshet.runtime import files
from freshet.runtime.output import JobOutput
from freshet.runtime.session import create_small_df
from freshet.sources.tables import SCHEMAS, table_path

_SCHEMAS = {
    "event_models": EVENT_PACKAGE_SCHEMA,
    "risk_models": SCHEMAS["risk_models"],
    "event_forests": f"{SCHEMAS['risk_models']}, rain_min_mm double",
}


class ModelStore:
    """Model package tables stored in a directory. Supports only one writer at a time.

    Both a data directory and a training job's output directory can be read as a store. Scoring
    and comparison jobs take a store as ``model_dir``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, table: str) -> DataFrame:
        """Return all packages in a table, or an empty DataFrame if the table does not exist."""
        path = table_path(self.folder, table)
        if not files.exists(self.spark, path):
            return create_small_df(self.spark, [], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(path).drop("part")

    def next_id(self, *tables: str) -> int:
        """Return the maximum ``model_id`` across the tables plus one, or 1 if there is none."""
        max_ids = (
            self.read(table).agg(F.max("model_id")).first()[0] for table in tables
        )
        return (
            max((model_id for model_id in max_ids if model_id is not None), default=0)
            + 1
        )

    def has_run(self, table: str, run_id: str) -> bool:
        """Return whether the given training run has already written its packages."""
        return self._output().has_part(f"{table}.parquet", run_id)

    def add(
        self, table: str, packages_df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Atomically append a run's packages and return the full table."""
        self._output().add_part(
            f"{table}.parquet", run_id or uuid.uuid4().hex, packages_df
        )
        return self.read(table)

    def start_from(self, source: "ModelStore", table: str) -> None:
        """Copy a table's packages from ``source`` if the table is empty in this store."""
        if self.read(table).isEmpty():
            self.add(table, source.read(table))

    def _output(self) -> JobOutput:
        return JobOutput(self.spark, "the model store", self.folder)
