"""Manage the output directory for a job run's tables, metrics and stage completion markers."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freshet.runtime import files
from freshet.runtime.session import run_concurrently
from freshet.runtime.workspace import unique_folder_path

log = logging.getLogger(__name__)


class JobOutput:
    """Writes named outputs under ``folder``, or under a new shared directory if none is given.

    Only the named outputs are written. Other contents of the directory are left untouched.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = folder.rstrip("/") if folder else unique_folder_path(spark, job)
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def tables(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently; see :meth:`table`."""
        return run_concurrently(
            self.spark, *(partial(self.table, *item) for item in dfs.items())
        )

    def has_part(self, name: str, partition: str) -> bool:
        """Return whether :meth:`add_part` has written the given partition of a table."""
        return files.exists(self.spark, self.path(f"{name}/part={partition}"))

    def add_part(self, name: str, partition: str, df: DataFrame) -> None:
        """Atomically add a partition to a table, unless the partition already exists."""
        if not self.has_part(name, partition):
            # Spark readers ignore directories whose names start with an underscore.
            staging_path = self.path(f"{name}/_{uuid.uuid4().hex}")
            df.write.parquet(staging_path)
            files.rename(
                self.spark, staging_path, self.path(f"{name}/part={partition}")
            )

    def report(self, name: str, **metrics: object) -> None:
        """Log metrics and write them to ``reports/<name>.json``."""
        text = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s, %s: %s", self.job, name, text)
        files.write_text(self.spark, self.path(f"reports/{name}.json"), text + "\n")

    def run_stages(self, stages: Mapping[str, Callable[[], object]]) -> None:
        """Run stages in order, resuming from the first without a completion marker.

        A marker is written only after its stage returns, so an interrupted stage is rerun in full.
        """
        finished = set(files.list_names(self.spark, self.path("finished")))
        for name, stage in stages.items():
            if name in finished:
                log.info("%s: stage %s is already finished", self.job, name)
                continue
            finished.clear()
            stage()
            files.write_text(self.spark, self.path(f"finished/{name}"))
