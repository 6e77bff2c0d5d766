"""Fault-tolerant materialization and caching of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from freshet.errors import MissingSharedDirectoryError
from freshet.runtime import files
from freshet.runtime.session import is_local

_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise MissingSharedDirectoryError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/freshet/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to the shared directory and read them back to truncate lineage and compute once."""
    spark = rows.sparkSession
    path = unique_folder_path(spark, prefix)
    rows.write.partitionBy(*partition_by).parquet(path)
    _temp_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit, so recurring jobs do not leak files."""
    paths: list[str] = []
    token = _temp_paths.set(paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables on exit. Its result must not read them."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with short_lived_results(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
