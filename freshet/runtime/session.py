"""Spark session configuration, tunable size limits and parallelism helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SERIES_ROWS_SETTING = "spark.freshet.seriesRowsPerTask"
SORT_ROWS_SETTING = "spark.freshet.sortRowsPerTask"
JOIN_ROWS_SETTING = "spark.freshet.joinRowsPerKey"
MODEL_ROWS_SETTING = "spark.freshet.modelRowsPerTask"
FOREST_NODES_SETTING = "spark.freshet.forestNodesPerBroadcast"

_MAX_CONCURRENT_ACTIONS = 8

# By default Spark skips skew join optimization if the next step can reuse the join's partitioning.
SPLIT_SKEWED_JOINS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# The default open cost of 4 MB per file limits each task to 32 small files.
MANY_SMALL_FILES = {"spark.sql.files.openCostInBytes": "64k"}

_TUNING_CONF = {
    **SPLIT_SKEWED_JOINS,
    # Merges and streams run the same plans for every batch, so reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "freshet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. The tuning does not affect job results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_TUNING_CONF, **(settings or {})}
    )
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def series_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a series is split into segments across tasks."""
    return int(spark.conf.get(SERIES_ROWS_SETTING, "100000"))


def sort_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for sorting ``n_rows`` rows, or None if they fit in one task.

    Spark sizes partitions by compressed bytes, which greatly underestimates window memory usage.
    """
    min_partitions = math.ceil(
        n_rows / int(spark.conf.get(SORT_ROWS_SETTING, "250000"))
    )
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(min_partitions / cores) if min_partitions > 1 else None


def max_unbuffered_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count at which a shuffle writes rows without buffering them."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def join_rows_per_key(spark: SparkSession) -> int:
    """Return the row count above which a skewed join key is split across tasks."""
    return int(spark.conf.get(JOIN_ROWS_SETTING, "10000"))


def model_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a station or district model uses distributed training."""
    return int(spark.conf.get(MODEL_ROWS_SETTING, "100000"))


def forest_nodes_per_broadcast(spark: SparkSession) -> int:
    """Return the maximum number of tree nodes (about 60 bytes each) per broadcast."""
    return int(spark.conf.get(FOREST_NODES_SETTING, "4000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive work; leave large scans as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores, key)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    max_workers: int = _MAX_CONCURRENT_ACTIONS
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
