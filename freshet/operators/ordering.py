"""Order-dependent operations that avoid shuffling a whole group to a single task.

Row numbering and running sums range-partition the rows evenly, regardless of group size. Each
partition is processed independently and offset by the totals of the preceding partitions. Range
boundaries are sampled, so the partitioned data is materialized once for all later steps to read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.runtime.workspace import materialize


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_cols``.

    Spark also applies the one-row limit on the map side, so hot keys are reduced before the
    shuffle.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def with_global_row_index(
    df: DataFrame,
    index_col: str,
    order_by: Sequence[str | Column],
    n_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based global row index following ``order_by``, which must have no ties."""
    partitioned_df = df.repartitionByRange(
        *([n_partitions] if n_partitions else []), *order_by
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*order_by).withColumns(
        {"_range": F.spark_partition_id(), index_col: F.monotonically_increasing_id()}
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(index_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_preceding_rows = 0
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding_rows - min_id
        n_preceding_rows += n_rows
    return partitioned_df.withColumn(
        index_col, F.col(index_col) + F.lit(offsets)[F.col("_range")]
    ).drop("_range")


def with_running_totals(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column], **exprs: Column
) -> DataFrame:
    """Add each expression's running sum as ``<name>`` and its group total as ``<name>_all``.

    Sums follow ``order_by`` and restart for each ``key``. Key columns must not be null.
    """
    partitioned_df = df.repartitionByRange(*key, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_keys = [*key, "_range"]

    range_window = Window.partitionBy(*key).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = partitioned_df.groupBy(partition_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    offsets_df = totals_df.select(
        *partition_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_start"
            )
            for name in exprs
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_all") for name in exprs),
    )

    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(f"{name}_start") + F.sum(expr).over(running_window)
        for name, expr in exprs.items()
    }
    temp_cols = ["_range", *(f"{name}_start" for name in exprs)]
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(running_sums)
        .drop(*temp_cols)
    )
