"""Skew-aware window functions over series of any length.

A window processes each series in one task. That is optimal for the usual few thousand rows, but
does not scale to a series that holds a third of the table. :func:`apply_series_windows` counts
rows first and splits only the long series into overlapping segments.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from freshet.operators.ordering import with_global_row_index
from freshet.runtime.session import (
    series_rows_per_task,
    sort_partitions,
    max_unbuffered_shuffle_partitions,
)

_MOST_NAMED_SERIES = 1000

# A decayed sum omits terms whose weight falls below this value, far below double precision.
_NEGLIGIBLE_WEIGHT = 1e-100


@dataclass(frozen=True)
class SeriesSpec:
    """Defines series as rows with the same non-null ``key``, sorted by ``order`` without ties.

    ``lengths`` may provide each key's ``count``, or an upper bound, if that is cheaper than
    counting rows. ``in_place`` indicates that no series needs splitting and that the rows are
    already partitioned by :func:`repartition_for_windows`.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    lengths: DataFrame | None = None
    in_place: bool = False

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by ``key`` and ordered by ``order``."""
        return Window.partitionBy(*self.key).orderBy(*self.order)


def find_hot_keys(df: DataFrame, key: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys that have more than ``max_rows`` rows."""
    return df.groupBy(*key).count().filter(F.col("count") > max_rows).drop("count")


def apply_series_windows(
    df: DataFrame,
    spec: SeriesSpec,
    lookback: int,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
) -> DataFrame:
    """Apply a window transformation to each series while bounding the rows per task.

    ``transform`` receives a DataFrame and the spec for its windows, which may read at most
    ``lookback`` preceding rows. Each segment of a long series starts with copies of the
    ``lookback`` rows before it, so splitting does not change the result.
    """
    if spec.in_place:
        return transform(df, spec)
    spark = df.sparkSession
    max_rows = series_rows_per_task(spark)
    key_hash = F.xxhash64(*spec.key)
    row_count = F.col("count")
    lengths_df = df.groupBy(*spec.key).count() if spec.lengths is None else spec.lengths
    # Aggregate all short series under a null key.
    sizes = lengths_df.groupBy(F.when(row_count > max_rows, key_hash)).agg(
        F.sum(row_count)
    )
    sizes = dict(sizes.take(_MOST_NAMED_SERIES + 2))
    hot_key_hashes = [h for h in sizes if h is not None]
    segment_all = len(hot_key_hashes) > _MOST_NAMED_SERIES
    n_rows = (
        lengths_df.agg(F.sum(row_count)).first()[0]
        if segment_all
        else sum(sizes.values())
    )
    if not hot_key_hashes:
        return transform(repartition_for_windows(df, spec.key, n_rows), spec)

    # If there are too many long series to list in a filter, treat every series as long.
    is_long = key_hash.isin(hot_key_hashes) | F.lit(segment_all)
    n_long_rows = n_rows if segment_all else n_rows - sizes.get(None, 0)
    sort_columns = [*spec.key, *spec.order]
    indexed_df = with_global_row_index(
        df.filter(is_long), "_place", sort_columns, sort_partitions(spark, n_long_rows)
    )
    # Shorter segments balance better across tasks; longer ones duplicate fewer rows.
    segment_size = min(max_rows, max(max_rows // 8, 10 * lookback))
    primary_segment = F.floor(F.col("_place") / segment_size)
    last_segment = F.floor((F.col("_place") + lookback) / segment_size)
    segments_df = (
        indexed_df.withColumn(
            "_segment", F.explode(F.sequence(primary_segment, last_segment))
        )
        .select(
            *df.columns,
            "_segment",
            (F.col("_segment") == primary_segment).alias("_own"),
        )
        .union(df.filter(~is_long).select("*", F.lit(0), F.lit(True)))
    )
    segment_spec = SeriesSpec((*spec.key, "_segment"), spec.order)
    result_df = transform(
        repartition_for_windows(segments_df, segment_spec.key, n_rows), segment_spec
    )
    return result_df.filter("_own").drop("_segment", "_own")


def repartition_for_windows(
    df: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by the window key, scaling the partition count with ``n_rows``.

    A map task that writes to very many partitions buffers all its rows, which can be tens of
    millions when scanning compressed files. In that case, an unbuffered shuffle with fewer
    partitions redistributes the rows first.
    """
    spark = df.sparkSession
    n_partitions = sort_partitions(spark, n_rows)
    max_unbuffered = max_unbuffered_shuffle_partitions(spark)
    if not n_partitions:
        return df
    if n_partitions > max_unbuffered > 1:
        # Use a dedicated column, or Spark would collapse this shuffle into the next one.
        df = df.withColumn("_deal", F.xxhash64(*key)).repartition(
            max_unbuffered, "_deal"
        )
    return df.drop("_deal").repartition(n_partitions, *key)


def decay_memory(decay: float) -> int:
    """Return the number of steps after which a term's weight in a decayed sum is negligible."""
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))


def with_decayed_sum(
    df: DataFrame,
    output_column: str,
    key: Sequence[str],
    time_column: str,
    amount: Column,
    decay: float,
) -> DataFrame:
    """Add a running sum of ``amount`` per key, weighting each term by ``decay ** age``.

    ``time_column`` holds an integer that is unique within a key, such as a row or day number.
    The recurrence ``s = decay * s + amount`` becomes a plain running sum once every amount is
    decayed to a common later time. To keep those factors within a double's range, time is split
    into blocks of :func:`decay_memory` steps, each carrying over the previous block's total.
    This takes constant work per row, with no UDF and no collected list.
    """
    block_size = decay_memory(decay)
    decay_to_block_end = F.pow(
        F.lit(decay), block_size - F.pmod(F.col(time_column), F.lit(block_size))
    )
    blocks_df = df.withColumns(
        {
            "_block": F.floor(F.col(time_column) / block_size),
            "_factor": decay_to_block_end,
        }
    )
    term = amount * F.col("_factor")

    block_window = Window.partitionBy(*key, "_block").orderBy(time_column)
    running_sum = F.sum(term).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_block_sum = F.sum(term).over(
        Window.partitionBy(*key).orderBy("_block").rangeBetween(-1, -1)
    )
    carryover = F.coalesce(previous_block_sum, F.lit(0.0)) * decay**block_size
    return (
        blocks_df.withColumn(output_column, running_sum)
        .withColumn(
            output_column, (F.col(output_column) + carryover) / F.col("_factor")
        )
        .drop("_block", "_factor")
    )
