"""Stage intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from freshet.runtime import files
from freshet.runtime.session import SPLIT_SKEWED_JOINS, default_settings
from freshet.runtime.workspace import unique_folder_path

BROADCAST_ROWS_SETTING = "spark.freshet.broadcastRows"

STAGING_WRITE_CONF = {
    **SPLIT_SKEWED_JOINS,
    # Upstream shuffle files are not read again once the table is written, so they can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# A value can be a whole document. Small row groups and frequent size checks bound memory usage
# for both writers and readers.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}

_intermediate_tables: ContextVar[list["Staged"]] = ContextVar("on_the_way")


class Staged:
    """A DataFrame materialized to Parquet. ``figures`` holds metrics observed during the write."""

    def __init__(self, df: DataFrame, purpose: str, **metrics: Column):
        self._spark = df.sparkSession
        self._folder = unique_folder_path(self._spark, purpose)
        _intermediate_tables.get([]).append(self)
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        observed_df = df.observe(
            observation, F.count(F.lit(1)).alias("count"), *metric_columns
        )
        with default_settings(self._spark, STAGING_WRITE_CONF):
            observed_df.write.options(**_PARQUET_OPTIONS).parquet(self._folder)
        self.figures = observation.get
        self.count: int = self.figures["count"]
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def is_small(self, metric: str = "count") -> bool:
        """Return whether the table can be broadcast. ``metric`` must count fixed-width items."""
        threshold = int(self._spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))
        return (self.figures[metric] or 0) <= threshold

    def as_lookup(self, metric: str = "count") -> DataFrame:
        """Return the DataFrame for a join, with a broadcast hint if :meth:`is_small`."""
        return F.broadcast(self.rows) if self.is_small(metric) else self.rows

    def discard(self) -> None:
        """Delete this table's staging directory. Call only once nothing will read it again."""
        fs, path = files.get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)


def stage_with_cleanup(build: Callable[[], DataFrame], purpose: str) -> Staged:
    """Stage the result of ``build`` and delete its intermediate tables, even on failure."""
    intermediates: list[Staged] = []
    token = _intermediate_tables.set(intermediates)
    try:
        try:
            df = build()
        finally:
            _intermediate_tables.reset(token)
        return Staged(df, purpose)
    finally:
        for table in intermediates:
            table.discard()


def stage_result(
    purpose: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Return a decorator that stages a function's result and deletes its intermediate tables."""

    def decorator(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(func)
        def wrapper(*args: object, **kwargs: object) -> DataFrame:
            return stage_with_cleanup(partial(func, *args, **kwargs), purpose).rows

        return wrapper

    return decorator
