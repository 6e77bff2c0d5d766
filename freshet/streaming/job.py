"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freshet.runtime.output import JobOutput
from freshet.runtime.session import default_settings, is_local
from freshet.runtime.workspace import cached, short_lived_results

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(JobOutput):
    """Manages a streaming job's output directory and sinks.

    ``every`` is a processing-time trigger interval, such as ``"1 minute"``, at which queries poll
    for new files. If omitted, queries process the available data and terminate.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        out_dir: str | None = None,
        every: str | None = None,
    ):
        super().__init__(spark, job_name, out_dir)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet table with Spark's exactly-once file sink."""
        return self._start(
            name, df.writeStream.format("parquet").option("path", self.path(name))
        )

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read the rows that :meth:`append` has committed so far."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def merge(
        self, name: str, df: DataFrame, merge_fn: Callable[[str, DataFrame], None]
    ) -> StreamingQuery:
        """Call ``merge_fn`` with each micro-batch's name (stable across restarts) and new or updated rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df), short_lived_results(self.spark):
                # Force evaluation: state only updates as rows are consumed, and ``merge_fn`` may
                # skip the batch after a restart.
                batch_df.count()
                merge_fn(f"{name}-{batch_id}", batch_df)

        return self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
        with default_settings(self.spark, _state_store_settings(self.spark)):
            return writer.trigger(**self._trigger).start()


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries on exit, even if one of them fails."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. On the first failure, stop the others and raise."""
    with running(*queries):
        active = queries
        while active:
            active = [query for query in active if not query.awaitTermination(1)]


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep state off-heap, as it never expires. Queries copy them at startup."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # State partitions are never coalesced, and each of the default 200 would write its own files.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
