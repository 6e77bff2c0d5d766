"""A partitioned Parquet table with atomic commits identified by batch ID."""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.operators.ordering import get_latest_records
from freshet.runtime import files
from freshet.runtime.session import create_small_df

_COMMITS_BETWEEN_COMPACTIONS = 32
_NUM_BUCKETS = 32
_IDS_PER_RANGE = 2**16

# Maps each partition to its active commit directories, oldest first, relative to ``data``.
Layout = dict[str, list[str]]


class _Commit(NamedTuple):
    """The components of a commit marker's file name."""

    number: str
    attempt: str
    batch: str

    @property
    def folder(self) -> str:
        """The directory holding the commit's rows and layout snapshot, relative to ``data``."""
        return f"commit={self.number}/attempt={self.attempt}"


def partition_by_month(day: str) -> Column:
    """Partition by the year and month of a date column."""
    return F.year(day) * 100 + F.month(day)


def partition_by_hash(key: str) -> Column:
    """Hash partition into a fixed number of buckets."""
    return F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))


def partition_by_id_range(key: str) -> Column:
    """Partition into a fixed number of buckets, colocating ranges of consecutive IDs."""
    return F.pmod(F.floor(F.col(key) / _IDS_PER_RANGE), F.lit(_NUM_BUCKETS)).cast("int")


class StoredTable:
    """A single-writer, merge-on-read table for upserts and streaming writes.

    Each commit writes only changed rows to its own directory, then an empty marker file that
    identifies the directory and batch. Readers see only committed directories, so a writer can
    safely fail at any point, and replayed batches are detected. Rows are upserted by ``key``,
    which must not be null. Data files are never modified or deleted.

    ``partition`` is an integer expression over key columns. Lookups and compactions read only the
    relevant partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._partition = F.lit(0) if partition is None else partition

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        in_recent_commits = any(commit.batch == batch_id for commit in self._commits())
        return in_recent_commits or files.exists(
            self.spark, f"{self.path}/folded/{batch_id}"
        )

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch, if any."""
        return next((commit.batch for commit in reversed(self._commits())), None)

    def commit(self, batch_id: str, changes_df: DataFrame) -> None:
        """Upsert a batch with at most one row per key, unless it is already committed.

        A row whose optional ``deleted`` column is true is a tombstone for its key. Partitions that
        have reached the compaction threshold are compacted into this commit.
        """
        publish = self.prepare(batch_id, changes_df)
        publish()

    def prepare(self, batch_id: str, changes_df: DataFrame) -> Callable[[], None]:
        """Stage the rows for a :meth:`commit` and return a callback that publishes them."""
        if self.has(batch_id):
            return lambda: None
        layout = self._layout()
        df = self._as_stored(changes_df)
        to_compact = {
            part: layout.pop(part)
            for part in [*layout]
            if len(layout[part]) >= _COMMITS_BETWEEN_COMPACTIONS
        }
        if to_compact:
            df = self._as_stored(
                self._current(to_compact).join(df, self.key, "left_anti")
            ).union(df)
        return partial(self._publish, self._write(batch_id, df, layout))

    def replace(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the entire table in a single commit."""
        self._publish(self._write(batch_id, self._as_stored(df), {}))

    def read(
        self, matching: DataFrame | None = None, known: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching``.

        ``matching`` must contain only key columns, including those that determine the partition.
        It is applied before deduplication, so a lookup sorts only the requested rows.
        ``known`` is a predicate that must hold for the current version of every requested row.
        It is pushed down to the scan to avoid shuffling other rows.
        """
        if matching is None:
            return self._current(self._layout(), known=known)
        layout, range_filter = self._reach(matching)
        return self._current(
            layout, matching, range_filter if known is None else range_filter & known
        )

    def read_around(self, matching: DataFrame, on: str) -> DataFrame:
        """Return the current rows in the partitions of ``matching``, semi-joined on ``on``."""
        layout, _ = self._reach(matching)
        return self._current(layout, matching.select(on).distinct())

    def _reach(self, matching: DataFrame) -> tuple[Layout, Column]:
        """Return the partition-pruned layout for a lookup and an ID range filter for data skipping."""
        layout, range_filter = self._layout(), F.lit(True)
        if not layout:
            return layout, range_filter
        id_columns = [name for name, dtype in matching.dtypes if dtype == "bigint"]
        partitions, *id_ranges = matching.agg(
            F.collect_set(self._partition.cast("string")),
            *(F.array(F.min(name), F.max(name)) for name in id_columns),
        ).first()
        for name, (min_id, max_id) in zip(id_columns, id_ranges, strict=True):
            range_filter &= F.col(name).between(min_id, max_id)
        return {
            part: layout[part] for part in partitions if part in layout
        }, range_filter

    def _current(
        self,
        layout: Layout,
        matching: DataFrame | None = None,
        known: Column | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Full reads anti-join each partition's large base commit with later ones to avoid sorting it.
        """
        schema = (
            StructType(list(self.schema))
            .add("deleted", "boolean")
            .add("commit", "long")
        )

        def scan_commits(commit_slice: slice) -> DataFrame:
            base_path = f"{self.path}/data"
            paths = [
                f"{base_path}/{commit_dir}/part={part}"
                for part, dirs in layout.items()
                for commit_dir in dirs[commit_slice]
            ]
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            df = df if known is None else df.filter(known)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        if not layout:
            return create_small_df(self.spark, [], self.schema.toDDL())
        base_only_parts = {
            part: dirs for part, dirs in layout.items() if len(dirs) == 1
        }
        if matching is None and 0 < len(base_only_parts) < len(layout):
            # Single-commit partitions need no deduplication, so keep them out of the shuffle.
            updated_parts = {
                part: dirs
                for part, dirs in layout.items()
                if part not in base_only_parts
            }
            return self._current(base_only_parts, known=known).union(
                self._current(updated_parts, known=known)
            )
        if len(base_only_parts) == len(layout):
            current_df = scan_commits(slice(None))
        elif matching is None:
            changes_df = get_latest_records(
                scan_commits(slice(1, None)), self.key, ["commit"]
            )
            current_df = (
                scan_commits(slice(1))
                .join(changes_df, self.key, "left_anti")
                .unionByName(changes_df)
            )
        else:
            current_df = get_latest_records(
                scan_commits(slice(None)), self.key, ["commit"]
            )
        return current_df.filter(~F.col("deleted")).select(self.schema.names)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        return df.select(*self.schema.names, is_deleted.alias("deleted"))

    def _write(self, batch_id: str, df: DataFrame, layout: Layout) -> _Commit:
        commit_number = max(
            (int(commit.number) + 1 for commit in self._commits()), default=0
        )
        commit = _Commit(f"{commit_number:010d}", f"a{uuid.uuid4().hex}", batch_id)
        commit_dir = f"{self.path}/data/{commit.folder}"
        partitioned_df = df.withColumn("part", self._partition).hint(
            "rebalance", "part"
        )
        partitioned_df.sortWithinPartitions("part", *self.key).write.partitionBy(
            "part"
        ).parquet(commit_dir)
        for name in files.list_names(self.spark, commit_dir):
            if name.startswith("part="):
                layout.setdefault(name.removeprefix("part="), []).append(commit.folder)
        files.write_text(self.spark, f"{commit_dir}/_layout.json", json.dumps(layout))
        return commit

    def _publish(self, commit: _Commit) -> None:
        previous_commits = self._commits()
        files.write_text(self.spark, self._mark(commit))
        # Archive older markers by batch ID to keep the commit listing short.
        for old_commit in previous_commits[:-_COMMITS_BETWEEN_COMPACTIONS]:
            files.make_folder(self.spark, f"{self.path}/folded")
            files.rename(
                self.spark,
                self._mark(old_commit),
                f"{self.path}/folded/{old_commit.batch}",
            )

    def _mark(self, commit: _Commit) -> str:
        return f"{self.path}/commits/{'.'.join(commit)}"

    def _commits(self) -> list[_Commit]:
        markers = files.list_names(self.spark, f"{self.path}/commits")
        return [_Commit(*marker.split(".", 2)) for marker in markers]

    def _layout(self) -> Layout:
        if not (commits := self._commits()):
            return {}
        latest_commit_dir = f"{self.path}/data/{commits[-1].folder}"
        return json.loads(
            files.read_bytes(self.spark, f"{latest_commit_dir}/_layout.json")
        )
