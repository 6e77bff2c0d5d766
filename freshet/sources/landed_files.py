"""Read directories of small files, such as workbooks, GeoJSON pages or notes, one row per file."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.runtime import files
from freshet.runtime.session import create_small_df

_MAX_FETCHED_BYTES = 64 * 2**20


def read_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Read matching files as ``file_name``, ``saved_at`` (UTC mtime) and binary ``content``.

    Returns one row per file, excluding ``_SUCCESS`` and dotfiles.
    """
    raw_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    files_df = raw_df.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.unix_millis("modificationTime").alias("changed"),
        "content",
    )
    if skipped_files := list(_read_skipped_files(spark, directory, pattern)):
        files_df = files_df.union(
            create_small_df(
                spark, skipped_files, "name string, changed long, content binary"
            )
        )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    saved_at = F.timestamp_add("MILLISECOND", "changed", epoch).alias("saved_at")
    return files_df.select("file_name", saved_at, "content")


def read_text_files(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame:
    """Like :func:`read_files`, but decode UTF-8 into ``body``. Invalid bytes become U+FFFD."""
    body = F.make_valid_utf8(F.col("content").cast("string"))
    return read_files(spark, directory, pattern).select(
        "file_name", "saved_at", body.alias("body")
    )


def _read_skipped_files(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[tuple]:
    """Yield the files that Spark skips: empty files and those whose name starts with ``_``.

    The latter are read on the driver, up to a total size limit. Files that exceed it get null
    content, so jobs report them as unusable.
    """
    fs, glob_path = files.get_fs_and_path(spark, f"{directory}/{pattern}")
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    underscore_files = (
        fs.globStatus(files.get_fs_and_path(spark, f"{directory}/_*")[1], glob_filter)
        or ()
    )
    statuses = (*underscore_files, *_find_empty_files(spark, fs.globStatus(glob_path)))
    status_by_path = {status.getPath().toString(): status for status in statuses}
    remaining_bytes = _MAX_FETCHED_BYTES
    for status in status_by_path.values():
        size = status.getLen()
        name = status.getPath().getName()
        if status.isFile() and name != "_SUCCESS" and not name.startswith("."):
            content = (
                files.read_bytes(spark, f"{directory}/{name}")
                if size <= remaining_bytes
                else None
            )
            remaining_bytes -= len(content or b"")
            yield name, status.getModificationTime(), content


def _find_empty_files(spark: SparkSession, statuses) -> list:
    """Return the zero-length entries of a listing, fetching all sizes from the JVM in one call."""
    if not statuses:
        return []
    commons = spark._jvm.org.apache.commons.collections4
    sizes = commons.CollectionUtils.collect(
        commons.IteratorUtils.getIterator(statuses),
        commons.TransformerUtils.invokerTransformer("getLen"),
    )
    return [
        statuses[i] for i, size in enumerate(json.loads(sizes.toString())) if not size
    ]
