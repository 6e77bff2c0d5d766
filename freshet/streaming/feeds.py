"""Streaming sources for landing directories and historical table replay."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet.runtime import files
from freshet.runtime.output import JobOutput
from freshet.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3
_MIN_FILE_BYTES = 2**19

# Arrival timestamp column for each table.
ARRIVAL_COLUMNS = {
    "rain_sheets": "received_at",
    "flood_reports": "dt_carga",
    "labelled_days": "loaded_at",
    "score_requests": "requested_at",
}


def read_folder_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path`` recursively, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    output: JobOutput,
    data_dir: str,
    table: str,
    num_batches: int = REPLAY_BATCHES,
    without: Sequence[str] = (),
) -> DataFrame:
    """Stream all rows of a table in approximately ``num_batches`` micro-batches.

    A directory-backed table is streamed in place, including files added later. A micro-batch reads
    whole files, so a single-file table is first range-partitioned by arrival time, once per output
    directory. That copy excludes the columns in ``without``.
    """
    spark = output.spark
    path = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    if files.is_folder(spark, path):
        return read_folder_stream(
            spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
        )
    max_files_by_size = math.ceil(
        files.size(spark, path) / num_batches / _MIN_FILE_BYTES
    )
    files_per_batch = min(max_files_by_size, spark.sparkContext.defaultParallelism)
    history = df.drop(*without).repartitionByRange(
        num_batches * files_per_batch, ARRIVAL_COLUMNS[table]
    )
    output.add_part(f"landing/{table}", "history", history)
    return read_folder_stream(
        spark, output.path(f"landing/{table}"), table, files_per_batch
    )
