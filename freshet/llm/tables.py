"""Schemas, readers and id deduplication for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.runtime import files
from freshet.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing.

    A single file that is too small to split is repartitioned across all cores.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if files.is_folder(spark, path) or files.size(spark, path) > _ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate rows by the id in the first column.

    Rows with a null id are dropped. For duplicate ids, the row that sorts last by the remaining
    columns is kept. The ids are checked first to avoid shuffling a table that has no duplicates.
    """
    id_col, *value_cols = df.columns
    df = df.filter(F.col(id_col).isNotNull())
    if not df.groupBy(id_col).count().filter(F.col("count") > 1).count():
        return df
    return (
        df.groupBy(id_col)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(id_col, "row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id`` (see :func:`deduplicate_by_id`); null text becomes empty."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text))
