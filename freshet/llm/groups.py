"""Skew-tolerant group aggregates, joined back to each row of the group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.staging import Staged
from freshet.runtime.session import shuffle_partitions


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` among rows with the same ``key_col``.

    Groups are salted by a hash of the value. The final aggregation sees one partial minimum per
    salt, and is joined back on key and salt. ``df`` is scanned twice, so it should be materialized.
    """
    salt = F.pmod(F.xxhash64(value_col), F.lit(shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    partial_mins = salted.groupBy(key_col, "salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key_col))
    )
    return salted.join(group_mins, [key_col, "salt"]).drop("salt")


class ExactDuplicates:
    """Exact duplicates identified by SHA-256, so expensive work runs once per distinct text.

    ``later`` has ``doc_id``, ``n_bytes`` and ``first_id`` for rows duplicating a smaller id's text.
    ``originals`` holds the remaining rows of ``texts``, and ``n_bytes`` is the size of all texts.
    """

    def __init__(self, texts: DataFrame):
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        hashed = texts.select("doc_id", digest, F.octet_length("text").alias("n_bytes"))
        digests = Staged(hashed, "digests", n_bytes=F.sum("n_bytes"))
        with_first_id = with_group_minimum(digests.rows, "digest", "doc_id", "first_id")
        duplicates = with_first_id.filter(F.col("first_id") < F.col("doc_id")).drop(
            "digest"
        )
        self.texts = texts
        self.n_bytes: int = digests.figures["n_bytes"] or 0
        self.later = Staged(duplicates, "copies")
        self.originals = texts.join(self.later.as_lookup(), "doc_id", "left_anti")
        digests.discard()
