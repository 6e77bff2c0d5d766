"""Salted joins for skewed keys.

Spark splits skewed partitions automatically only in some plans, and only once shuffle statistics
are available. Salting spreads a hot key across tasks in any plan without changing the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.runtime.session import (
    join_rows_per_key,
    shuffle_partitions,
    create_small_df,
)


class HotKeys:
    """Join keys with too many rows for one task, and the number of salts for each.

    ``counts_df`` has one row per key, with the key columns and a ``count``. At most one key per
    shuffle partition is tracked, as a hash, which bounds the data collected and broadcast. Any key
    beyond that limit has fewer rows than an average partition.
    """

    def __init__(self, counts_df: DataFrame):
        spark = counts_df.sparkSession
        max_rows = join_rows_per_key(spark)
        n_partitions = shuffle_partitions(spark)
        hash_expr = F.xxhash64(*counts_df.drop("count").columns)
        hot_keys_df = counts_df.filter(F.col("count") > max_rows).select(
            hash_expr, "count"
        )
        self.salts = {
            key_hash: min(math.ceil(count / max_rows), n_partitions)
            for key_hash, count in hot_keys_df.orderBy(F.desc("count")).take(
                n_partitions
            )
        }

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        join_keys: Sequence[str],
        salt_by: str,
        keep_unmatched: bool = False,
    ) -> DataFrame:
        """Inner join on ``join_keys``, or left join if ``keep_unmatched`` is set.

        For hot keys, ``left_df`` is salted by its ``salt_by`` column and ``right_df`` is replicated
        for each salt. The join keys must match the types and order of the counted key columns.
        """
        how = "left" if keep_unmatched else "inner"
        if not self.salts:
            return left_df.join(right_df, list(join_keys), how)
        salt_counts_df = create_small_df(
            left_df.sparkSession, self.salts.items(), "_key long, _salts long"
        )

        def with_salt_counts(df: DataFrame) -> DataFrame:
            hashed_df = df.withColumn("_key", F.xxhash64(*join_keys))
            return hashed_df.join(F.broadcast(salt_counts_df), "_key", "left")

        n_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(salt_by), n_salts).alias("_salt")
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
        salted_df = with_salt_counts(left_df).select(*left_df.columns, row_salt)
        replicated_df = with_salt_counts(right_df).select(*right_df.columns, all_salts)
        return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
