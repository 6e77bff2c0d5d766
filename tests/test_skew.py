"""Tests comparing salted joins with unsalted joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from freshet.operators.skew import HotKeys
from freshet.plans import maintenance, maintenance_sql
from freshet.runtime.session import JOIN_ROWS_SETTING, create_small_df
from tests.comparing import assert_matches_sql


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame split into equal thirds: one hot key, null keys and unique keys."""
    configure(JOIN_ROWS_SETTING, 20)
    keys = (("hot", None, f"k{i}")[i % 3] for i in range(900))
    return create_small_df(spark, enumerate(keys), "id long, key string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_rows = [
        ("hot", 1),
        ("hot", 2),
        ("hot", 2),
        (None, 3),
        ("k2", 4),
        ("absent", 5),
    ]
    right_df = create_small_df(spark, right_rows, "key string, value int")
    hot_keys = HotKeys(skewed.groupBy("key").count())
    salted_df = hot_keys.join(
        skewed, right_df, ["key"], "id", keep_unmatched=how == "left"
    )
    unsalted_df = skewed.join(right_df, "key", how)
    assert len(hot_keys.salts) == 2
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_hot_key_is_spread_across_partitions(spark, skewed, configure):
    configure("spark.sql.shuffle.partitions", 31)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    right_df = create_small_df(spark, [("hot",)], "key string")
    joined_df = HotKeys(skewed.groupBy("key").count()).join(
        skewed, right_df, ["key"], "id"
    )
    partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 300 and max(partition_sizes.values()) < 100


def test_only_most_frequent_keys_are_salted(spark, configure):
    configure(JOIN_ROWS_SETTING, 20)
    counts_df = spark.range(104).select("id", F.col("id").alias("count"))
    assert sorted(HotKeys(counts_df).salts.values()) == [5, 5, 5, 5, 5, 6, 6, 6]
    assert HotKeys(counts_df.limit(0)).salts == {}


def test_feature_refresh_with_salted_stations_matches_full_rebuild(
    spark, small_dir, configure
):
    configure(JOIN_ROWS_SETTING, 5)
    refreshed_df = maintenance.refresh_features_late_days(spark, small_dir)
    assert_matches_sql(refreshed_df, maintenance_sql.REPAIRED_FEATURES, small_dir)
