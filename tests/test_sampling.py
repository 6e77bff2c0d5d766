"""Tests for train/test splits and oversampling: exact counts, unbiased sampling and determinism."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from freshet.functions.numbers import seeded_hash
from freshet.operators import sampling
from freshet.plans import datasets, features_sql
from freshet.settings import EVENT_FEATURES
from tests.building import read_report, collect_sorted, read_output_rows
from tests.comparing import run_sql

# (positive count, negative count, target positive count after oversampling)
TARGETS = [
    (3, 100, 25),
    (92, 3807, 951),
    (7, 4, 7),
    (10, 2, 6),
    (5, 0, 0),
    (0, 5, 0),
    (1, 172, 42),
]


def make_labelled_df(spark, n_pos, n_neg):
    return spark.range(n_pos + n_neg).withColumn("y", (F.col("id") < n_pos).cast("int"))


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ({0: 3914, 1: 92}, {0: 1174, 1: 28}),
        ({0: 5, 1: 5}, {0: 2, 1: 1}),
        ({0: 2, 1: 3, 2: 5}, {0: 1, 1: 1, 2: 1}),
        ({1: 4}, {1: 2}),
        ({}, {}),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(counts, quotas):
    assert sampling.holdout_quotas(counts) == quotas


def test_oversampling_targets_match_in_python_and_spark(spark):
    assert [(p, n, sampling.positive_target(p, n)) for p, n, _ in TARGETS] == TARGETS
    counts_df = spark.createDataFrame(TARGETS, "p long, n long, wanted long")
    plan_df = counts_df.withColumns(sampling.oversample_plan(F.col("p"), F.col("n")))
    assert collect_sorted(plan_df, "p", "n", "target_pos") == sorted(TARGETS)


@pytest.mark.parametrize("wanted", [0, 1, 4321, 19_999, 20_000])
def test_histogram_sampling_matches_sort_and_limit(spark, monkeypatch, wanted):
    monkeypatch.setattr(sampling, "_MOST_RANKED_ROWS", 1)
    df = spark.range(20_000)
    hash_col = seeded_hash("test", 1, ["id"])
    sampled_df = df.filter(
        sampling.exact_sample_condition(df, 20_000, wanted, hash_col, ["id"])
    )
    assert collect_sorted(sampled_df) == collect_sorted(
        df.orderBy(hash_col).limit(wanted)
    )


def test_hash_ties_are_broken_by_key(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_MOST_RANKED_ROWS", 1)
    df, hash_col = spark.range(10), F.col("id") % 2
    sampled_df = df.filter(sampling.exact_sample_condition(df, 10, 7, hash_col, ["id"]))
    assert [row[0] for row in collect_sorted(sampled_df)] == [0, 1, 2, 3, 4, 6, 8]


def test_holdout_depends_on_seed_not_partitioning(spark):
    def collect_holdout(df, seed):
        split_df = sampling.with_stratified_holdout(df, "y", ["id"], seed=seed)
        return collect_sorted(split_df.filter("is_test"))

    df = make_labelled_df(spark, 92, 3914)
    holdout = collect_holdout(df, 42)
    assert Counter(y for _, y, _ in holdout) == {0: 1174, 1: 28}
    assert all(
        250 < n < 350 for n in Counter(row[0] * 4 // 4006 for row in holdout).values()
    )
    assert (
        collect_holdout(df.repartition(5).sortWithinPartitions(F.desc("id")), 42)
        == holdout
    )
    assert collect_holdout(df, 43) != holdout


@pytest.mark.parametrize(
    ("n_pos", "n_neg"), [(9, 200), (1, 30), (5, 5), (40, 4), (6, 0), (0, 9)]
)
def test_groups_are_split_and_oversampled_independently(spark, n_pos, n_neg):
    df = make_labelled_df(spark, n_pos, n_neg)
    split_df = sampling.with_stratified_holdout(df, "y", ["id"])
    ungrouped_df, counts = sampling.with_oversample_counts(split_df, "y", ["id"])
    ungrouped_rows = collect_sorted(ungrouped_df)
    assert sum(is_test for _, _, is_test, _ in ungrouped_rows) == math.ceil(
        0.3 * (n_pos + n_neg)
    )
    assert (
        sum(n for _, y, is_test, n in ungrouped_rows if y and not is_test)
        == counts["oversampled"][1]
    )

    combined_df = df.withColumn("g", F.lit(0)).union(
        make_labelled_df(spark, 3, 50).withColumn("g", F.lit(1))
    )
    grouped_df = sampling.with_holdout_and_copies_per_group(
        combined_df, "g", "y", ["id"]
    )
    assert collect_sorted(grouped_df.filter("g = 0").drop("g")) == ungrouped_rows


def test_heavily_replicated_row_is_spread_across_partitions(spark):
    df = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 10_000), (4, 95_001)], "id int, copies long"
    )
    exploded_df = sampling.explode_copies(df).withColumn("task", F.spark_partition_id())
    summary_df = exploded_df.groupBy("id").agg(
        F.count("*"), F.count_distinct("copy_no"), F.count_distinct("task") > 1
    )
    assert collect_sorted(summary_df) == [
        (2, 1, 1, False),
        (3, 10_000, 10_000, False),
        (4, 95_001, 95_001, True),
    ]


def test_stratified_split_covers_all_feature_rows(spark, awkward_dir):
    split_rows = collect_sorted(datasets.stratified_split(spark, awkward_dir))
    features = run_sql(features_sql.RAINY_DAY_FEATURES, awkward_dir)
    assert [row_id for row_id, _, _ in split_rows] == sorted(
        features["row_id"].to_pylist()
    )
    quotas = sampling.holdout_quotas(Counter(features["flag_evento"].to_pylist()))
    assert Counter(label for _, label, is_test in split_rows if is_test) == quotas


def test_stable_split_is_determined_by_station_day_and_seed(spark, medium_dir):
    assignments = set(
        collect_sorted(
            datasets.stable_split(spark, medium_dir), "posto", "data_obs", "is_test"
        )
    )
    n_days = len({row[:2] for row in assignments})
    assert len(assignments) == n_days
    assert abs(sum(row[2] for row in assignments) - 0.3 * n_days) < 5 * math.sqrt(
        0.21 * n_days
    )
    reseeded_df = datasets.stable_split(spark, medium_dir, seed=1)
    assert (
        set(collect_sorted(reseeded_df, "posto", "data_obs", "is_test")) != assignments
    )


def test_oversampled_output_has_one_row_per_copy(spark, small_dir, tmp_path):
    plan = collect_sorted(datasets.oversample_events(spark, small_dir, str(tmp_path)))
    n_pos = sum(label for _, label, _ in plan)
    n_neg = len(plan) - n_pos
    target = sampling.positive_target(n_pos, n_neg)
    assert {n for _, label, n in plan if not label} == {1}
    assert {n for _, label, n in plan if label} <= {
        target // n_pos,
        target // n_pos + 1,
    }
    assert Counter(read_output_rows(tmp_path / "balanced", "row_id")) == {
        (row_id,): n for row_id, _, n in plan
    }
    assert sum(n for _, label, n in plan if label) == target > n_pos
    assert read_report(tmp_path, "classes") == {
        "before": {"0": n_neg, "1": n_pos},
        "after": {"0": n_neg, "1": target},
    }


def test_export_oversamples_and_shuffles_training_rows(
    spark, small_dir, tmp_path, many_partitions
):
    rows = collect_sorted(
        datasets.balanced_training_export(spark, small_dir, str(tmp_path))
    )
    test, train = (
        [row[1:] for row in rows if row[0] == subset] for subset in ("test", "train")
    )
    for subset in (test, train):
        assert [seq_no for seq_no, _, _ in subset] == list(range(1, len(subset) + 1))
    test_ids, train_ids = (
        [row_id for _, row_id, _ in subset] for subset in (test, train)
    )
    assert (
        len(set(test_ids)) == len(test) == math.ceil(0.3 * len({*test_ids, *train_ids}))
    )
    assert not set(test_ids) & set(train_ids)
    assert 0.4 < sum(a < b for a, b in zip(train_ids, train_ids[1:])) / len(train) < 0.6
    assert sum(label for _, _, label in train) / len(train) == pytest.approx(
        0.2, abs=0.005
    )
    exported_df = spark.read.parquet(str(tmp_path / "export" / "subset=train"))
    assert exported_df.columns == ["seq_no", "row_id", *EVENT_FEATURES, "flag_evento"]
