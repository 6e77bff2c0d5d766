"""Tests that time series windows match a reference loop regardless of segmentation."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from freshet.operators import series
from freshet.operators.features import (
    STATION_DAY_SERIES,
    with_antecedent_indices,
    with_row_features,
)
from freshet.operators.ordering import with_running_totals, with_global_row_index
from freshet.plans import features, features_sql
from freshet.runtime.session import SERIES_ROWS_SETTING
from tests.building import NAN, make_df, make_labelled_day, collect_sorted
from tests.comparing import assert_matches_sql


def reference_decayed_sums(amounts, decay):
    return list(itertools.accumulate(amounts, lambda acc, amount: acc * decay + amount))


@pytest.fixture(scope="module")
def hot_days():
    """Return skewed rows: one hot station with half its rows on a single day, and two small stations."""
    rng = random.Random(2)
    hot_rows = [
        make_labelled_day(
            n, "hot", min(n, 4000), rng.choice([0.0, 0.0, rng.uniform(0, 200)])
        )
        for n in range(8000)
    ]
    return hot_rows + [
        make_labelled_day(9000 + n, "ab"[n // 40], n, float(n)) for n in range(80)
    ]


@pytest.mark.parametrize("rows_per_task", [100_000, 1000])
def test_row_features_match_reference_loop(
    spark, hot_days, configure, many_partitions, rows_per_task
):
    configure(SERIES_ROWS_SETTING, rows_per_task)
    features_df = with_row_features(make_df(spark, "labelled_days", hot_days))
    expected = []
    for _, station_rows in itertools.groupby(hot_days, key=lambda row: row["posto"]):
        rain = [row["chuva_mm"] for row in station_rows]
        for i, antecedent_index in enumerate(reference_decayed_sums(rain, 0.9)):
            lag = rain[i - 3] if i >= 3 else None
            expected += [lag, sum(rain[max(i - 29, 0) : i + 1]), antecedent_index]
    actual = collect_sorted(features_df, "row_id", "chuva_lag3", "acum_30d", "api")
    assert [value for row in actual for value in row[1:]] == pytest.approx(
        expected, abs=1e-10
    )


def test_long_series_is_windowed_in_bounded_segments(spark, hot_days, configure):
    configure(SERIES_ROWS_SETTING, 500)

    def with_row_number(df, series_spec):
        return df.withColumn("place", F.row_number().over(series_spec.window))

    days_df = make_df(spark, "labelled_days", hot_days)
    windowed_df = series.apply_series_windows(
        days_df, STATION_DAY_SERIES, 100, with_row_number
    )
    assert tuple(windowed_df.agg(F.count("*"), F.max("place")).first()) == (
        len(hot_days),
        600,
    )


def test_handles_more_long_series_than_filter_key_limit(
    spark, awkward_dir, configure, monkeypatch
):
    configure(SERIES_ROWS_SETTING, 20)
    monkeypatch.setattr(series, "_MOST_NAMED_SERIES", 2)
    result_df = features.all_day_features(spark, awkward_dir)
    assert_matches_sql(result_df, features_sql.ALL_DAY_FEATURES, awkward_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.rainy_day_features, features_sql.RAINY_DAY_FEATURES),
        (features.risk_class_features, features_sql.RISK_CLASS_FEATURES),
        (features.latest_station_features, features_sql.LATEST_FEATURES),
        (features.antecedent_index_long_series, features_sql.LONG_SERIES_INDEX),
    ],
    ids=["rainy", "risk", "latest", "copies"],
)
def test_segmenting_series_does_not_change_results(
    spark, awkward_dir, configure, many_partitions, job, sql
):
    configure(SERIES_ROWS_SETTING, 70)
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_antecedent_indices_with_extreme_decays_and_outlier(spark):
    rain = [1e60 if n == 100 else float(n % 17) for n in range(5000)]
    days_df = make_df(
        spark,
        "labelled_days",
        [make_labelled_day(n, "A", n, x) for n, x in enumerate(rain)],
    )
    decays = {"fast": 0.01, "usual": 0.9, "slow": 0.999}
    indices_df = with_antecedent_indices(
        days_df, STATION_DAY_SERIES, F.col("chuva_mm"), decays
    )
    _, *index_columns = zip(*collect_sorted(indices_df, "row_id", *decays))
    for column, decay in zip(index_columns, decays.values()):
        assert column == pytest.approx(reference_decayed_sums(rain, decay), rel=1e-12)


@pytest.mark.parametrize("decay", [0, 1, -0.5])
def test_rejects_out_of_range_decay(decay):
    with pytest.raises(ValueError):
        series.decay_memory(decay)


def test_calendar_index_over_decades_with_gaps(spark, data_with):
    offsets = [*range(-20_000, -15_000, 7), *range(0, 5000, 11)]
    days = [
        make_labelled_day(i, "A", offset, float(i % 50))
        for i, offset in enumerate(offsets)
    ]
    data_dir = data_with(labelled_days=days)
    result_df = features.calendar_day_features(spark, data_dir)
    assert_matches_sql(result_df, features_sql.CALENDAR_DAY_FEATURES, data_dir)


def test_rainy_lags_skip_dry_and_missing_days(spark, data_with):
    rain = [5.0, 0.0, 6.0, NAN, 7.0, 4.99, None, 8.0]
    data_dir = data_with(
        labelled_days=[make_labelled_day(n, "A", n, x) for n, x in enumerate(rain)]
    )
    features_df = features.rainy_day_features(spark, data_dir)
    assert collect_sorted(
        features_df, "row_id", "chuva_lag1", "chuva_lag3", "acum_7d"
    ) == [(7, 7.0, 5.0, 26.0)]


def test_window_of_zeros_sums_to_exactly_zero(spark, data_with):
    rain = [0.1, 1e9, 0.7, 0.0, 0.0, 0.0]
    data_dir = data_with(
        labelled_days=[make_labelled_day(n, "A", n, x) for n, x in enumerate(rain)]
    )
    assert collect_sorted(
        features.all_day_features(spark, data_dir), "row_id", "acum_3d"
    )[-1] == (5, 0.0)


def test_global_row_index_is_contiguous_across_partitions(spark, many_partitions):
    indexed_df = with_global_row_index(spark.range(1000), "at", [F.desc("id")])
    assert collect_sorted(indexed_df) == [(n, 999 - n) for n in range(1000)]


def test_running_totals_restart_for_each_key(spark, many_partitions):
    df = spark.range(1000).withColumn("key", F.col("id") >= 700)
    actual = collect_sorted(
        with_running_totals(df, ["key"], ["id"], s=F.col("id")), "id", "s", "s_all"
    )
    groups = (range(700), range(700, 1000))
    assert actual == [
        (n, s, sum(ids))
        for ids in groups
        for n, s in zip(ids, reference_decayed_sums(ids, 1))
    ]
