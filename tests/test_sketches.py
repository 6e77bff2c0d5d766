"""Tests that sketch-based profiles match exact results within their error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from freshet.plans import ingest_sql, quality, quality_sql
from tests.building import report, make_sheet, collect_sorted
from tests.comparing import run_sql


def assert_quantiles_are_close(spark, data_dir):
    amounts_by_month = defaultdict(list)
    for reading in run_sql(ingest_sql.DAILY_RAIN, data_dir).to_pylist():
        if reading["chuva_mm"] >= 5:
            amounts_by_month[reading["data_obs"].month].append(reading["chuva_mm"])
    actual = collect_sorted(quality.approx_rain_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(amounts_by_month)
    for month, pct, n, quantile in actual:
        amounts = np.array(amounts_by_month[month])
        assert n == len(amounts) and quantile in amounts
        assert (amounts < quantile).sum() <= (pct / 100 + 0.001) * n + 1
        assert (amounts <= quantile).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_quantiles_on_edge_case_sheets(spark, awkward_dir):
    assert_quantiles_are_close(spark, awkward_dir)


def test_approx_quantiles_when_input_exceeds_sketch_capacity(spark, data_with):
    rng = random.Random(5)
    amounts = ({n: rng.expovariate(0.03) for n in range(1, 32)} for _ in range(3000))
    sheets = [make_sheet(i, "A", 2024, "Jan", cells) for i, cells in enumerate(amounts)]
    assert_quantiles_are_close(spark, data_with(rain_sheets=sheets))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_distinct_street_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    monthly_rows = run_sql(quality_sql.MONTHLY_STREETS, data_dir).to_pylist()
    exact_counts = sorted(tuple(row.values()) for row in monthly_rows)
    assert collect_sorted(quality.approx_monthly_report_reach(spark, data_dir)) == [
        (*row[:3], pytest.approx(row[3], rel=0.03)) for row in exact_counts
    ]


def test_distinct_street_count_ignores_case_order_and_duplicates(spark, data_with):
    reports = [
        report(n, "2024-01-05", f"d{n % 7}", street=f"rua {n}") for n in range(60_000)
    ]
    uppercased = [
        {**row, "logradouro": row["logradouro"].upper()} for row in reversed(reports)
    ]
    no_street = [report(-1, "2024-02-05", "d")]
    baseline, with_duplicates = (
        collect_sorted(
            quality.approx_monthly_report_reach(spark, data_with(flood_reports=rows))
        )
        for rows in (reports, uppercased + reports + no_street)
    )
    assert baseline == [(2024, 1, 60_000, pytest.approx(60_000, rel=0.03))]
    assert with_duplicates == [(2024, 1, 120_000, baseline[0][3]), (2024, 2, 1, 0)]


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(
    spark, data_with
):
    names = ["hot"] * 30_000 + ["Sé", "SÉ"] * 50 + ["sé "] * 49 + [None] * 500
    names += [f"typo {n}" for n in range(69_851)]
    random.Random(6).shuffle(names)
    data_dir = data_with(
        flood_reports=[report(i, None, name) for i, name in enumerate(names)]
    )
    exact_counts = Counter(name.upper() for name in names if name)
    assert collect_sorted(quality.approx_busiest_district_names(spark, data_dir)) == [
        (name, pytest.approx(exact_counts[name], abs=11), 100_000)
        for name in ("HOT", "SÉ")
    ]
