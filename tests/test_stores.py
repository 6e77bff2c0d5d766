"""Stored tables reach the same state despite out-of-order batches, replays and failures."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from freshet.operators.readings import pack_days
from freshet.plans import labelling_sql, maintenance, maintenance_sql
from freshet.plans.inputs import Inputs
from freshet.stores import table
from freshet.stores.daily_rain import DailyRainStore
from freshet.stores.features import FeatureStore
from freshet.stores.labels import LabelStore
from freshet.stores.reports import ReportStore
from freshet.stores.table import StoredTable
from freshet.stores.wetness import WetnessStore
from tests.awkward import edge_case_tables
from tests.building import (
    parse_date,
    make_df,
    make_labelled_day,
    report,
    make_sheet,
    collect_sorted,
    read_output_rows,
)
from tests.comparing import assert_matches_sql, get_executed_plan
from tests.stopping import Stop, stopping_at_commit


def values(spark, **values_by_key):
    return spark.createDataFrame(
        list(values_by_key.items()), "k string, v long"
    ).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "k string, v long", key=["k"])


def test_commit_upserts_by_key_and_is_idempotent(spark, keyed):
    assert keyed.read().collect() == []
    keyed.commit("first", values(spark, a=1, b=1))
    keyed.commit("second", values(spark, b=2, c=2))
    keyed.commit("first", values(spark, a=1, b=1))
    assert collect_sorted(keyed.read()) == [("a", 1), ("b", 2), ("c", 2)]


def test_small_update_does_not_shuffle_large_base_commit(spark, keyed):
    keyed.commit("bulk", spark.range(20_000).selectExpr("string(id) AS k", "id AS v"))
    keyed.commit("few", values(spark, **{"7": -7, "new": -1}))
    assert keyed.read().count() == 20_001
    assert collect_sorted(keyed.read().filter("v < 0 OR k = '7'")) == [
        ("7", -7),
        ("new", -1),
    ]
    assert "LeftAnti, BuildRight" in get_executed_plan(keyed.read())


def test_uncommitted_rows_are_not_visible(spark, keyed):
    with stopping_at_commit(1), pytest.raises(Stop):
        keyed.commit("first", values(spark, a=1))
    assert not keyed.has("first")
    keyed.commit("first", values(spark, b=1))
    assert collect_sorted(keyed.read()) == [("b", 1)]


def test_compaction_preserves_rows_and_batch_ids(spark, keyed, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "_COMMITS_BETWEEN_COMPACTIONS", 2)
    for n in range(6):
        keyed.commit(f"batch.{n}", values(spark, last=n, **{f"k{n}": n}))
    assert collect_sorted(keyed.read()) == [
        *((f"k{n}", n) for n in range(6)),
        ("last", 5),
    ]
    assert len(keyed.read().inputFiles()) == 2
    assert all(keyed.has(f"batch.{n}") for n in range(6))
    assert len(list(tmp_path.glob("commits/0*"))) == 3


def test_lookups_and_compaction_skip_unrelated_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "_COMMITS_BETWEEN_COMPACTIONS", 2)
    store = StoredTable(spark, str(tmp_path), "k string, v long", ["k"], F.length("k"))
    store.commit("first", values(spark, a=1, b=1, c=1, d=1, far=1))
    store.commit(
        "second", values(spark, d=2, c=0).withColumn("deleted", F.col("v") == 0)
    )
    keys_df = values(spark, b=0, c=0, d=0).select("k")
    assert collect_sorted(store.read(matching=keys_df)) == [("b", 1), ("d", 2)]
    assert collect_sorted(store.read(matching=keys_df.limit(0))) == []
    assert all("/part=1/" in path for path in store.read(matching=keys_df).inputFiles())
    store.commit("third", values(spark, a=3))
    assert collect_sorted(store.read()) == [("a", 3), ("b", 1), ("d", 2), ("far", 1)]
    assert len(store.read().inputFiles()) == 2
    assert len(list(tmp_path.glob("data/*/*/part=3"))) == 1


@contextmanager
def only_readable(folder, part: int):
    """Temporarily corrupt the Parquet files outside partition `part` so reading them fails."""
    other_paths = [
        path for path in folder.rglob("*.parquet") if path.parent.name != f"part={part}"
    ]
    original_contents = [path.read_bytes() for path in other_paths]
    assert other_paths
    for path in other_paths:
        path.write_bytes(b"unreadable")
    yield
    for path, content in zip(other_paths, original_contents):
        path.write_bytes(content)


def test_late_sheet_merge_reads_only_its_month_partition(spark, tmp_path):
    store = DailyRainStore(spark, str(tmp_path))
    history = [
        make_sheet(year, "A", year, "Jan", {1: 1.0, 2: 2.0})
        for year in (2020, 2021, 2022)
    ]
    store.merge("history", pack_days(make_df(spark, "rain_sheets", history)))
    late_sheet = make_sheet(9, "A", 2021, "Jan", {2: 9.0}, "2025-01-01")
    with only_readable(tmp_path, 202101):
        store.merge("late", pack_days(make_df(spark, "rain_sheets", [late_sheet])))
    assert collect_sorted(store.read(), "sheet_id", "chuva_mm") == [
        (9, 9.0),
        (2020, 1.0),
        (2020, 2.0),
        (2022, 1.0),
        (2022, 2.0),
    ]


def test_corrected_day_updates_station_without_scanning_history(spark, tmp_path):
    store = WetnessStore(spark, str(tmp_path))
    days = [make_labelled_day(1, "A", 0, 10.0), make_labelled_day(2, "A", 30, 5.0)]
    store.merge(
        "history",
        make_df(spark, "labelled_days", [*days, make_labelled_day(3, "A", 32, 1.0)]),
    )
    with only_readable(tmp_path / "days", 202201):
        store.merge(
            "late",
            make_df(spark, "labelled_days", [make_labelled_day(4, "A", 30, 2.0)]),
        )
    expected_api = pytest.approx(10 * 0.9**32 + 2 * 0.81 + 1)
    assert collect_sorted(store.read()) == [
        ("A", parse_date("2022-02-02"), 3, 3.0, 3.0, 3.0, expected_api)
    ]


def test_daily_rain_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    sheets_df = Inputs(spark, awkward_dir).sheets()
    store = DailyRainStore(spark, str(tmp_path))
    for batch_id, bucket in enumerate([2, 0, 1, 2]):
        store.merge(str(batch_id), sheets_df.filter(F.col("sheet_id") % 3 == bucket))
    assert_matches_sql(store.read(), maintenance_sql.CURRENT_DAILY_RAIN, awkward_dir)


def test_report_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    reports_df = Inputs(spark, awkward_dir).table("flood_reports")
    store = ReportStore(spark, str(tmp_path))
    for batch_id, year in enumerate([2024, 2025, 2023, 2024]):
        store.merge(str(batch_id), reports_df.filter(F.year("dt_carga") == year))
    assert store.read().columns == [*reports_df.columns, "n_versions"]
    assert store.read().filter("geom.coordinates[0] = report_id").count() == 250
    current_df = store.read().drop("descricao", "geom", "dt_carga")
    assert_matches_sql(current_df, maintenance_sql.CURRENT_REPORTS, awkward_dir)


def test_late_reports_rewrite_only_affected_days(spark, awkward_dir, tmp_path):
    changed_df = maintenance.refresh_labels_late_reports(
        spark, awkward_dir, str(tmp_path)
    )
    (late_commit,) = tmp_path.glob("labels/data/commit=*1/*")
    assert read_output_rows(late_commit, "sheet_id", "data_obs") == collect_sorted(
        changed_df, "sheet_id", "data_obs"
    )
    stored_df = LabelStore(spark, str(tmp_path / "labels")).read()
    assert_matches_sql(stored_df, labelling_sql.FLOOD_LABELS, awkward_dir)


def test_late_day_rewrites_only_subsequent_days(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    days = [make_labelled_day(n, "AB"[n // 10], 2 * n, 9.0) for n in range(20)]
    store.merge("first", make_df(spark, "labelled_days", days))
    store.merge(
        "late", make_df(spark, "labelled_days", [make_labelled_day(99, "A", 15, 50.0)])
    )
    (late_commit,) = tmp_path.glob("data/commit=*1/*")
    rewritten_rows = read_output_rows(late_commit, "row_id", "chuva_lag1", "added_by")
    assert rewritten_rows == [(8, 50.0, "first"), (9, 9.0, "first"), (99, 9.0, "late")]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (maintenance.upsert_daily_rain, maintenance_sql.CURRENT_DAILY_RAIN),
        (maintenance.upsert_flood_reports, maintenance_sql.CURRENT_REPORTS),
        (maintenance.refresh_labels_late_reports, maintenance_sql.CORRECTED_LABELS),
        (maintenance.refresh_features_late_days, maintenance_sql.REPAIRED_FEATURES),
    ],
    ids=["rain", "reports", "labels", "features"],
)
def test_jobs_recover_from_failed_commit(spark, awkward_dir, tmp_path, job, sql):
    with stopping_at_commit(2), pytest.raises(Stop):
        job(spark, awkward_dir, str(tmp_path))
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (maintenance.upsert_flood_reports, maintenance_sql.CURRENT_REPORTS),
        (maintenance.refresh_labels_late_reports, maintenance_sql.CORRECTED_LABELS),
    ],
    ids=["reports", "labels"],
)
def test_incremental_run_ingests_new_reports(
    spark, data_with, awkward_dir, tmp_path, job, sql
):
    job(
        spark,
        data_with(flood_reports=edge_case_tables()["flood_reports"][::2]),
        str(tmp_path),
    )
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)


def test_merges_new_sheet_batch_with_same_row_count(spark, data_with, tmp_path):
    for sheet in (
        make_sheet(1, "A", 2024, "Jan", {1: 3.0}),
        make_sheet(2, "A", 2024, "Fev", {1: 4.0}),
    ):
        rain_df = maintenance.upsert_daily_rain(
            spark, data_with(rain_sheets=[sheet]), str(tmp_path)
        )
    assert collect_sorted(rain_df) == [
        ("A", parse_date("2024-01-01"), 3.0, 1),
        ("A", parse_date("2024-02-01"), 4.0, 2),
    ]


def test_merges_new_report_batch_with_same_row_count(spark, data_with, tmp_path):
    for load_date, street in (
        ("2024-01-10", "Old Street"),
        ("2024-01-11", "New Street"),
    ):
        data_dir = data_with(
            flood_reports=[report(1, "2024-01-09", "North", load_date, street)]
        )
        reports_df = maintenance.upsert_flood_reports(spark, data_dir, str(tmp_path))
    assert collect_sorted(reports_df) == [(1, "2024-01-09", "North", "New Street", 2)]


def test_merges_late_days_and_corrections_with_same_row_count(
    spark, data_with, tmp_path
):
    on_time_days = [make_labelled_day(n, "A", 10 * n, 10.0) for n in range(4)]

    def run_refresh(late_day):
        data_dir = data_with(labelled_days=[*on_time_days, late_day])
        features_df = maintenance.refresh_features_late_days(
            spark, data_dir, str(tmp_path)
        )
        return collect_sorted(features_df, "row_id", "chuva_mm", "chuva_lag1", "is_new")

    assert run_refresh(make_labelled_day(8, "A", 35, 20.0, delay=9)) == [
        (3, 10, 10, False),
        (8, 20, 10, True),
    ]
    assert run_refresh(make_labelled_day(9, "A", 25, 30.0, delay=9)) == [
        (3, 10, 30, False),
        (8, 20, 10, False),
        (9, 30, 10, True),
    ]
    assert run_refresh(make_labelled_day(9, "A", 25, 0.0, delay=9)) == [
        (3, 10, 10, False),
        (8, 20, 10, False),
    ]


def test_labels_refresh_when_inputs_change_with_same_row_count(
    spark, data_with, tmp_path
):
    def run_refresh(rain_mm, district, late_day):
        data_dir = data_with(
            districts=[
                {"district_id": n, "district_name": "", "stem": f"D{n}"} for n in (1, 2)
            ],
            stations=[{"posto": "A", "district_id": district}],
            rain_sheets=[make_sheet(1, "A", 2024, "Jan", {1: rain_mm, 2: 9.0})],
            flood_reports=[report(1, f"2024-01-0{late_day}", "D1")],
        )
        maintenance.refresh_labels_late_reports(spark, data_dir, str(tmp_path))
        stored_df = LabelStore(spark, str(tmp_path / "labels")).read()
        return collect_sorted(stored_df, "chuva_mm", "district_id", "n_eventos")

    assert run_refresh(1.0, district=1, late_day=1) == [(1.0, 1, 1), (9.0, 1, 0)]
    assert run_refresh(1.0, district=1, late_day=2) == [(1.0, 1, 0), (9.0, 1, 1)]
    assert run_refresh(2.0, district=2, late_day=2) == [(2.0, 2, 0), (9.0, 2, 0)]
    assert run_refresh(1.0, district=1, late_day=1) == [(1.0, 1, 1), (9.0, 1, 0)]
