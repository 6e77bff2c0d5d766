"""Check reports, evaluations, merges and streams against hand-computed results on small inputs."""

import math

import pytest
from pytest import approx

from freshet.plans import (
    datasets,
    evaluation,
    features,
    ingest,
    maintenance,
    quality,
    scoring,
)
from freshet.streaming import floods, rain, requests
from tests.building import (
    NAN,
    parse_date,
    make_event_model,
    make_labelled_day,
    report,
    make_request,
    make_risk_model,
    make_sheet,
    make_stump,
    collect_sorted,
    write_tables,
    read_output_rows,
)

DEC_30 = parse_date("2023-12-30")
DEC_31 = parse_date("2023-12-31")
JAN_1, JAN_2, JAN_3 = (parse_date(f"2024-01-0{n}") for n in (1, 2, 3))
EXPECTED_RISK_LABELS = [
    "Sem risco",
    "Risco de Inundação Transitável",
    "Risco de Inundação Intransitável",
]

TABLES = {
    "districts": [
        {"district_id": n, "district_name": stem, "stem": stem}
        for n, stem in enumerate(["NORTH", "SOUTH", "EAST", "WEST"], start=1)
    ],
    "stations": [{"posto": "A", "district_id": 1}, {"posto": "a", "district_id": None}],
    "rain_sheets": [
        make_sheet(
            1,
            "A",
            2023,
            "Dez",
            {26: 1.0, 27: -1.0, 28: 0.0, 29: 19.9, 30: 20.0, 31: 59.9},
        ),
        # Two versions of the same monthly sheet with identical arrival timestamps.
        make_sheet(2, "A", 2024, "Jan", {1: 60.0, 2: 5.0, 3: NAN}, "2025-02-01"),
        make_sheet(3, "A", 2024, "Jan", {2: 10.0}, "2025-02-01"),
        make_sheet(4, "a", 2024, "Fev", {1: 2.0, 30: 7.0}),
    ],
    "flood_reports": [
        report(1, "2024-01-01T23:30:00-03:00", "north", street="Quay"),
        report(1, "2024-01-01T23:30:00-03:00", "north", street="Quay"),
        report(1, "03/01/2024", "North", "2025-01-10"),
        report(2, "2024-01-02", "North / South"),
        report(3, "2024-02-30", "East"),
        report(4, "2024-01-01", ""),
        report(5, "2024-01-01", None),
    ],
    "labelled_days": [
        make_labelled_day(1, "A", 0, 10.0),
        make_labelled_day(2, "A", 1, 5.0),
        make_labelled_day(3, "A", 2, 10.0),
        make_labelled_day(4, "A", 2, 20.0, flood=1),
        make_labelled_day(5, "A", 3, NAN),
        make_labelled_day(6, "A", 5, 60.0),
        make_labelled_day(7, "B", 0, -0.0, flood=1),
        make_labelled_day(8, "C", 0, 5.0),
        make_labelled_day(9, "D", 0, 20.0, flood=1),
    ],
    "score_requests": [
        make_request(1, [20.0, None, NAN, 0.0]),
        make_request(1, [20.0, None, NAN, 0.0]),
        make_request(2, [4.9, 1.0, 1.0, 1.0], "2024-05-05", at="2024-01-01T00:59"),
        make_request(
            3, [60.0, 0.0, 0.0, 0.0], "2024-05-05", posto=None, at="2024-01-01T01:00"
        ),
        make_request(4, [9.0, -0.1, 0.0, 0.0], "2024-05-05"),
        make_request(5, [5.0, 0.0, 0.0, 0.0], "2024-05-05"),
    ],
    "event_models": [
        make_event_model(1, {"mes": 0.0}, -3.0, rain_min_mm=10.0),
        make_event_model(2, {"API": 1.0, "mes": 1.0, " api": 1.0}, 0.0),
        make_event_model(3, {"chuva_mm": 0.1}, -2.0),
    ],
    "risk_models": [
        make_risk_model(1, ["api"], [0], [[{"shares": [1.0]}]], ["only"]),
        make_risk_model(
            2, ["chuva_mm"], [2, 1], [make_stump(0, 20.0, [0.25, 0.75], [0.5, 0.5])]
        ),
    ],
}


def expected_flood_probability(rain_mm: float):
    """Return the current flood model's expected probability, wrapped in `approx`."""
    return approx(1 / (1 + math.exp(2 - rain_mm / 10)))


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


def test_request_validation(spark, data, tmp_path):
    may_5 = parse_date("2024-05-05")
    assert collect_sorted(ingest.request_validation(spark, data, str(tmp_path))) == [
        (1, JAN_1, 20.0, 0.0, 0.0, 0.0, 3, 2, True),
        (2, may_5, 4.9, 1.0, 1.0, 1.0, 0, 1, True),
        (3, may_5, 60.0, 0.0, 0.0, 0.0, 0, 1, True),
        (4, may_5, 9.0, -0.1, 0.0, 0.0, 0, 1, False),
        (5, may_5, 5.0, 0.0, 0.0, 0.0, 0, 1, True),
    ]
    assert read_output_rows(tmp_path / "accepted", "request_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert read_output_rows(tmp_path / "quarantine", "request_id") == [(4,)]


def test_series_health(spark, data):
    start_date = parse_date("2022-01-01")
    assert collect_sorted(quality.series_health(spark, data)) == [
        ("A", 6, 5, start_date, parse_date("2022-01-06"), 1, 1, 4, 2, "ok"),
        ("B", 1, 1, start_date, start_date, 0, 0, 0, 0, "no_rainy_days"),
        ("C", 1, 1, start_date, start_date, 0, 0, 1, 0, "no_events"),
        ("D", 1, 1, start_date, start_date, 0, 1, 0, 0, "no_features"),
    ]


def test_risk_class_counts(spark, data):
    assert collect_sorted(quality.risk_class_counts(spark, data)) == [
        ("A", 2023, 0, EXPECTED_RISK_LABELS[0], 4, 4),
        ("A", 2023, 1, EXPECTED_RISK_LABELS[1], 2, 2),
        ("A", 2024, 0, EXPECTED_RISK_LABELS[0], 2, 1),
        ("A", 2024, 2, EXPECTED_RISK_LABELS[2], 1, 1),
        ("a", 2024, 0, EXPECTED_RISK_LABELS[0], 1, 1),
    ]


def test_district_report_health(spark, data):
    assert collect_sorted(quality.district_report_health(spark, data)) == [
        (1, 4, 0, 3, JAN_1, JAN_3, "ok"),
        (2, 1, 0, 1, JAN_2, JAN_2, "ok"),
        (3, 1, 1, 0, None, None, "no_dates"),
        (4, 0, 0, 0, None, None, "no_reports"),
    ]


def test_unmatched_district_names(spark, data):
    unmatched_df = quality.unmatched_district_names(spark, data)
    assert collect_sorted(unmatched_df) == [("", 0, 1), ("North / South", 2, 1)]


def test_flood_days_without_rain(spark, data):
    days_df = quality.flood_days_without_rain(spark, data)
    assert collect_sorted(days_df) == [(1, JAN_3, 1, True), (2, JAN_2, 1, False)]


def test_model_package_check(spark, data):
    assert collect_sorted(quality.model_package_check(spark, data)) == [
        ("event", 1, 1, "", True, False, False),
        ("event", 2, 3, "API, api", False, False, False),
        ("event", 3, 1, "", True, True, False),
        ("risk", 1, 1, "api", False, False, False),
        ("risk", 2, 1, "", True, True, True),
    ]


def test_latest_station_features(spark, data):
    expected_api = approx(0.9 * (20 + 0.9 * (10 + 0.9 * (5 + 9))))
    assert collect_sorted(features.latest_station_features(spark, data)) == [
        (
            "A",
            5,
            parse_date("2022-01-04"),
            None,
            20.0,
            10.0,
            5.0,
            30.0,
            45.0,
            45.0,
            expected_api,
        )
    ]


def test_train_serve_skew(spark, data):
    # Rainfall and lags 1-3: training 20, 10, 5, 10 and 60, 20, 10, 5; serving 20, 5, 10, 0 and 60, 0, 0, 20.
    assert collect_sorted(features.train_serve_skew(spark, data)) == [
        ("acum_30d", 75.0, 57.5, 17.5),
        ("acum_3d", 62.5, 47.5, 15.0),
        ("acum_7d", 75.0, 57.5, 17.5),
        ("api", approx(68.323), approx(53.59), approx(14.733)),
        ("chuva_lag1", 15.0, 2.5, 12.5),
        ("chuva_lag2", 7.5, 5.0, 7.5),
        ("chuva_lag3", 7.5, 10.0, 12.5),
    ]


def test_temporal_split(spark, data):
    assert collect_sorted(datasets.temporal_split(spark, data)) == [
        ("test", 0, 2, 1, JAN_2, JAN_2),
        ("test", 2, 1, 1, JAN_1, JAN_1),
        ("train", 0, 1, 1, parse_date("2023-12-29"), parse_date("2023-12-29")),
        ("train", 1, 2, 1, DEC_30, DEC_31),
    ]


def test_balanced_class_weights(spark, data):
    assert collect_sorted(datasets.balanced_class_weights(spark, data)) == [
        (1, parse_date("2023-12-29"), 0, 1.5),
        (1, DEC_30, 1, 0.75),
        (1, DEC_31, 1, 0.75),
    ]


def test_risk_class_probabilities(spark, data):
    probabilities_df = scoring.risk_class_probabilities(spark, data)
    assert collect_sorted(probabilities_df.filter("request_id IN (1, 3, 4)")) == [
        (1, 2, 1, EXPECTED_RISK_LABELS[1], 0.75),
        (1, 2, 2, EXPECTED_RISK_LABELS[2], 0.25),
        (3, 2, 1, EXPECTED_RISK_LABELS[1], 0.5),
        (3, 2, 2, EXPECTED_RISK_LABELS[2], 0.5),
    ]


def test_event_history_scores(spark, data, tmp_path):
    model_dir = write_tables(
        tmp_path, event_models=[make_event_model(1, {"acum_7d": 0.1}, -3.0)]
    )
    scores_df = scoring.event_history_scores(
        spark, data, str(tmp_path), model_dir=model_dir
    )
    assert collect_sorted(scores_df.filter("row_id < 8")) == [
        (1, False, expected_flood_probability(0), "Moderada"),
        (2, False, expected_flood_probability(5), "Moderada"),
        (3, False, expected_flood_probability(15), "Alta"),
        (4, False, expected_flood_probability(25), "Alta"),
        (5, True, 0.0, None),
        (6, False, expected_flood_probability(70), "Alta"),
        (7, True, 0.0, None),
    ]
    assert read_output_rows(tmp_path / "scores", "row_id", "band")[7:] == [
        (8, "Baixa"),
        (9, "Moderada"),
    ]


def test_station_risk_board(spark, data):
    assert collect_sorted(scoring.station_risk_board(spark, data)) == [
        ("A", JAN_2, 10.0, 0, expected_flood_probability(10), "Moderada"),
        ("a", parse_date("2024-02-01"), 2.0, 0, 0.0, None),
    ]


def test_probability_band_outcomes(spark, data):
    expected_mean = approx((0.5 + 1 / (1 + math.exp(-4))) / 2)
    assert collect_sorted(evaluation.probability_band_outcomes(spark, data)) == [
        ("Alta", 2, 1, 0.5, expected_mean)
    ]


def test_rescore_band_changes(spark, data):
    assert collect_sorted(evaluation.rescore_band_changes(spark, data)) == [
        ("Baixa", "Alta", 2),
        ("gated", "Moderada", 1),
        ("gated", "gated", 1),
    ]


def test_rule_model_agreement(spark, data):
    agreement_df = evaluation.rule_model_agreement(spark, data)
    assert collect_sorted(agreement_df) == [
        (None, 1, 1, 0, 0.0),
        ("A", 3, 0, 2, approx(1 / 3)),
    ]


def test_station_rule_report(spark, data):
    assert collect_sorted(
        evaluation.station_rule_report(spark, data).filter("posto IN ('A', 'C')")
    ) == [
        ("A", 20, 1, 1, 0, 3, 0.5, 1.0, approx(2 / 3)),
        ("A", 60, 0, 1, 1, 3, 0.0, 0.0, 0.0),
        ("C", 20, 0, 0, 0, 1, 0.0, 0.0, 0.0),
        ("C", 60, 0, 0, 0, 1, 0.0, 0.0, 0.0),
    ]


def test_rain_threshold_curve(spark, data):
    assert collect_sorted(evaluation.rain_threshold_curve(spark, data)) == [
        (0.0, 8, 3, 0.375, 1.0),
        approx((5.0, 7, 2, 2 / 7, 2 / 3)),
        approx((10.0, 5, 2, 0.4, 2 / 3)),
        approx((20.0, 3, 2, 2 / 3, 2 / 3)),
        (60.0, 1, 0, 0.0, 0.0),
    ]


def test_decay_factor_sweep(spark, data_with):
    days = [
        make_labelled_day(1, "A", 0, 100.0),
        make_labelled_day(2, "A", 0, 15.0, flood=1),
    ]
    assert collect_sorted(
        evaluation.decay_factor_sweep(spark, data_with(labelled_days=days))
    ) == [
        approx((50, 65.0, 100.0, -1.0)),
        approx((70, 85.0, 100.0, -1.0)),
        approx((80, 95.0, 100.0, -1.0)),
        approx((90, 105.0, 100.0, 1.0)),
        approx((95, 110.0, 100.0, 1.0)),
        approx((99, 114.0, 100.0, 1.0)),
    ]


def test_flood_rate_by_risk_class(spark, data):
    assert collect_sorted(evaluation.flood_rate_by_risk_class(spark, data)) == [
        (1, 0, 2, 2, 1.0),
        (1, 2, 1, 1, 1.0),
        (12, 0, 4, 0, 0.0),
        (12, 1, 2, 0, 0.0),
    ]


def test_upsert_daily_rain(spark, data):
    current_df = maintenance.upsert_daily_rain(spark, data)
    assert collect_sorted(current_df.filter("data_obs > '2023-12-30'")) == [
        ("A", DEC_31, 59.9, 1),
        ("A", JAN_2, 10.0, 3),
        ("a", parse_date("2024-02-01"), 2.0, 4),
    ]


def test_upsert_flood_reports(spark, data):
    assert collect_sorted(maintenance.upsert_flood_reports(spark, data)) == [
        (1, "03/01/2024", "North", None, 2),
        (2, "2024-01-02", "North / South", None, 1),
        (3, "2024-02-30", "East", None, 1),
        (4, "2024-01-01", "", None, 1),
        (5, "2024-01-01", None, None, 1),
    ]


def test_stream_daily_rain(spark, data, tmp_path):
    assert collect_sorted(
        rain.stream_daily_rain(spark, data, str(tmp_path)).filter("sheet_id > 1")
    ) == [
        (2, JAN_1, "A", 60.0),
        (2, JAN_2, "A", 5.0),
        (3, JAN_2, "A", 10.0),
        (4, parse_date("2024-02-01"), "a", 2.0),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (4, 30, 7.0, "no_such_day")
    ]


def test_stream_station_state(spark, data):
    start_date = parse_date("2022-01-01")
    expected_api = approx(10 * 0.9**5 + 5 * 0.9**4 + 20 * 0.9**3 + 60)
    assert collect_sorted(rain.stream_station_state(spark, data)) == [
        ("A", parse_date("2022-01-06"), 5, 60.0, 95.0, 95.0, expected_api),
        ("B", start_date, 1, 0.0, 0.0, 0.0, 0.0),
        ("C", start_date, 1, 5.0, 5.0, 5.0, 5.0),
        ("D", start_date, 1, 20.0, 20.0, 20.0, 20.0),
    ]


def test_stream_district_daily_events(spark, data):
    counts_df = floods.stream_district_daily_events(spark, data)
    assert collect_sorted(counts_df) == [(1, JAN_2, 1), (1, JAN_3, 1), (2, JAN_2, 1)]


def test_stream_flood_labels(spark, data):
    assert collect_sorted(
        floods.stream_flood_labels(spark, data).filter("data_obs > '2023-12-30'")
    ) == [
        (1, DEC_31, "A", 59.9, 0, 0),
        (2, JAN_1, "A", 60.0, 2, 1),
        (2, JAN_2, "A", 5.0, 1, 1),
        (3, JAN_2, "A", 10.0, 1, 1),
    ]


def test_stream_event_scores(spark, data):
    assert collect_sorted(requests.stream_event_scores(spark, data)) == [
        (1, "A", False, 0.5, "Alta"),
        (2, "A", True, 0.0, None),
        (3, None, False, expected_flood_probability(60), "Alta"),
        (5, "A", False, expected_flood_probability(5), "Moderada"),
    ]


def test_stream_hourly_request_risk(spark, data):
    assert collect_sorted(requests.stream_hourly_request_risk(spark, data)) == [
        (JAN_1, 0, 0, 2, 5.0),
        (JAN_1, 0, 1, 1, 20.0),
        (JAN_1, 1, 2, 1, 60.0),
    ]
