"""Tests for rule-based scoring, saved model packages and evaluation metrics."""

import math
import os

import pytest
from pyspark.sql import functions as F

from freshet.errors import UnusableModelError
from freshet.functions.numbers import log_loss
from freshet.functions.rain import risk_class, risk_label
from freshet.models.scoring import probability_band
from freshet.operators.requests import amounts_as_features
from freshet.plans import evaluation, scoring, scoring_sql
from freshet.runtime.session import FOREST_NODES_SETTING
from freshet.sources.notes import parse_scenarios
from freshet.streaming.requests import stream_event_scores
from tests.building import (
    NAN,
    documents,
    make_event_model,
    make_df,
    parse_timestamp,
    read_report,
    make_request,
    make_risk_model,
    make_stump,
    collect_sorted,
    read_output_rows,
)
from tests.comparing import assert_matches_sql, get_executed_plan

REQUESTS = [
    make_request(1, [4.9, 80.0, None, NAN]),
    make_request(2, [20.0, 0.0, 0.0, 0.0]),
    *[make_request(3, [70.0, 0.0, 0.0, -0.1])] * 2,
]
BROKEN_MODELS = {
    "event_models": [
        make_event_model(1, {"mes": 1.0}, 0.0),
        make_event_model(2, {"soil": 1.0}, 0.0),
    ],
    "risk_models": [
        make_risk_model(1, ["soil"], [0, 1], [make_stump(0, 1.0, [1, 0], [0, 1])])
    ],
}


def evaluate(spark, column_fn, values):
    return list(
        spark.range(1).select(*(column_fn(F.lit(value)) for value in values)).first()
    )


def test_boundary_values_map_to_higher_class_and_band(spark):
    assert evaluate(spark, risk_class, [-1.0, 19.99, 20.0, 59.99, 60.0]) == [
        0,
        0,
        1,
        1,
        2,
    ]
    assert evaluate(spark, probability_band, [0.099, 0.1, 0.3]) == [
        "Baixa",
        "Moderada",
        "Alta",
    ]
    assert evaluate(spark, risk_label, [0, 3]) == ["Sem risco", "Desconhecido"]


def test_log_loss_stays_finite_for_extreme_logits(spark):
    losses = evaluate(
        spark, lambda logit: log_loss(logit, F.lit(0)), [1000.0, 0.0, -1000.0]
    )
    assert losses == pytest.approx([1000.0, math.log(2), 0.0])


def test_scenario_features_match_hand_computed_values(spark):
    # One scenario per risk class, side by side.
    lines = [
        "Dia 1 - 6,5mm  Dia 1 - 40mm    Dia 1 - 71,25mm",
        "Dia 2 - 30mm   Dia 2 - 0mm     Dia 2 - 10,00mm",
        "Dia 3 - 2mm    Dia 3 - 100mm   Dia 3 - 0,5mm",
        "Dia 4 - 0mm    Dia 4 - 10,0mm  Dia 4 - 1mm",
    ]
    notes_df = make_df(
        spark, "scenario_notes", documents("note_id", ["\n".join(lines)])
    )
    features_df = amounts_as_features(parse_scenarios(notes_df, "saved_at"), "saved_at")
    features_df = features_df.withColumn("risk", risk_class(F.col("chuva_mm")))
    assert collect_sorted(
        features_df, "scenario", "risk", "acum_3d", "acum_30d", "api"
    ) == [
        pytest.approx((0, 0, 38.5, 38.5, 6.5 + 27 + 1.62)),
        pytest.approx((1, 1, 140.0, 150.0, 40 + 81 + 7.29)),
        pytest.approx((2, 2, 81.75, 82.75, 71.25 + 9 + 0.405 + 0.729)),
    ]


def test_note_files_are_dated_by_name_or_modification_time(spark, data_with, tmp_path):
    notes_dir = tmp_path / "notes"
    notes_dir.mkdir()
    (notes_dir / "2024-03-09 storm.txt").write_text("Dia 1 - 60mm Dia 1 - 4,9mm")
    (notes_dir / "plain.txt").write_bytes("previsão\nDia 1 - 5mm".encode("latin-1"))
    (notes_dir / "prose.txt").write_text("no numbers yet")
    (notes_dir / "blank.txt").write_text("\n")
    (notes_dir / "empty.txt").write_text("")
    (notes_dir / "_draft.txt").write_text("Dia 1 - 1mm")
    os.utime(
        notes_dir / "plain.txt", (0, parse_timestamp("2024-01-01T00:30Z").timestamp())
    )
    data_dir = data_with(event_models=[make_event_model(1, {"mes": 1.0}, -3.0)])

    scores_df = scoring.score_scenario_notes(
        spark, data_dir, str(tmp_path), notes_dir=str(notes_dir)
    )
    assert collect_sorted(scores_df) == [
        ("2024-03-09 storm.txt", 0, 2, 0.5, "Alta"),
        ("2024-03-09 storm.txt", 1, 0, 0.0, None),
        ("_draft.txt", 0, 0, 0.0, None),
        ("plain.txt", 0, 0, pytest.approx(1 / (1 + math.exp(2))), "Moderada"),
    ]
    skipped_files = read_output_rows(tmp_path / "notes_without_entry", "file_name")
    assert skipped_files == [("blank.txt",), ("empty.txt",), ("prose.txt",)]


@pytest.mark.parametrize(
    "job",
    [scoring.score_event_requests, scoring.score_risk_requests, stream_event_scores],
)
def test_rejected_requests_are_quarantined_once(spark, data_with, tmp_path, job):
    job(spark, data_with(score_requests=REQUESTS), str(tmp_path))
    assert read_output_rows(tmp_path / "scores", "request_id") == [(1,), (2,)]
    assert read_output_rows(tmp_path / "quarantine", "request_id", "reason") == [
        (3, "negative_rain")
    ]


@pytest.mark.parametrize("fault", ["unknown feature", "no package", "unreadable table"])
def test_falls_back_to_rule_when_model_is_unusable(spark, data_with, tmp_path, fault):
    models = BROKEN_MODELS["event_models"] if fault == "unknown feature" else []
    data_dir = data_with(score_requests=REQUESTS, event_models=models)
    if fault == "unreadable table":
        os.truncate(f"{data_dir}/event_models.parquet", 20)
    assert collect_sorted(
        scoring.score_event_requests(spark, data_dir, str(tmp_path))
    ) == [
        (1, "Sem risco", True, 0.0, None),
        (2, "Risco de Inundação Transitável", False, None, None),
    ]
    assert read_report(tmp_path, "model").get("missing_features") == (
        ["soil"] if models else None
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_risk_requests,
        scoring.event_history_scores,
        scoring.station_risk_board,
        evaluation.event_classification_report,
        evaluation.risk_confusion_matrix,
        stream_event_scores,
    ],
)
def test_jobs_without_fallback_raise_error_naming_missing_feature(
    spark, data_with, job
):
    with pytest.raises(UnusableModelError, match="soil"):
        job(spark, data_with(**BROKEN_MODELS))


@pytest.mark.parametrize(
    "job",
    [
        scoring.risk_class_probabilities,
        evaluation.event_model_comparison,
        evaluation.rescore_band_changes,
    ],
)
def test_comparisons_without_usable_packages_are_empty(spark, data_with, job):
    unusable_models = {name: rows[-1:] for name, rows in BROKEN_MODELS.items()}
    assert job(spark, data_with(**unusable_models)).collect() == []


def test_oversized_forests_are_scored_one_tree_at_a_time(spark, awkward_dir, configure):
    configure(FOREST_NODES_SETTING, 3)
    probabilities_df = scoring.risk_class_probabilities(spark, awkward_dir)
    assert get_executed_plan(probabilities_df).count("vote(") == 1
    assert_matches_sql(probabilities_df, scoring_sql.CLASS_PROBABILITIES, awkward_dir)


def test_value_at_split_threshold_goes_left_and_tie_predicts_lower_class(
    spark, data_with
):
    forest = make_risk_model(
        1, ["mes", "chuva_mm"], [2, 1], [make_stump(1, 4.9, [0.5, 0.5], [1, 0])]
    )
    data_dir = data_with(score_requests=REQUESTS, risk_models=[forest])
    scores_df = scoring.score_risk_requests(spark, data_dir)
    assert collect_sorted(
        scores_df, "request_id", "pred_class", "p_0", "p_1", "p_2"
    ) == [
        (1, 1, None, 0.5, 0.5),
        (2, 2, None, 0.0, 1.0),
    ]
