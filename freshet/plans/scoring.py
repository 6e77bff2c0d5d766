"""Score requests, scenarios and historical days with the rain rule and the saved models.

``model_dir``, such as a training job's output directory, overrides the models in ``data_dir``.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import risk_class, risk_label
from freshet.models.packages import (
    EventPackage,
    ForestPackage,
    load_latest_event_package,
    load_usable_forest_packages,
)
from freshet.models.scoring import (
    class_probability,
    with_flood_scores,
    with_forest_probabilities,
    with_forest_predictions,
)
from freshet.operators.features import (
    RAIN_AND_LAG_COLUMNS,
    deduplicate_daily_amounts,
    with_four_day_features,
    build_serving_features,
)
from freshet.operators.readings import latest_readings
from freshet.operators.requests import amounts_as_features
from freshet.plans.inputs import Inputs
from freshet.runtime.output import JobOutput
from freshet.runtime.session import MANY_SMALL_FILES, default_settings
from freshet.settings import RISK_LABELS
from freshet.sources.notes import read_notes, parse_scenarios

log = logging.getLogger(__name__)


def score_event_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each valid request with the rule-based label and the current flood model's probability.

    The label does not depend on the model, so it is returned even if the model is unusable.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    out = JobOutput(spark, "score_event_requests", out_dir)
    package = _try_load_package(inputs, out)
    scored = with_flood_scores(inputs.accepted_requests(), package)
    label = risk_label(_rule_class()).alias("rule_label")
    scores = scored.select("request_id", label, "gated", "probability", "band")
    return out.tables(scores=scores, quarantine=inputs.rejected_requests())[0]


def score_risk_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score valid requests with the forest's class and probabilities, plus the rule-based class."""
    inputs = Inputs(spark, data_dir, model_dir)
    scores = _predict_risk(
        inputs.accepted_requests(), inputs.risk_package(), "request_id"
    )
    out = JobOutput(spark, "score_risk_requests", out_dir)
    return out.tables(scores=scores, quarantine=inputs.rejected_requests())[0]


def score_scenario_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    notes_dir: str,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the rain scenarios in a directory of text files, as of the day each file was saved."""
    package = Inputs(spark, data_dir, model_dir).flood_package()
    notes = read_notes(spark, notes_dir)
    requests = amounts_as_features(
        parse_scenarios(notes, "file_name", "saved_on"), "saved_on"
    )
    out = JobOutput(spark, "score_scenario_notes", out_dir)
    scores = with_flood_scores(requests, package).select(
        "file_name", "scenario", _rule_class(), "probability", "band"
    )
    with default_settings(spark, MANY_SMALL_FILES):
        scores = out.table("scores", scores)
        unscored = notes.select("file_name").subtract(scores.select("file_name"))
        out.table("notes_without_entry", unscored)
    return scores


def scenario_risk_classes(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Classify the hand-written scenarios with both the current forest and the rain rule."""
    inputs = Inputs(spark, data_dir, model_dir)
    parsed = parse_scenarios(
        inputs.documents("scenario_notes", "note_id"), "note_id", "saved_at"
    )
    requests = amounts_as_features(parsed, "saved_at")
    return _predict_risk(requests, inputs.risk_package(), "note_id", "scenario")


def risk_class_probabilities(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each request's class probabilities from every usable forest, to compare versions."""
    inputs = Inputs(spark, data_dir, model_dir)
    forests, structs = {}, []
    for i, package in enumerate(
        load_usable_forest_packages(inputs.models.read("risk_models"))
    ):
        forests[f"shares_{i}"] = package
        structs += (
            F.struct(
                F.lit(package.model_id),
                F.lit(risk),
                risk_label(F.lit(risk), package.labels),
                F.get(f"shares_{i}", class_index),
            )
            for class_index, risk in enumerate(package.classes)
        )
    schema = "struct<model_id:bigint, classe_risco:int, class_label:string, probability:double>"
    exploded = F.inline(F.array(*structs).cast(f"array<{schema}>"))
    return with_forest_probabilities(inputs.accepted_requests(), forests).select(
        "request_id", exploded
    )


def event_history_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Backfill scores for every labelled day, as if a request had been made on that day."""
    inputs = Inputs(spark, data_dir, model_dir)
    features_df = build_serving_features(
        inputs.days(), deduplicate_daily_amounts(inputs.days())
    )
    scored = with_flood_scores(features_df, inputs.flood_package())
    out = JobOutput(spark, "event_history_scores", out_dir)
    return out.table("scores", scored.select("row_id", "gated", "probability", "band"))


def station_risk_board(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each station's latest reading with its rule-based class and flood probability."""
    inputs = Inputs(spark, data_dir, model_dir)
    latest = latest_readings(inputs.sheets(), RAIN_AND_LAG_COLUMNS)
    scored = with_flood_scores(
        with_four_day_features(latest, F.col("data_obs")), inputs.flood_package()
    )
    return scored.select(
        "posto", "data_obs", "chuva_mm", _rule_class(), "probability", "band"
    )


def _rule_class() -> Column:
    return risk_class(F.col("chuva_mm")).alias("rule_class")


def _predict_risk(requests: DataFrame, package: ForestPackage, *key: str) -> DataFrame:
    return with_forest_predictions(requests, package).select(
        *key,
        "pred_class",
        risk_label(F.col("pred_class")).alias("pred_label"),
        *(class_probability(package, risk).alias(f"p_{risk}") for risk in RISK_LABELS),
        _rule_class(),
    )


def _try_load_package(inputs: Inputs, out: JobOutput) -> EventPackage | None:
    """Load the latest flood package, even if unusable, and report problems instead of raising."""
    try:
        package = load_latest_event_package(inputs.models.read("event_models"))
    except (PySparkException, Py4JJavaError):
        log.exception("the flood models cannot be read")
        package = None
    if package is None:
        log.warning("there is no flood model, so only the rule answers")
        out.report("model", model_id=None)
        return None
    if missing := package.missing_features:
        log.warning(
            "model %d needs features that requests lack: %s", package.model_id, missing
        )
    out.report("model", model_id=package.model_id, missing_features=missing)
    return package
