"""Train, evaluate and save models for the three risk classes.

The class is derived from same-day rainfall, which is also a feature, so these models learn the rain
rule and score almost perfectly. :func:`risk_forecast_from_past_rain` measures performance without
this target leakage.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import risk_label
from freshet.models.logistic import MultinomialModel, fit_multinomial
from freshet.models.packages import ForestPackage, load_current_forest_package
from freshet.models.recipes import (
    RISK_LABEL,
    balanced_risk_weight,
    fit_risk_forest_package,
)
from freshet.models.scoring import with_forest_predictions
from freshet.models.store import ModelStore
from freshet.operators.readings import get_tiebreaker_columns
from freshet.plans.inputs import Inputs
from freshet.plans.reporting import write_evaluation
from freshet.runtime.output import JobOutput
from freshet.runtime.session import (
    run_concurrently,
    create_small_df,
    repartition_small_scan,
)
from freshet.runtime.workspace import materialize, self_contained
from freshet.settings import CUTOFF, FOREST_TREES, RISK_FEATURES, RISK_LABELS, SEED

log = logging.getLogger(__name__)


@self_contained
def train_risk_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rain_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    n_trees: int = FOREST_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Train a logistic model and a forest on the days before the cutoff, and save the forest.

    Returns the test readings with both predictions, which are null if the training set has fewer
    than two classes. Each run with the same ``out_dir`` adds a new version of the forest.
    ``rain_dir``, an ingest job's ``daily_rain`` output, overrides the sheets in ``data_dir``.
    """
    out = JobOutput(spark, "train_risk_models", out_dir)
    inputs = Inputs(spark, data_dir, rain_dir=rain_dir)
    base_cols = [
        *get_tiebreaker_columns(inputs.readings()),
        "data_obs",
        "posto",
        RISK_LABEL,
    ]
    features_df = materialize(
        inputs.risk_rows().select(*base_cols, *RISK_FEATURES), "risk-rows"
    )
    is_train = F.col("data_obs") < cutoff
    train_df = features_df.filter(is_train)
    test_df = features_df.filter(~is_train)
    n_train, n_test, classes = features_df.agg(
        F.count_if(is_train),
        F.count_if(~is_train),
        F.collect_set(F.when(is_train, F.col(RISK_LABEL))),
    ).first()
    out.report("sizes", train=n_train, test=n_test)
    if len(classes) < 2:
        log.warning("training needs at least two risk classes; no model is saved")
        null_class = F.lit(None).cast("int")
        null_predictions = null_class.alias("pred_logistic"), null_class.alias(
            "pred_forest"
        )
        return out.table("test_scores", test_df.select(*base_cols, *null_predictions))

    def fit_logistic() -> MultinomialModel:
        return fit_multinomial(
            train_df, RISK_FEATURES, RISK_LABEL, balanced_risk_weight(train_df)
        )

    def fit_and_save_forest() -> ForestPackage:
        store = ModelStore(spark, out.folder)
        package = fit_risk_forest_package(
            train_df, n_trees, seed, store.next_id("risk_models")
        )
        return load_current_forest_package(store.add("risk_models", package))

    logistic, forest = run_concurrently(spark, fit_logistic, fit_and_save_forest)
    scored = with_forest_predictions(
        repartition_small_scan(test_df, "data_obs"), forest
    ).select(
        *base_cols,
        logistic.prediction().alias("pred_logistic"),
        F.col("pred_class").alias("pred_forest"),
    )
    scored = out.table("test_scores", scored)
    predictions = {name: F.col(f"pred_{name}") for name in ("logistic", "forest")}
    write_evaluation(out, scored, RISK_LABEL, predictions, class_name=risk_label)
    return scored


@self_contained
def risk_logistic_fit(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Fit a class-balanced multinomial model on pre-cutoff data and return its coefficients."""
    schema = f"{RISK_LABEL} int, term string, coefficient double, n_rows bigint, objective double"
    train_df = (
        Inputs(spark, data_dir)
        .risk_rows(before=cutoff)
        .select(*RISK_FEATURES, RISK_LABEL)
    )
    train_df = materialize(train_df, "risk-rows")
    weight = balanced_risk_weight(train_df)
    model = fit_multinomial(train_df, RISK_FEATURES, RISK_LABEL, weight)
    if model is None:
        return create_small_df(spark, [], schema)
    n_rows, objective = model.objective(train_df, RISK_LABEL, weight)
    terms = [
        (risk, *term, n_rows, objective)
        for risk, class_model in model.by_class.items()
        for term in class_model.terms()
    ]
    return create_small_df(spark, terms, schema)


def risk_forecast_from_past_rain(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict the class without same-day rainfall and return mean probabilities per true class."""
    feature_cols = [name for name in RISK_FEATURES if name != "chuva_mm"]
    features_df = (
        Inputs(spark, data_dir)
        .risk_rows()
        .select("data_obs", *feature_cols, RISK_LABEL)
    )
    features_df = materialize(features_df, "risk-rows")
    train_df = features_df.filter(F.col("data_obs") < cutoff)
    model = fit_multinomial(
        train_df, feature_cols, RISK_LABEL, balanced_risk_weight(train_df)
    )
    if model is None:
        mean_fields = ", ".join(f"mean_p_{risk} double" for risk in RISK_LABELS)
        return create_small_df(
            spark, [], f"{RISK_LABEL} int, n_rows bigint, {mean_fields}"
        )

    class_probs = {
        risk: F.exp(F.col("log_p")[i]) for i, risk in enumerate(model.by_class)
    }
    scored = model.with_log_probabilities(
        features_df.filter(F.col("data_obs") >= cutoff)
    )
    return scored.groupBy(RISK_LABEL).agg(
        F.count("*").alias("n_rows"),
        *(
            F.avg(class_probs.get(risk, F.lit(0.0))).alias(f"mean_p_{risk}")
            for risk in RISK_LABELS
        ),
    )
