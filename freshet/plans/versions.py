"""Add model versions to a model store and compare them with the deployed versions.

The store is located at ``out_dir``. If empty, it is initialized with the models in ``data_dir``.
Existing packages are never modified.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.errors import UnusableModelError
from freshet.functions.rain import risk_label
from freshet.models.logistic import fit_logistic
from freshet.models.packages import (
    EventPackage,
    load_current_forest_package,
    event_packages_to_df,
    load_usable_event_packages,
)
from freshet.models.recipes import (
    FLOOD_LABEL,
    RISK_LABEL,
    fit_risk_forest_package,
    materialize_flood_features,
)
from freshet.models.scoring import served_probability, with_forest_predictions
from freshet.models.store import ModelStore
from freshet.operators.readings import get_tiebreaker_columns
from freshet.operators.sampling import class_counts, class_value, positive_target
from freshet.plans.daily_table import FILE_SOURCES, write_daily_table
from freshet.plans.inputs import Inputs
from freshet.plans.reporting import flood_model_quality, write_evaluation
from freshet.runtime.output import JobOutput
from freshet.runtime.session import create_small_df, repartition_small_scan
from freshet.runtime.workspace import materialize, self_contained
from freshet.settings import CUTOFF, EVENT_FEATURES, FOREST_TREES, RISK_FEATURES, SEED

log = logging.getLogger(__name__)


@self_contained
def retrain_flood_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save a flood model on pre-cutoff data, and return its coefficients."""
    store = _open_store(
        JobOutput(spark, "retrain_flood_model", out_dir), data_dir, "event_models"
    )
    features_df = materialize_flood_features(
        Inputs(spark, data_dir).flood_rows(), "data_obs"
    )
    package = _add_flood_model(store, features_df, cutoff)
    terms = (
        [(package.model_id, *term) for term in package.model.terms()] if package else []
    )
    return create_small_df(
        spark, terms, "model_id bigint, term string, coefficient double"
    )


@self_contained
def retrain_and_compare_flood_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_cutoff: datetime.date = datetime.date(2023, 1, 1),
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Add a flood model for each of two cutoffs, then evaluate all usable versions on the test set.

    ``n_train`` is null for externally trained packages. ``mean_probability`` is a version's mean
    predicted probability over the valid requests, with gated requests counted as 0.
    """
    inputs = Inputs(spark, data_dir)
    out = JobOutput(spark, "retrain_and_compare_flood_models", out_dir)
    store = _open_store(out, data_dir, "event_models")
    features_df = materialize_flood_features(inputs.flood_rows(), "data_obs")
    for train_cutoff in (first_cutoff, cutoff):
        _add_flood_model(store, features_df, train_cutoff)

    packages = load_usable_event_packages(store.read("event_models"))
    structs = (
        F.struct(
            F.lit(p.model_id),
            F.lit(p.n_train).cast("long"),
            F.avg(served_probability(p)),
        )
        for p in packages
    )
    schema = "struct<model_id:bigint, n_train:bigint, mean_probability:double>"
    serving_stats = inputs.accepted_requests().agg(
        F.array(*structs).cast(f"array<{schema}>").alias("all")
    )
    test_metrics = flood_model_quality(
        features_df.filter(F.col("data_obs") >= cutoff), packages
    )
    comparison = test_metrics.withColumnRenamed("n_rows", "n_test").join(
        serving_stats.select(F.inline("all")), "model_id"
    )
    columns = [
        "model_id",
        "n_train",
        "n_test",
        "log_loss",
        "roc_auc",
        "mean_probability",
    ]
    return out.table("comparison", comparison.select(columns))


@self_contained
def retrain_risk_model_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    n_trees: int = FOREST_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Train a new risk forest from CSV files and workbooks, and compare it with the previous one.

    Returns the readings on or after the cutoff. ``pred_old`` is null if no usable forest was
    deployed; ``model_id`` and ``pred_new`` are null if there was no training data.
    """
    out = JobOutput(spark, "retrain_risk_model_from_files", out_dir)
    store = _open_store(out, data_dir, "risk_models")
    daily_rain = write_daily_table(out, Inputs(spark, data_dir), FILE_SOURCES)
    base_cols = [*get_tiebreaker_columns(daily_rain), "data_obs", "posto", RISK_LABEL]
    features_df = Inputs(spark, data_dir, rain_dir=out.path("daily_rain")).risk_rows()
    features_df = materialize(
        features_df.select(*base_cols, *RISK_FEATURES), "risk-rows"
    )

    is_train = F.col("data_obs") < cutoff
    model_id = store.next_id("risk_models")
    new_package = fit_risk_forest_package(
        features_df.filter(is_train), n_trees, seed, model_id
    )
    models_df = store.add("risk_models", new_package)
    version_filters = {
        "old": F.col("model_id") < model_id,
        "new": F.col("model_id") == model_id,
    }
    scored = repartition_small_scan(features_df.filter(~is_train), "data_obs")
    predictions = {}
    for name, version_filter in version_filters.items():
        try:
            package = load_current_forest_package(models_df.filter(version_filter))
        except UnusableModelError as exc:
            log.warning("the %s version gives no predictions: %s", name, exc)
            scored = scored.withColumn(f"pred_{name}", F.lit(None).cast("int"))
        else:
            scored = with_forest_predictions(scored, package)
            scored = scored.withColumnRenamed("pred_class", f"pred_{name}")
            predictions[name] = F.col(f"pred_{name}")
    new_id = (
        F.lit(model_id if "new" in predictions else None).cast("long").alias("model_id")
    )
    scored = out.table(
        "test_scores", scored.select(*base_cols, new_id, "pred_old", "pred_new")
    )
    if predictions:
        write_evaluation(out, scored, RISK_LABEL, predictions, class_name=risk_label)
    return scored


def _open_store(out: JobOutput, data_dir: str, table: str) -> ModelStore:
    store = ModelStore(out.spark, out.folder)
    store.start_from(ModelStore(out.spark, data_dir), table)
    return store


def _add_flood_model(
    store: ModelStore, features_df: DataFrame, cutoff: datetime.date
) -> EventPackage | None:
    """Fit and save a flood model, uniformly upweighting positives to the oversampling target."""
    train_df = features_df.filter(F.col("data_obs") < cutoff)
    counts = class_counts(train_df, FLOOD_LABEL)
    if len(counts) < 2:
        log.warning("the rainy days before %s lack a class; no model is saved", cutoff)
        return None
    weight = class_value(
        FLOOD_LABEL, {0: 1.0, 1: positive_target(counts[1], counts[0]) / counts[1]}
    )
    model = fit_logistic(train_df, EVENT_FEATURES, FLOOD_LABEL, weight)
    package = EventPackage(
        model, store.next_id("event_models"), n_train=sum(counts.values())
    )
    store.add("event_models", event_packages_to_df(store.spark, package))
    return package
