"""Evaluate the saved models, the rain rule and the constants they depend on.

``model_dir``, such as a training job's output directory, overrides the data directory's models.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.numbers import safe_divide
from freshet.functions.rain import is_measured, missing_to_zero, risk_class
from freshet.models.packages import load_usable_event_packages
from freshet.models.recipes import FLOOD_LABEL, RISK_LABEL, predict_flood_label
from freshet.models.scoring import (
    probability_band,
    with_flood_scores,
    with_forest_predictions,
)
from freshet.operators.features import STATION_DAY_SERIES, with_antecedent_indices
from freshet.operators.labels import label_readings
from freshet.operators.metrics import (
    alarm_counts,
    class_report,
    confusion_matrix,
    with_scores,
)
from freshet.operators.ordering import with_running_totals
from freshet.plans.inputs import Inputs
from freshet.plans.reporting import flood_model_quality
from freshet.runtime.session import create_small_df
from freshet.settings import CUTOFF, RISK_CUTS_MM, RISK_LABELS

_SWEPT_DECAY_PERCENTS = (50, 70, 80, 90, 95, 99)


def event_confusion_matrix(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the current flood model's confusion matrix on rainy days."""
    inputs = Inputs(spark, data_dir, model_dir)
    prediction = predict_flood_label(inputs.flood_package().model.probability())
    scored_df = inputs.flood_rows().withColumn("prediction", prediction)
    return confusion_matrix(scored_df, FLOOD_LABEL, "prediction")


def event_classification_report(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report precision, recall, F1 and support of the current flood model on rainy days."""
    return class_report(event_confusion_matrix(spark, data_dir, model_dir=model_dir))


def probability_band_outcomes(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare the mean predicted probability with the observed flood rate in each band."""
    inputs = Inputs(spark, data_dir, model_dir)
    probability = inputs.flood_package().model.probability()
    scored_df = inputs.flood_rows().withColumn("probability", probability)
    return scored_df.groupBy(probability_band(F.col("probability")).alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.sum(FLOOD_LABEL).alias("n_floods"),
        F.avg(FLOOD_LABEL).alias("flood_rate"),
        F.avg("probability").alias("mean_probability"),
    )


def event_model_comparison(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute log loss and exact ROC AUC for all usable flood models on the same rainy days."""
    inputs = Inputs(spark, data_dir, model_dir)
    packages = load_usable_event_packages(inputs.models.read("event_models"))
    return flood_model_quality(inputs.flood_rows(), packages)


def rescore_band_changes(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count requests per band transition from the previous usable model to the latest."""
    inputs = Inputs(spark, data_dir, model_dir)
    packages = load_usable_event_packages(inputs.models.read("event_models"))
    if len(packages) < 2:
        return create_small_df(
            spark, [], "old_band string, new_band string, n_requests bigint"
        )
    df = inputs.accepted_requests()
    for band_col, package in zip(("old_band", "new_band"), packages[-2:]):
        df = with_flood_scores(df, package).withColumn(
            band_col, F.coalesce("band", F.lit("gated"))
        )
    return df.groupBy("old_band", "new_band").agg(F.count("*").alias("n_requests"))


def risk_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime.date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the current risk forest's confusion matrix for dates on or after ``cutoff``."""
    inputs = Inputs(spark, data_dir, model_dir)
    package = inputs.risk_package()
    test_df = inputs.risk_rows().filter(F.col("data_obs") >= cutoff)
    return confusion_matrix(
        with_forest_predictions(test_df, package), RISK_LABEL, "pred_class"
    )


def rule_model_agreement(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count per station how often the current forest predicts below or above the rain rule."""
    inputs = Inputs(spark, data_dir, model_dir)
    pred_class = F.col("pred_class")
    rule_class = risk_class(F.col("chuva_mm"))
    by_station = with_forest_predictions(
        inputs.accepted_requests(), inputs.risk_package()
    ).groupBy("posto")
    return by_station.agg(
        F.count("*").alias("n_requests"),
        F.count_if(pred_class < rule_class).alias("n_model_lower"),
        F.count_if(pred_class > rule_class).alias("n_model_higher"),
        F.avg((pred_class == rule_class).cast("int")).alias("agreement"),
    )


def station_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rain rule threshold as a flood alarm per station, as a baseline for models."""
    rain = F.col("chuva_mm")
    is_flood = F.col(FLOOD_LABEL) == 1
    threshold_counts = (
        F.struct(
            F.lit(threshold).alias("cut_mm"), *alarm_counts(rain >= threshold, is_flood)
        )
        for threshold in RISK_CUTS_MM
    )
    by_station = (
        Inputs(spark, data_dir).days().filter(is_measured(rain)).groupBy("posto")
    )
    return with_scores(
        by_station.agg(F.array(*threshold_counts).alias("cuts")).select(
            "posto", F.inline("cuts")
        )
    )


def rain_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flood precision-recall curve with each distinct rain amount as a threshold."""
    rain = F.col("chuva_mm")
    days_df = Inputs(spark, data_dir).days().filter(is_measured(rain))
    # Adding zero normalizes -0.0 to 0.0.
    counts_df = days_df.groupBy((rain + 0.0).alias("threshold_mm")).agg(
        F.count("*").alias("days"), F.sum(FLOOD_LABEL).alias("floods")
    )
    curve_df = with_running_totals(
        counts_df,
        [],
        [F.desc("threshold_mm")],
        n_days=F.col("days"),
        n_floods=F.col("floods"),
    )
    return curve_df.select(
        "threshold_mm",
        "n_days",
        "n_floods",
        safe_divide(F.col("n_floods"), F.col("n_days")).alias("precision_score"),
        safe_divide(F.col("n_floods"), F.col("n_floods_all")).alias("recall_score"),
    )


def decay_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decay factors by how well their antecedent index separates flood days from others."""
    label = F.col(FLOOD_LABEL)
    decays = {f"api_{pct}": pct / 100 for pct in _SWEPT_DECAY_PERCENTS}
    days_df = Inputs(spark, data_dir).days()
    indices_df = with_antecedent_indices(
        days_df, STATION_DAY_SERIES, missing_to_zero(F.col("chuva_mm")), decays
    )

    def build_decay_stats(pct: int, index_col: str) -> Column:
        stddev_product = F.stddev_pop(index_col) * F.stddev_pop(label)
        return F.struct(
            F.lit(pct).alias("decay_pct"),
            F.avg(F.when(label == 1, F.col(index_col))).alias("mean_flood"),
            F.avg(F.when(label == 0, F.col(index_col))).alias("mean_other"),
            F.try_divide(F.covar_pop(index_col, label), stddev_product).alias(
                "correlation"
            ),
        )

    decay_stats = F.array(*map(build_decay_stats, _SWEPT_DECAY_PERCENTS, decays))
    return indices_df.agg(decay_stats.alias("outcomes")).select(F.inline("outcomes"))


def flood_rate_by_risk_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings with a flood report per calendar month and risk class."""
    inputs = Inputs(spark, data_dir)
    return (
        label_readings(inputs.placed_readings(to_label=True), inputs.report_counts())
        .groupBy(
            F.month("data_obs").alias("mes"),
            risk_class(F.col("chuva_mm")).alias(RISK_LABEL),
        )
        .agg(F.count("*").alias("n_readings"), F.sum(FLOOD_LABEL).alias("n_flooded"))
        .withColumn("flood_rate", F.col("n_flooded") / F.col("n_readings"))
    )
