"""End-to-end pipelines from raw sheets and reports to scored requests.

Stages exchange data through files in ``out_dir``. Rerunning with the same ``out_dir`` resumes at
the first incomplete stage, so new input requires a new directory.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import is_rainy, risk_class
from freshet.models.packages import (
    EventPackage,
    event_packages_to_df,
    load_event_packages,
    build_group_packages_df,
    load_usable_forest_packages,
)
from freshet.models.per_station import fit_logistic_per_group
from freshet.models.recipes import (
    FLOOD_LABEL,
    RISK_LABEL,
    fit_flood_logistic,
    build_flood_training_set,
    predict_flood_label,
    fit_risk_forest_package,
    materialize_flood_features,
)
from freshet.models.scoring import (
    with_flood_scores,
    with_forest_predictions,
    with_per_row_flood_scores,
)
from freshet.operators.features import build_rainy_day_features, station_series
from freshet.operators.labels import LABELS_SCHEMA, READING_KEY
from freshet.operators.sampling import oversample_plan
from freshet.plans.inputs import Inputs
from freshet.plans.labelling import build_flood_labels
from freshet.plans.reporting import write_evaluation
from freshet.runtime.output import JobOutput
from freshet.runtime.session import SPLIT_SKEWED_JOINS, default_settings
from freshet.runtime.workspace import materialize, self_contained
from freshet.settings import CUTOFF, FOREST_TREES, RISK_FEATURES, SEED
from freshet.sources.labelled_csv import read_labelled_csv
from freshet.sources.tables import read_table

log = logging.getLogger(__name__)


@self_contained
def raw_data_to_flood_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Label the readings, train and save the logistic flood model, and score all requests."""
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, "raw_data_to_flood_scores", out_dir)

    def build_labels() -> None:
        build_flood_labels(spark, data_dir, output.folder)

    def train_model() -> None:
        features_df, counts = build_flood_training_set(
            _build_features_from_labels(output), READING_KEY, seed
        )
        output.report("classes", **counts)
        model = fit_flood_logistic(features_df)
        if model is None:
            log.warning(
                "training needs rainy days with and without a flood; no model is saved"
            )
            output.table("event_models.parquet", event_packages_to_df(spark))
            return
        prediction = predict_flood_label(model.probability())
        write_evaluation(
            output, features_df.filter("is_test"), FLOOD_LABEL, {"logistic": prediction}
        )
        output.table(
            "event_models.parquet", event_packages_to_df(spark, EventPackage(model))
        )

    def score_requests() -> None:
        packages = load_event_packages(read_table(spark, output.folder, "event_models"))
        scored_df = with_flood_scores(
            _classified_requests(inputs), packages[-1] if packages else None
        )
        result_df = scored_df.select(
            "request_id", "rule_class", "gated", "probability", "band"
        )
        output.tables(scores=result_df, quarantine=inputs.rejected_requests())

    output.run_stages(
        {"label": build_labels, "train": train_model, "score": score_requests}
    )
    return spark.read.parquet(output.path("scores"))


@self_contained
def raw_data_to_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    n_trees: int = FOREST_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Train the three-class random forest on the sheets, save it, and score all requests."""
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, "raw_data_to_risk_scores", out_dir)

    def train_model() -> None:
        train_df = inputs.risk_rows(before=cutoff).select(*RISK_FEATURES, RISK_LABEL)
        package_df = fit_risk_forest_package(
            materialize(train_df, "risk-rows"), n_trees, seed
        )
        output.table("risk_models.parquet", package_df)

    def score_requests() -> None:
        requests_df = _classified_requests(inputs)
        if packages := load_usable_forest_packages(
            read_table(spark, output.folder, "risk_models")
        ):
            scored_df = with_forest_predictions(requests_df, packages[-1])
            scored_df = scored_df.withColumn("probability", F.array_max("shares"))
        else:
            log.warning("there were no training rows, so only the rule answers")
            scored_df = requests_df.withColumns(
                {
                    "pred_class": F.lit(None).cast("int"),
                    "probability": F.lit(None).cast("double"),
                }
            )
        result_df = scored_df.select(
            "request_id", "rule_class", "pred_class", "probability"
        )
        output.tables(scores=result_df, quarantine=inputs.rejected_requests())

    output.run_stages({"train": train_model, "score": score_requests})
    return spark.read.parquet(output.path("scores"))


@self_contained
def district_models_to_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a flood model per district, and score each request with its district's model.

    Flood rows are weighted uniformly so that their total matches the oversampling target.
    Districts whose rainy days lack a class are written to ``skipped``, and only the gating rule
    is applied to their requests.
    """
    inputs = Inputs(spark, data_dir)
    output = JobOutput(spark, "district_models_to_scores", out_dir)

    def build_labels() -> None:
        build_flood_labels(spark, data_dir, output.folder)

    def train_models() -> None:
        features_df = materialize_flood_features(
            _build_features_from_labels(output), "district_id"
        )
        is_flood = F.col(FLOOD_LABEL) == 1
        target = oversample_plan(F.count_if(is_flood), F.count_if(~is_flood))[
            "target_pos"
        ]
        positive_weight = F.try_divide(target, F.count_if(is_flood)).alias("boost")
        weights_df = materialize(
            features_df.groupBy("district_id").agg(positive_weight), "district-weights"
        )
        weight = F.when(is_flood, F.col("boost")).otherwise(1.0)
        fitted_df = fit_logistic_per_group(
            features_df.join(weights_df, "district_id"), "district_id", weight
        )
        models_df = output.table("models", build_group_packages_df(fitted_df))
        skipped_df = inputs.table("districts").join(
            models_df, "district_id", "left_anti"
        )
        output.table(
            "skipped",
            skipped_df.select("district_id", F.lit("lacks_a_class").alias("reason")),
        )

    def score_requests() -> None:
        models_df = inputs.table("stations").join(
            spark.read.parquet(output.path("models")), "district_id", "left"
        )
        scored_df = with_per_row_flood_scores(
            inputs.accepted_requests().join(models_df, "posto", "left")
        )
        n_train = F.zeroifnull("n_rows").alias("n_train")
        result_df = scored_df.select(
            "request_id", "district_id", n_train, "gated", "probability", "band"
        )
        output.tables(scores=result_df, quarantine=inputs.rejected_requests())

    with default_settings(spark, SPLIT_SKEWED_JOINS):
        output.run_stages(
            {"label": build_labels, "train": train_models, "score": score_requests}
        )
    return spark.read.parquet(output.path("scores"))


def _build_features_from_labels(output: JobOutput) -> DataFrame:
    """Build features from the saved labels, materializing to avoid rereading the CSV each pass."""
    labelled_df = read_labelled_csv(output.spark, output.path("labels"), LABELS_SCHEMA)
    rainy_df = materialize(
        labelled_df.filter(is_rainy(F.col("chuva_mm"))), "rainy-days"
    )
    return build_rainy_day_features(rainy_df, station_series(rainy_df))


def _classified_requests(inputs: Inputs) -> DataFrame:
    return inputs.accepted_requests().withColumn(
        "rule_class", risk_class(F.col("chuva_mm"))
    )
