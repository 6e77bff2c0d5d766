"""Splits, rebalancing and exports that prepare feature rows for training."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.models.recipes import (
    FLOOD_LABEL,
    RISK_LABEL,
    balanced_risk_weight,
    build_flood_training_set,
    materialize_flood_features,
)
from freshet.operators.features import STATION_DAY_KEY
from freshet.operators.sampling import (
    oversample_plan,
    explode_copies,
    stable_holdout,
    with_oversample_counts,
    with_shuffled_row_number,
    with_stratified_holdout,
)
from freshet.plans.inputs import Inputs
from freshet.runtime.output import JobOutput
from freshet.runtime.workspace import materialize
from freshet.settings import (
    CUTOFF,
    EVENT_FEATURES,
    POSITIVE_SHARE,
    RISK_FEATURES,
    SEED,
    TEST_SHARE,
)


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Write risk rows as train (before ``cutoff``) and test partitions, and summarize both."""
    subset = (
        F.when(F.col("data_obs") < cutoff, "train").otherwise("test").alias("subset")
    )
    risk_df = Inputs(spark, data_dir).risk_rows()
    risk_df = risk_df.select(
        "sheet_id", *STATION_DAY_KEY, *RISK_FEATURES, RISK_LABEL, subset
    )
    saved_df = JobOutput(spark, "temporal_split", out_dir).table(
        "rows", risk_df, ["subset"]
    )
    return saved_df.groupBy("subset", RISK_LABEL).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("posto").alias("n_stations"),
        F.min("data_obs").alias("first_day"),
        F.max("data_obs").alias("last_day"),
    )


def stratified_split(
    spark: SparkSession, data_dir: str, *, share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out an exact fraction of the flood dataset, stratified by the flood label."""
    flood_df = materialize(
        Inputs(spark, data_dir).flood_rows().select("row_id", FLOOD_LABEL), "flood-rows"
    )
    return with_stratified_holdout(flood_df, FLOOD_LABEL, ["row_id"], share, seed)


def stable_split(
    spark: SparkSession, data_dir: str, *, share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out about ``share`` of station-days, keeping assignments stable as the table grows."""
    is_test = stable_holdout(STATION_DAY_KEY, share, seed).alias("is_test")
    return Inputs(spark, data_dir).days().select("row_id", *STATION_DAY_KEY, is_test)


def oversample_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = POSITIVE_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write the flood dataset with floods oversampled to ``share``; return per-row copy counts."""
    features_df = materialize_flood_features(
        Inputs(spark, data_dir).flood_rows(), "row_id"
    )
    train_df = features_df.withColumn("is_test", F.lit(False))
    copy_counts_df, counts = with_oversample_counts(
        train_df, FLOOD_LABEL, ["row_id"], share, seed
    )
    output = JobOutput(spark, "oversample_events", out_dir)
    output.table("balanced", explode_copies(copy_counts_df.drop("is_test")))
    output.report("classes", before=counts["train"], after=counts["oversampled"])
    return copy_counts_df.select("row_id", FLOOD_LABEL, "copies")


def oversample_plan_per_station(
    spark: SparkSession, data_dir: str, *, share: float = POSITIVE_SHARE
) -> DataFrame:
    """Return the flood oversampling plan for training a separate model per station."""
    by_station = Inputs(spark, data_dir).flood_rows().groupBy("posto")
    counts_df = by_station.agg(
        F.count_if(F.col(FLOOD_LABEL) == 1).alias("n_pos"),
        F.count_if(F.col(FLOOD_LABEL) == 0).alias("n_neg"),
    )
    return counts_df.withColumns(oversample_plan(F.col("n_pos"), F.col("n_neg"), share))


def balanced_class_weights(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Weight the risk training rows so that every class has the same total weight."""
    train_df = Inputs(spark, data_dir).risk_rows(before=cutoff)
    train_df = materialize(
        train_df.select("sheet_id", "data_obs", RISK_LABEL), "risk-rows"
    )
    return train_df.withColumn("weight", balanced_risk_weight(train_df))


def balanced_training_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Export the flood model's test rows and its oversampled, shuffled training rows."""
    copy_counts_df, counts = build_flood_training_set(
        Inputs(spark, data_dir).flood_rows(), ["row_id"], seed
    )
    n_test = sum(counts["test"].values())
    shuffled_df = with_shuffled_row_number(
        explode_copies(copy_counts_df), n_test, ["row_id", "copy_no"], seed
    )
    subset = F.when(F.col("is_test"), "test").otherwise("train").alias("subset")
    output = JobOutput(spark, "balanced_training_export", out_dir)
    export_df = shuffled_df.select(
        subset, "seq_no", "row_id", *EVENT_FEATURES, FLOOD_LABEL
    )
    saved_df = output.table("export", export_df, ["subset"])
    output.report("classes", **counts)
    return saved_df.drop(*EVENT_FEATURES)
