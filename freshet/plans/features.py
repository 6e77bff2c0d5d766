"""Feature tables for training, serving and analysis of a station's recent rainfall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import is_measured, missing_to_zero
from freshet.operators.features import (
    STATION_DAY_KEY,
    STATION_DAY_SERIES,
    with_calendar_features,
    deduplicate_daily_amounts,
    has_lags,
    build_serving_features,
    with_antecedent_indices,
    with_row_features,
)
from freshet.operators.ordering import get_latest_records
from freshet.operators.series import SeriesSpec
from freshet.plans.inputs import Inputs
from freshet.settings import DECAY, LAGS, RISK_FEATURES, SUMS
from freshet.sources.tables import read_table

_RAIN_FEATURES = ["chuva_mm", *LAGS, *SUMS, "api"]
_CALENDAR_FEATURES = ["ano", "mes", "dia", "dia_semana"]


def rainy_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flood model's training features over each station's rainy days."""
    features_df = Inputs(spark, data_dir).flood_rows()
    return features_df.select(
        "row_id", *STATION_DAY_KEY, *_RAIN_FEATURES, *_CALENDAR_FEATURES, "flag_evento"
    )


def all_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling sums per station, including dry days and missing readings."""
    features_df = with_row_features(Inputs(spark, data_dir).days()).filter(has_lags())
    return features_df.select("row_id", *STATION_DAY_KEY, "chuva_mm", *LAGS, *SUMS)


def antecedent_index(
    spark: SparkSession, data_dir: str, *, decay: float = DECAY
) -> DataFrame:
    """Compute the antecedent precipitation index per station for every labelled day."""
    days_df = Inputs(spark, data_dir).days()
    amount = missing_to_zero(F.col("chuva_mm"))
    index_df = with_antecedent_indices(
        days_df, STATION_DAY_SERIES, amount, {"api": decay}
    )
    return index_df.select("row_id", *STATION_DAY_KEY, "api")


def antecedent_index_long_series(
    spark: SparkSession, data_dir: str, *, decay: float = DECAY
) -> DataFrame:
    """Compute the antecedent index over a few very long series, one per event type."""
    value = F.col("value")
    events_df = read_table(spark, data_dir, "events").select(
        "event_id",
        "event_type",
        "ts",
        F.when(F.abs(value) < float("inf"), value).otherwise(0.0).alias("amount"),
        # Break ties by file position so that a run of exact duplicates can also be split.
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("copy"),
    )
    series_spec = SeriesSpec(
        key=("event_type",), order=("ts", "event_id", "amount", "copy")
    )
    events_df = events_df.filter(
        F.col("event_type").isNotNull() & F.col("ts").isNotNull()
    )
    index_df = with_antecedent_indices(
        events_df, series_spec, F.col("amount"), {"api": decay}
    )
    return index_df.select("event_id", "event_type", "amount", "api")


def risk_class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-class risk model's features and labels directly from the sheets."""
    features_df = Inputs(spark, data_dir).risk_rows()
    return features_df.select(
        "sheet_id", "data_obs", "posto", *RISK_FEATURES, "classe_risco"
    )


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date-based lags, sums and antecedent index, robust to gaps and duplicate days."""
    days_df = Inputs(spark, data_dir).days().filter(is_measured(F.col("chuva_mm")))
    return with_calendar_features(deduplicate_daily_amounts(days_df)).select(
        *STATION_DAY_KEY, *_RAIN_FEATURES
    )


def latest_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest feature row with all lags present."""
    features_df = with_row_features(Inputs(spark, data_dir).days()).filter(has_lags())
    features_df = features_df.select("posto", "row_id", "data_obs", *_RAIN_FEATURES)
    return get_latest_records(
        features_df, STATION_DAY_SERIES.key, STATION_DAY_SERIES.order
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flood model's features from the four rain amounts of each valid request."""
    requests_df = Inputs(spark, data_dir).accepted_requests()
    return requests_df.select("request_id", *_RAIN_FEATURES, *_CALENDAR_FEATURES)


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each feature.

    Training looks back over rainy days and serving over four calendar days, so feature values
    at inference differ from those the model was trained on.
    """
    inputs = Inputs(spark, data_dir)
    feature_cols = [*LAGS, *SUMS, "api"]
    train_struct = F.struct(feature_cols).alias("train")
    train_df = inputs.flood_rows().select(*STATION_DAY_KEY, "chuva_mm", train_struct)
    train_serve_df = build_serving_features(
        train_df, deduplicate_daily_amounts(inputs.days())
    )
    means = (
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(f"train.{name}").alias("mean_train"),
            F.avg(name).alias("mean_serve"),
            F.avg(F.abs(F.col(f"train.{name}") - F.col(name))).alias("mean_abs_diff"),
        )
        for name in feature_cols
    )
    return (
        train_serve_df.agg(F.array(*means).alias("means"))
        .select(F.inline("means"))
        .dropna()
    )
