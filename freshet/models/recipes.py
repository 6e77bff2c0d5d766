"""Training recipes for the flood and risk models: features, labels, splits and class balancing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.models.forest import FOR_NOISY_LABELS, fit_forest
from freshet.models.logistic import LogisticModel, fit_logistic
from freshet.models.packages import build_forest_package_df
from freshet.operators.sampling import (
    balanced_weights,
    class_counts,
    class_value,
    explode_copies,
    with_oversample_counts,
    with_stratified_holdout,
)
from freshet.runtime.workspace import materialize
from freshet.settings import (
    EVENT_FEATURES,
    FOREST_TREES,
    RISK_FEATURES,
    RISK_LABELS,
    SEED,
)

FLOOD_LABEL = "flag_evento"
FLOOD_CLASSES = (0, 1)
RISK_LABEL = "classe_risco"


def predict_flood_label(probability: Column) -> Column:
    """Return 1 if the flood probability exceeds 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def materialize_flood_features(features_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the model's columns to shared storage, since training reads them repeatedly."""
    return materialize(
        features_df.select(*extra_cols, *EVENT_FEATURES, FLOOD_LABEL), "flood-rows"
    )


def build_flood_training_set(
    features_df: DataFrame, key: Sequence[str], seed: int = SEED
) -> tuple[DataFrame, dict[str, dict[int, int]]]:
    """Materialize the features, add ``is_test`` and ``copies``, and count the classes per split.

    Splitting before oversampling prevents copies of test rows from leaking into training.
    """
    split_df = with_stratified_holdout(
        materialize_flood_features(features_df, *key), FLOOD_LABEL, key, seed=seed
    )
    return with_oversample_counts(split_df, FLOOD_LABEL, key, seed=seed)


def fit_flood_logistic(prepared_df: DataFrame) -> LogisticModel | None:
    """Fit a logistic model on the oversampled training rows. Return None if a class is missing."""
    train_df = prepared_df.filter(~F.col("is_test"))
    return fit_logistic(train_df, EVENT_FEATURES, FLOOD_LABEL, F.col("copies"))


def fit_flood_forest(
    prepared_df: DataFrame,
    n_trees: int = FOREST_TREES,
    seed: int = SEED,
    params: Mapping[str, int | str] = FOR_NOISY_LABELS,
) -> DataFrame:
    """Fit a forest on the oversampled training rows, which need no further class weighting."""
    train_df = explode_copies(prepared_df.filter(~F.col("is_test")))
    weights = dict.fromkeys(FLOOD_CLASSES, 1.0)
    return fit_forest(
        train_df, EVENT_FEATURES, FLOOD_LABEL, weights, n_trees, seed, params
    )


def balanced_risk_weight(train_df: DataFrame) -> Column:
    """Return a sample weight that gives every risk class in ``train_df`` the same total weight."""
    return class_value(RISK_LABEL, balanced_weights(class_counts(train_df, RISK_LABEL)))


def fit_risk_forest_package(
    train_df: DataFrame,
    n_trees: int = FOREST_TREES,
    seed: int = SEED,
    model_id: int = 1,
) -> DataFrame:
    """Fit a class-balanced forest and return its model package, which is empty for empty input."""
    weights = balanced_weights(class_counts(train_df, RISK_LABEL))
    trees_df = fit_forest(
        train_df, RISK_FEATURES, RISK_LABEL, weights, n_trees, seed, merge_alike=True
    )
    return build_forest_package_df(
        trees_df, RISK_FEATURES, list(weights), RISK_LABELS, model_id
    )
