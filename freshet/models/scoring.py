"""Score feature rows with saved model packages."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.numbers import bucketize, argmax_class, sigmoid
from freshet.models.packages import EventPackage, ForestPackage
from freshet.models.trees import FlatForest, flatten_forest, sum_leaf_probabilities
from freshet.runtime.session import forest_nodes_per_broadcast
from freshet.runtime.workspace import materialize
from freshet.settings import BAND_CUTS, BAND_NAMES, EVENT_FEATURES, RAIN_MIN_MM

# Rows a task buffers before scoring. Duplicates within the buffer are scored only once.
_ROWS_PER_SCORING_BATCH = 200_000


def probability_band(probability: Column) -> Column:
    """Map a flood probability to its band name."""
    return bucketize(probability, BAND_CUTS, BAND_NAMES)


def served_probability(package: EventPackage) -> Column:
    """Return a usable package's probability for a request, or 0 below its rain threshold."""
    below_threshold = F.col("chuva_mm") < package.rain_min_mm
    return F.when(below_threshold, 0.0).otherwise(package.model.probability())


def with_flood_scores(df: DataFrame, package: EventPackage | None) -> DataFrame:
    """Add ``gated``, ``probability`` and ``band``.

    The model is trained on rainy days only, so days below the rain threshold are marked ``gated``
    and get probability 0 and a null band. Without a usable package the threshold still applies,
    and the remaining rows get null scores.
    """
    is_usable = package and not package.missing_features
    probability = (
        package.model.probability() if is_usable else F.lit(None).cast("double")
    )
    return _apply_rain_threshold(
        df, probability, F.lit(package.rain_min_mm if package else RAIN_MIN_MM)
    )


def with_per_row_flood_scores(df: DataFrame) -> DataFrame:
    """Score like :func:`with_flood_scores`, using each row's own (nullable) package columns."""
    feature_values = F.map_from_arrays(
        F.lit(list(EVENT_FEATURES)), F.array(*EVENT_FEATURES)
    )
    terms = F.zip_with(
        "features", "coefficients", lambda name, weight: weight * feature_values[name]
    )
    log_odds = F.aggregate(terms, F.col("intercept"), lambda acc, term: acc + term)
    return _apply_rain_threshold(
        df, sigmoid(log_odds), F.coalesce("rain_min_mm", F.lit(RAIN_MIN_MM))
    )


def with_forest_predictions(df: DataFrame, package: ForestPackage) -> DataFrame:
    """Add the class probabilities as ``shares`` and the predicted class as ``pred_class``."""
    predicted_class = argmax_class(
        {label: class_probability(package, label) for label in package.classes}
    )
    return with_forest_probabilities(df, {"shares": package}).withColumn(
        "pred_class", predicted_class
    )


def with_forest_probabilities(
    df: DataFrame, forests: Mapping[str, ForestPackage]
) -> DataFrame:
    """Add one column per named forest with the class probabilities averaged over its trees.

    Trees are broadcast in slices. When the next slice would exceed the node limit, the partial
    sums are materialized and the active broadcasts destroyed before that slice is loaded.
    """
    spark = df.sparkSession
    broadcasts, n_nodes = [], 0
    for name, package in forests.items():
        df = df.withColumn(name, F.lit([0.0] * len(package.classes)))
        for forest_slice in package.slices:
            if (
                broadcasts
                and n_nodes + forest_slice.n_nodes > forest_nodes_per_broadcast(spark)
            ):
                df, n_nodes = materialize(df, "forest-votes"), 0
                while broadcasts:
                    broadcasts.pop().destroy()
            broadcasts.append(
                spark.sparkContext.broadcast(tuple(flatten_forest(forest_slice.load())))
            )
            n_nodes += forest_slice.n_nodes
            slice_sums = _predict_with_trees(broadcasts[-1], package.features)
            df = df.withColumn(
                name, F.zip_with(name, slice_sums, lambda acc, x: acc + x)
            )
        df = df.withColumn(
            name, F.transform(name, lambda total: total / package.n_trees)
        )
    return df


def class_probability(package: ForestPackage, label: int) -> Column:
    """Return the probability of ``label`` from ``shares``, or null if the package lacks the class."""
    if label not in package.classes:
        return F.lit(None).cast("double")
    return F.col("shares")[package.classes.index(label)]


def _apply_rain_threshold(
    df: DataFrame, probability: Column, rain_min_mm: Column
) -> DataFrame:
    below_threshold = F.col("chuva_mm") < rain_min_mm
    score = F.col("probability")
    return df.withColumns(
        {
            "gated": below_threshold,
            "probability": F.when(below_threshold, 0.0).otherwise(probability),
        }
    ).withColumn(
        "band", F.when(~below_threshold & score.isNotNull(), probability_band(score))
    )


def _predict_with_trees(
    broadcast_trees: Broadcast, feature_cols: Sequence[str]
) -> Column:
    @F.arrow_udf("array<double>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_group in _coalesce_batches(batches):
            x = np.concatenate([batch.flatten().to_numpy() for batch in batch_group])
            probability_sums = sum_leaf_probabilities(
                FlatForest(*broadcast_trees.value), x.reshape(-1, len(feature_cols))
            )
            for batch_sums in np.split(
                probability_sums, np.cumsum([len(batch) for batch in batch_group])[:-1]
            ):
                offsets = np.arange(
                    0, batch_sums.size + 1, batch_sums.shape[1], dtype=np.int32
                )
                yield pa.ListArray.from_arrays(offsets, batch_sums.ravel())

    return score_batches(F.array(*feature_cols).cast("array<double>"))


def _coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_SCORING_BATCH:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer
