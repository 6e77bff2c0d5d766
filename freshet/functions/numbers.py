"""Numeric expressions for scoring, metrics and deterministic sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point error can separate equal scores by this much after a few hundred additions.
_TIE_TOLERANCE = 1e-13


def bucketize(
    value: Column, thresholds: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the label of the first threshold above ``value``, or the last label if none is."""
    bucket = F.when(value < thresholds[0], labels[0])
    for threshold, label in zip(thresholds[1:], labels[1:-1], strict=True):
        bucket = bucket.when(value < threshold, label)
    return bucket.otherwise(labels[-1])


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def linear_predictor(
    features: Sequence[str], coefficients: Sequence[float], intercept: float
) -> Column:
    """Return the intercept plus the dot product of the feature columns and coefficients."""
    terms = (
        F.col(name) * weight
        for name, weight in zip(features, coefficients, strict=True)
    )
    return sum(terms, F.lit(intercept))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``log(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the natural log loss for a 0/1 label. It is finite even at probability 0 or 1."""
    return softplus(log_odds * (1 - 2 * label))


def argmax_class(scores: Mapping[int, Column]) -> Column:
    """Return the class with the highest score, breaking ties by the smallest class label."""
    max_score = F.array_max(F.array(*scores.values()))
    return F.coalesce(
        *(
            F.when(scores[label] >= max_score - _TIE_TOLERANCE, label)
            for label in sorted(scores)
        )
    )


def seeded_hash(namespace: str, seed: int, key_cols: Sequence[str]) -> Column:
    """Return a uniform 64-bit hash of the namespace, seed and key columns.

    Unlike ``rand()``, it is deterministic across retries and independent of partitioning.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_cols)
