"""Expressions for missing rainfall values and rule-based risk classification."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.functions.numbers import bucketize
from freshet.settings import RAIN_MIN_MM, RISK_CUTS_MM, RISK_LABELS, UNKNOWN_RISK_LABEL


def is_measured(amount: Column) -> Column:
    """Return true if the amount is neither null nor NaN."""
    return amount.isNotNull() & ~F.isnan(amount)


def nan_to_null(amount: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums."""
    return F.nanvl(amount, F.lit(None))


def missing_to_zero(amount: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(amount), F.lit(0.0))


def is_rainy(amount: Column, rain_min_mm: float = RAIN_MIN_MM) -> Column:
    """Return true at or above ``rain_min_mm``. Uses the raw column for Parquet predicate pushdown."""
    return (amount >= rain_min_mm) & ~F.isnan(amount)


def risk_class(amount: Column, cuts_mm: Sequence[float] = RISK_CUTS_MM) -> Column:
    """Return the zero-based risk class: the number of thresholds that the daily rainfall meets."""
    return bucketize(amount, cuts_mm, range(len(cuts_mm) + 1))


def risk_label(risk: Column, labels: Mapping[int, str] = RISK_LABELS) -> Column:
    """Map a risk class to its label, defaulting to ``UNKNOWN_RISK_LABEL`` if not in ``labels``."""
    label = F.lit(UNKNOWN_RISK_LABEL)
    for class_id, name in labels.items():
        label = F.when(risk == class_id, name).otherwise(label)
    return label
