"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise recompute it for each element of any array that ``body`` iterates over.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns that the optimizer cannot inline and recompute downstream."""
    return F.inline(F.array(struct_col))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` through ``end``, or an empty array if ``end < start``."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<int>")
    )
