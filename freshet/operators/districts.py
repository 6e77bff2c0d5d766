"""Assign flood reports to districts by matching district stems against free-text names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.dates import parse_leading_date
from freshet.runtime.workspace import materialize


def mentions_district(text: Column, stem: str) -> Column:
    """Return whether the uppercased text contains the stem. Stems end before accented letters."""
    return F.upper(text).contains(stem)


def with_report_date(reports_df: DataFrame) -> DataFrame:
    """Add ``data_obs``, the date of the reported event, or null if it cannot be parsed."""
    return reports_df.withColumn("data_obs", parse_leading_date(F.col("dt_ocorrencia")))


class DistrictMatcher:
    """Matches text to the districts whose stems it contains, using an equi-join.

    Both texts and districts grow with the data, so a cross join would not scale. Each distinct
    text is exploded into substrings of every stem length, which are joined to the stems. Only the
    distinct lengths are collected, and their count is bounded by the longest stem's byte length.
    """

    def __init__(self, districts: DataFrame):
        # Binary substrings avoid scanning the preceding characters. In UTF-8, a byte-level match
        # is always a character-level match.
        stem = F.col("stem").cast("binary")
        self._stems = districts.select(
            "district_id", stem.alias("stem"), F.length(stem).alias("n_bytes")
        )
        self._lengths = sorted(
            self._stems.agg(F.collect_set("n_bytes")).first()[0]
        ) or [1]

    def matches(self, reports_df: DataFrame) -> DataFrame:
        """Return one row per distinct ``nm_subprefeitura`` and matching ``district_id``."""
        name = F.col("nm_subprefeitura")
        start = F.col("start")
        length = F.col("length")
        text = F.upper(name).cast("binary")
        last_start = F.length("text") - length + 1
        substrings_df = (
            reports_df.select(name)
            .distinct()
            .withColumn("text", text)
            .withColumn("length", F.explode(F.lit(self._lengths)))
            .filter(last_start >= 1)
            .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
            .select(name, start, F.col("text").substr(start, length).alias("stem"))
        )
        has_earlier_match = F.contains(
            text.substr(F.lit(1), start + F.col("n_bytes") - 2), F.col("stem")
        )
        matched_df = substrings_df.join(self._stems, "stem").filter(
            (start == 1) | ~has_earlier_match
        )
        return matched_df.select(name, "district_id")

    def daily_counts(self, reports_df: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate reports by ``district_id`` and ``data_obs``, including null dates.

        ``aggregates`` are named additive expressions and default to the row count, ``n_eventos``.
        Reports are scanned once, pre-aggregated by spelling and date, and materialized, so even a
        high-volume district enters the join with one row per spelling and day.
        """
        aggregates = aggregates or {"n_eventos": F.count("*")}
        spelling_counts_df = reports_df.groupBy("nm_subprefeitura", "data_obs").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        spelling_counts_df = materialize(spelling_counts_df, "spelling-counts")
        return (
            spelling_counts_df.join(
                self.matches(spelling_counts_df), "nm_subprefeitura"
            )
            .groupBy("district_id", "data_obs")
            .agg(*(F.sum(name).alias(name) for name in aggregates))
        )
