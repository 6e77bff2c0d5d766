"""Transform monthly sheets into daily readings.

A *packed* sheet has ``posto``, ``ano``, ``mes`` and its 31 daily amounts in the array ``cells``.
Joins and aggregations are cheapest in that form, before each sheet is exploded into daily rows.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.dates import month_start
from freshet.functions.rain import is_measured, nan_to_null
from freshet.operators.ordering import get_latest_records
from freshet.settings import FIRST_YEAR, LAST_YEAR, MONTH_NAMES

READING_COLUMNS = ["sheet_id", "data_obs", "posto", "chuva_mm"]
DROPPED_CELL_COLUMNS = ["sheet_id", "dia", "chuva_mm", "reason"]
SHEET_VERSION_COLUMNS = ["received_at", "sheet_id"]

_OBSERVATION_COLUMNS = {
    "data_obs",
    "posto",
    "district_id",
    "chuva_mm",
    "n_eventos",
    "flag_evento",
}
_DAY_COLUMN_PATTERN = re.compile(r"d?([1-9]|[12][0-9]|3[01])")


def get_tiebreaker_columns(daily_df: DataFrame) -> list[str]:
    """Return the columns that distinguish rows with the same station and date, in schema order."""
    return [name for name in daily_df.columns if name not in _OBSERVATION_COLUMNS]


def find_day_columns(columns: Iterable[str]) -> dict[int, str]:
    """Map day numbers to the columns named ``d1`` to ``d31`` or ``1`` to ``31``."""
    return {
        int(match[1]): name
        for name in columns
        if (match := _DAY_COLUMN_PATTERN.fullmatch(name))
    }


def pack_days(wide_df: DataFrame) -> DataFrame:
    """Pack a wide sheet's day columns into the ``cells`` array, using null for missing columns."""
    day_columns = find_day_columns(wide_df.columns)
    cells_sql = ", ".join(
        f"`{day_columns[day]}`" if day in day_columns else "null"
        for day in range(1, 32)
    )
    packed_df = wide_df.withColumn(
        "cells", F.expr(f"array({cells_sql})").cast("array<double>")
    )
    return packed_df.drop(*day_columns.values())


def sheet_rejection_reason() -> Column:
    """Return a sheet's rejection reason, or null if its station, year and month are valid."""
    year, month = F.col("ano"), F.col("mes")
    return (
        F.when(F.col("posto").isNull(), "no_posto")
        .when(year.isNull() | ~year.between(FIRST_YEAR, LAST_YEAR), "bad_year")
        .when(month.isNull() | ~month.isin(*MONTH_NAMES), "bad_month")
    )


def valid_sheets(sheets_df: DataFrame) -> DataFrame:
    """Keep sheets with a valid station, year and month, adding the month start as ``month``."""
    year, month = F.col("ano"), F.col("mes")
    return sheets_df.filter(
        F.col("posto").isNotNull()
        & year.between(FIRST_YEAR, LAST_YEAR)
        & month.isin(*MONTH_NAMES)
    ).withColumn("month", month_start(year, month))


def explode_calendar_days(sheets_df: DataFrame) -> DataFrame:
    """Explode valid sheets into daily rows with ``data_obs`` and ``chuva_mm`` (null if missing)."""
    daily_df = valid_sheets(sheets_df).select(
        "*", F.posexplode(_cells_within_month()).alias("offset", "cell")
    )
    return daily_df.withColumns(
        {
            "data_obs": F.date_add("month", "offset"),
            "chuva_mm": nan_to_null(F.col("cell")),
        }
    ).drop("ano", "mes", "month", "cells", "offset", "cell")


def daily_readings(sheets_df: DataFrame) -> DataFrame:
    """Return one row per reading with a station and a valid date, keeping other sheet columns."""
    return explode_calendar_days(sheets_df).filter(F.col("chuva_mm").isNotNull())


def dropped_cells(sheets_df: DataFrame) -> DataFrame:
    """Return readings dropped by :func:`daily_readings`: ``dia``, ``chuva_mm`` and ``reason``."""
    days_in_month = F.dayofmonth(F.last_day(month_start(F.col("ano"), F.col("mes"))))
    validated_df = sheets_df.withColumns(
        {
            "reason": F.coalesce(sheet_rejection_reason(), F.lit("no_such_day")),
            "kept_days": F.when(
                sheet_rejection_reason().isNull(), days_in_month
            ).otherwise(0),
        }
    )
    invalid_cells = F.slice("cells", F.col("kept_days") + 1, 31)
    return (
        validated_df.select(
            "*", F.posexplode(invalid_cells).alias("offset", "chuva_mm")
        )
        .filter(is_measured(F.col("chuva_mm")))
        .withColumn("dia", F.col("kept_days") + F.col("offset") + 1)
        .drop("cells", "kept_days", "offset")
    )


def latest_readings(sheets_df: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Return each station's latest ``data_obs`` and the amounts for that day and the days before.

    ``amount_columns`` names the amounts, latest day first. Duplicate readings for a day resolve to
    the last one received. A station's latest days are also among the latest days of their sheets,
    so only those rows are shuffled.
    """
    obs_date = F.col("data_obs")
    measured_offsets = F.transform(
        _cells_within_month(), lambda cell, i: F.when(is_measured(cell), i)
    )
    sheet_end = F.date_add("month", F.array_max(measured_offsets))
    recent_df = (
        daily_readings(valid_sheets(sheets_df).withColumn("sheet_end", sheet_end))
        .filter(F.datediff("sheet_end", obs_date) < len(amount_columns))
        .select("posto", obs_date, "chuva_mm", *SHEET_VERSION_COLUMNS)
    )
    age_days = F.datediff(F.max(obs_date).over(Window.partitionBy("posto")), obs_date)
    daily_df = get_latest_records(
        recent_df, ["posto", "data_obs"], SHEET_VERSION_COLUMNS
    ).withColumn("age", age_days)
    amount_aggs = (
        F.max(F.when(F.col("age") == lag, F.col("chuva_mm"))).alias(name)
        for lag, name in enumerate(amount_columns)
    )
    return daily_df.groupBy("posto").agg(
        F.max(obs_date).alias("data_obs"), *amount_aggs
    )


def day_bit(date: Column) -> Column:
    """Return the bit that represents a date in its month's bitmask."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(date) - 1)


def monthly_coverage(readings_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_readings`` and ``covered``, a bitmask of observed days, per key and ``month``.

    Partial aggregation reduces a month's readings to one row before the shuffle, whereas
    ``distinct`` would shuffle them all.
    """
    obs_date = F.col("data_obs")
    return readings_df.groupBy(*keys, F.trunc(obs_date, "month").alias("month")).agg(
        F.count("*").alias("n_readings"), F.bit_or(day_bit(obs_date)).alias("covered")
    )


def find_gaps(readings_df: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each station's consecutive readings.

    The window processes each station and date once, even if sheets were submitted repeatedly.
    """
    day = F.col("day")
    covered_days_df = (
        monthly_coverage(readings_df, "posto")
        .repartition("posto")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.getbit("covered", "offset") == 1)
        .select("posto", F.date_add("month", "offset").alias("day"))
    )
    previous_day = F.lag(day).over(Window.partitionBy("posto").orderBy(day))
    return (
        covered_days_df.withColumn("previous", previous_day)
        .select(
            "posto",
            F.date_add("previous", 1).alias("gap_start"),
            F.date_sub(day, 1).alias("gap_end"),
            (F.datediff(day, "previous") - 1).alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )


def _cells_within_month() -> Column:
    return F.slice("cells", 1, F.dayofmonth(F.last_day("month")))
