"""Label daily rainfall readings with the floods reported in the station's district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.readings import daily_readings, valid_sheets

DISTRICT_DAY_KEY = ["district_id", "data_obs"]
READING_KEY = ["data_obs", "sheet_id"]
DISTRICT_READING_COLUMNS = ["sheet_id", "data_obs", "posto", "district_id", "chuva_mm"]
_DISTRICT_SHEET_COLUMNS = [
    "sheet_id",
    "posto",
    "district_id",
    "ano",
    "mes",
    "month",
    "cells",
]
LABELS_SCHEMA = """
    sheet_id bigint, data_obs date, posto string, district_id bigint, chuva_mm double,
    n_eventos bigint, flag_evento int"""


def filter_by_districts(
    df: DataFrame, stations_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Keep rows from stations in the given districts and add their ``district_id``."""
    return df.join(stations_df.join(districts_df, "district_id", "left_semi"), "posto")


def placed_readings(
    sheets_df: DataFrame,
    stations_df: DataFrame,
    districts_df: DataFrame,
    packed: bool = False,
) -> DataFrame:
    """Apply :func:`filter_by_districts` to monthly sheets, then explode them into daily readings.

    If ``packed`` is set, return the sheets with their ``month`` for :func:`label_readings` to
    explode later.
    """
    district_sheets_df = filter_by_districts(sheets_df, stations_df, districts_df)
    if packed:
        return valid_sheets(district_sheets_df).select(_DISTRICT_SHEET_COLUMNS)
    return daily_readings(district_sheets_df).select(DISTRICT_READING_COLUMNS)


def label_readings(readings_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add ``n_eventos`` and ``flag_evento`` to every reading, using 0 for days without reports.

    ``counts_df`` holds ``n_eventos`` and the join key: the date and, optionally, the district.
    Including the date spreads districts with many stations across tasks, which avoids skew.
    Packed readings are joined by month, shuffling one row instead of about thirty. The result has
    one row per reading either way.
    """
    join_keys = [name for name in counts_df.columns if name != "n_eventos"]
    if "cells" in readings_df.columns:
        joined_df = _join_event_counts_by_month(
            readings_df, counts_df, [name for name in join_keys if name != "data_obs"]
        )
        columns = [
            name for name in DISTRICT_READING_COLUMNS if name in joined_df.columns
        ]
    else:
        joined_df, columns = (
            readings_df.join(counts_df, join_keys, "left"),
            readings_df.columns,
        )
    event_count = F.coalesce("n_eventos", F.lit(0))
    return joined_df.select(
        *columns,
        event_count.alias("n_eventos"),
        (event_count > 0).cast("int").alias("flag_evento")
    )


def _join_event_counts_by_month(
    sheets_df: DataFrame, counts_df: DataFrame, area_keys: list[str]
) -> DataFrame:
    date_col = F.col("data_obs")
    monthly_groups = counts_df.filter(date_col.isNotNull()).groupBy(
        *area_keys, F.trunc(date_col, "month").alias("month")
    )
    counts_by_day = F.map_from_entries(
        F.collect_list(F.struct(date_col, "n_eventos"))
    ).alias("by_day")
    daily_df = daily_readings(
        sheets_df.join(monthly_groups.agg(counts_by_day), [*area_keys, "month"], "left")
    )
    return daily_df.withColumn("n_eventos", F.try_element_at("by_day", date_col))
