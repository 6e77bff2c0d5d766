"""Model features: lags, rolling sums, the antecedent precipitation index (``api``) and date parts.

There are three variants, which are not interchangeable:

* row-based, used for training: a lag refers to a preceding row, regardless of the time gap;
* calendar-based, where a missing day is a gap and a duplicate day counts once;
* four-day, used for serving: derived from only four rainfall amounts.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.dates import calendar_parts
from freshet.functions.numbers import linear_predictor
from freshet.functions.rain import is_rainy, nan_to_null, missing_to_zero, risk_class
from freshet.operators.readings import get_tiebreaker_columns
from freshet.operators.series import (
    SeriesSpec,
    apply_series_windows,
    decay_memory,
    with_decayed_sum,
)
from freshet.settings import DECAY, LAGS, RAIN_MIN_MM, SUMS

STATION_DAY_SERIES = SeriesSpec(key=("posto",), order=("data_obs", "row_id"))

STATION_DAY_KEY = ["posto", "data_obs"]
RAIN_AND_LAG_COLUMNS = ("chuva_mm", *LAGS)


def station_series(
    daily_df: DataFrame, lengths_df: DataFrame | None = None, in_place: bool = False
) -> SeriesSpec:
    """Build a series spec keyed by station and ordered by date, breaking ties by source row."""
    return SeriesSpec(
        ("posto",),
        ("data_obs", *get_tiebreaker_columns(daily_df)),
        lengths_df,
        in_place,
    )


def has_lags() -> Column:
    """Return whether all three lags are non-null, as the models require."""
    return reduce(and_, (F.col(name).isNotNull() for name in LAGS))


def with_row_features(
    daily_df: DataFrame, series: SeriesSpec = STATION_DAY_SERIES, decay: float = DECAY
) -> DataFrame:
    """Add all row-based features.

    A row with a missing amount counts toward the window frame but adds nothing to the sums.
    Catalyst prunes the windows of features that the caller does not select.
    """
    rain = F.col("chuva_mm")

    def add_window_features(df: DataFrame, spec: SeriesSpec) -> DataFrame:
        window = spec.window
        lags = {name: F.lag(rain, offset).over(window) for name, offset in LAGS.items()}
        sums = {
            name: F.sum(rain).over(window.rowsBetween(1 - n, 0))
            for name, n in SUMS.items()
        }
        df = df.withColumns({**lags, **sums, "_step": F.row_number().over(window)})
        return with_decayed_sum(
            df, "api", spec.key, "_step", missing_to_zero(rain), decay
        ).drop("_step")

    lookback = max(*SUMS.values(), decay_memory(decay))
    features_df = apply_series_windows(
        daily_df.withColumn("chuva_mm", nan_to_null(rain)),
        series,
        lookback,
        add_window_features,
    )
    return features_df.withColumns(calendar_parts(F.col("data_obs")))


def build_rainy_day_features(
    daily_df: DataFrame,
    series: SeriesSpec = STATION_DAY_SERIES,
    rain_min_mm: float = RAIN_MIN_MM,
) -> DataFrame:
    """Build flood training features. Dry days are dropped first, so lags refer to *rainy* days."""
    rainy_df = daily_df.filter(is_rainy(F.col("chuva_mm"), rain_min_mm))
    return with_row_features(rainy_df, series).filter(has_lags())


def build_risk_features(
    readings_df: DataFrame, lengths_df: DataFrame | None = None, in_place: bool = False
) -> DataFrame:
    """Build three-class risk features from all readings, with the rule-based ``classe_risco``."""
    series = station_series(readings_df, lengths_df, in_place)
    features_df = with_row_features(readings_df, series).filter(has_lags())
    return features_df.withColumn("classe_risco", risk_class(F.col("chuva_mm")))


def with_antecedent_indices(
    df: DataFrame, series: SeriesSpec, amount: Column, decays: Mapping[str, float]
) -> DataFrame:
    """Add one index column per named decay, computed as ``previous_index * decay + amount``."""

    def add_indices(series_df: DataFrame, spec: SeriesSpec) -> DataFrame:
        series_df = series_df.withColumn("_step", F.row_number().over(spec.window))
        for name, decay in decays.items():
            series_df = with_decayed_sum(
                series_df, name, spec.key, "_step", amount, decay
            )
        return series_df.drop("_step")

    return apply_series_windows(
        df, series, max(map(decay_memory, decays.values())), add_indices
    )


def deduplicate_daily_amounts(daily_df: DataFrame) -> DataFrame:
    """Keep the ``chuva_mm`` with the highest ``row_id`` for each station and day."""
    return daily_df.groupBy(STATION_DAY_KEY).agg(
        F.max_by("chuva_mm", "row_id").alias("chuva_mm")
    )


def with_calendar_features(daily_df: DataFrame, decay: float = DECAY) -> DataFrame:
    """Add calendar-based lags, rolling sums and ``api``. A lag that hits a missing day is null.

    ``daily_df`` has one row per station and day, so the date range bounds each window partition.
    """
    rain = F.col("chuva_mm")
    window = Window.partitionBy("posto").orderBy("_day")
    lags = {
        name: F.max(rain).over(window.rangeBetween(-n, -n)) for name, n in LAGS.items()
    }
    sums = {
        name: F.sum(rain).over(window.rangeBetween(1 - n, 0))
        for name, n in SUMS.items()
    }
    features_df = daily_df.withColumn("_day", F.unix_date("data_obs")).withColumns(
        {**lags, **sums}
    )
    return with_decayed_sum(
        features_df, "api", ["posto"], "_day", missing_to_zero(rain), decay
    ).drop("_day")


def with_four_day_features(
    df: DataFrame, date_col: Column, decay: float = DECAY
) -> DataFrame:
    """Derive the remaining features from ``chuva_mm`` and its lags, filling missing values with 0.

    Only four days of data are available, so the 7-day and 30-day sums are equal.
    """
    amounts = [F.col(name) for name in RAIN_AND_LAG_COLUMNS]
    sums = {name: sum(amounts[1:span], amounts[0]) for name, span in SUMS.items()}
    antecedent_index = linear_predictor(
        RAIN_AND_LAG_COLUMNS,
        [decay**lag for lag in range(len(RAIN_AND_LAG_COLUMNS))],
        0.0,
    )
    filled_df = df.withColumns(
        {name: missing_to_zero(F.col(name)) for name in RAIN_AND_LAG_COLUMNS}
    )
    return filled_df.withColumns(
        {**sums, "api": antecedent_index, **calendar_parts(date_col)}
    )


def build_serving_features(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Reproduce the serving-time features for each row's station and day.

    ``daily_df`` has one amount per station and day and supplies the previous three days.
    """
    lags_df = with_calendar_features(daily_df).select(*STATION_DAY_KEY, *LAGS)
    return with_four_day_features(
        df.join(lags_df, STATION_DAY_KEY, "left"), F.col("data_obs")
    )
