"""Data quality checks and profiles that assess whether the inputs are suitable for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import is_measured, is_rainy, risk_class, risk_label
from freshet.models.packages import package_status
from freshet.operators.districts import with_report_date
from freshet.operators.readings import day_bit, find_gaps, monthly_coverage
from freshet.plans.inputs import Inputs
from freshet.settings import EVENT_FEATURES, LAGS, RISK_FEATURES
from freshet.sources.tables import read_table

_PERCENTILES = (50, 75, 90, 95, 99)

# Sketch sizes: quantile rank error is within 0.01%, distinct counts have a standard error of 0.6%,
# and the error in a name's frequency is within 0.011% of the total row count.
_QUANTILE_ACCURACY = 10_000
_DISTINCT_LOG_BUCKETS = 15
_MAX_TRACKED_NAMES = 20_000

# Names with at least 0.1% of the reports must be returned. A lower threshold allows for sketch error.
_HEAVY_HITTER_SHARE = 0.00075


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's labelled days and check whether they can train a flood model."""
    rainy = is_rainy(F.col("chuva_mm"))
    flooded = F.col("flag_evento") == 1
    by_station = Inputs(spark, data_dir).days().groupBy("posto")
    profile = by_station.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("data_obs").alias("n_days"),
        F.min("data_obs").alias("first_day"),
        F.max("data_obs").alias("last_day"),
        F.count_if(~is_measured(F.col("chuva_mm"))).alias("n_missing"),
        F.count_if(rainy & flooded).alias("n_pos"),
        F.count_if(rainy & ~flooded).alias("n_neg"),
        F.greatest(F.count_if(rainy) - len(LAGS), F.lit(0)).alias("n_feature_rows"),
    )
    status = (
        F.when(F.col("n_pos") + F.col("n_neg") == 0, "no_rainy_days")
        .when(F.col("n_pos") == 0, "no_events")
        .when(F.col("n_feature_rows") == 0, "no_features")
        .otherwise("ok")
    )
    return profile.withColumn("status", status)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no rain data, where row-based lags silently use older readings."""
    return find_gaps(Inputs(spark, data_dir).readings())


def risk_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and distinct days per station, year and rule-based risk class."""
    readings = Inputs(spark, data_dir).readings()
    classified = readings.withColumn("classe_risco", risk_class(F.col("chuva_mm")))
    return (
        monthly_coverage(classified, "posto", "classe_risco")
        .groupBy("posto", F.year("month").alias("ano"), "classe_risco")
        .agg(
            risk_label(F.col("classe_risco")).alias("risk_label"),
            F.sum("n_readings").alias("n_readings"),
            F.sum(F.bit_count("covered")).alias("n_days"),
        )
    )


def district_report_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the reports matched to each district by name, including unparseable dates."""
    inputs = Inputs(spark, data_dir)
    by_district = inputs.report_counts().groupBy("district_id")
    profile = by_district.agg(
        F.sum("n_eventos").alias("n_reports"),
        F.sum(F.when(F.col("data_obs").isNull(), F.col("n_eventos"))).alias(
            "n_bad_dates"
        ),
        F.count("data_obs").alias("n_days"),
        F.min("data_obs").alias("first_day"),
        F.max("data_obs").alias("last_day"),
    )
    status = (
        F.when(F.col("n_reports") == 0, "no_reports")
        .when(F.col("n_days") == 0, "no_dates")
        .otherwise("ok")
    )
    return (
        inputs.table("districts")
        .select("district_id")
        .join(profile, "district_id", "left")
        .fillna(0, ["n_reports", "n_bad_dates", "n_days"])
        .withColumn("status", status)
    )


def unmatched_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched or ambiguous free-text district names, which drop or duplicate reports."""
    inputs = Inputs(spark, data_dir)
    names = inputs.table("flood_reports").select("nm_subprefeitura").dropna()
    report_counts = names.groupBy("nm_subprefeitura").agg(
        F.count("*").alias("n_reports")
    )
    matches_by_name = (
        inputs.district_matcher().matches(names).groupBy("nm_subprefeitura")
    )
    return (
        matches_by_name.agg(F.count("*").alias("n_districts"))
        .join(report_counts, "nm_subprefeitura", "right")
        .fillna(0, "n_districts")
        .filter(F.col("n_districts") != 1)
    )


def flood_days_without_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flood days that are unlabelled because no station in the district has a reading."""
    inputs = Inputs(spark, data_dir)
    day = F.col("data_obs")
    coverage = monthly_coverage(inputs.placed_readings(), "district_id")
    station_flags = inputs.table("stations").select(
        "district_id", F.lit(True).alias("has_station")
    )
    return (
        inputs.report_counts()
        .withColumn("month", F.trunc(day, "month"))
        .join(coverage, ["district_id", "month"], "left")
        .filter(F.coalesce("covered", F.lit(0)).bitwiseAND(day_bit(day)) == 0)
        .join(station_flags.distinct(), "district_id", "left")
        .select("district_id", "data_obs", "n_eventos", "has_station")
        .fillna(False, "has_station")
    )


def model_package_check(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Check whether requests provide all the features that each saved package requires."""
    store = Inputs(spark, data_dir, model_dir).models
    flood_status = package_status(store.read("event_models"), "event", EVENT_FEATURES)
    risk_status = package_status(store.read("risk_models"), "risk", RISK_FEATURES)
    return flood_status.union(risk_status)


def approx_rain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rainy-day rainfall quantiles per calendar month, to calibrate class thresholds."""
    rainy_readings = (
        Inputs(spark, data_dir).readings().filter(is_rainy(F.col("chuva_mm")))
    )
    probabilities = [pct / 100 for pct in _PERCENTILES]
    monthly_stats = rainy_readings.groupBy(F.month("data_obs").alias("mes")).agg(
        F.count("*").alias("n_readings"),
        F.percentile_approx("chuva_mm", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_by_pct = F.map_from_arrays(F.lit(list(_PERCENTILES)), "quantiles")
    exploded = monthly_stats.select(
        "*", F.explode(quantile_by_pct).alias("pct", "quantile_mm")
    )
    return exploded.select("mes", "pct", "n_readings", "quantile_mm")


def approx_monthly_report_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct streets with a flood report in each month."""
    reports = with_report_date(read_table(spark, data_dir, "flood_reports"))
    district = F.col("nm_subprefeitura")
    street = F.col("logradouro")
    street_hash = F.when(
        district.isNotNull() & street.isNotNull(),
        F.xxhash64(F.upper(district), F.upper(street)),
    )
    monthly_stats = reports.groupBy(F.trunc("data_obs", "month").alias("month")).agg(
        F.count("*").alias("n_reports"),
        F.hll_sketch_agg(street_hash, _DISTINCT_LOG_BUCKETS).alias("streets"),
    )
    # A merged HLL sketch estimates from its registers only, so row order cannot affect the result.
    estimate = F.hll_sketch_estimate(F.hll_union("streets", "streets"))
    return monthly_stats.dropna(subset="month").select(
        F.year("month").alias("ano"),
        F.month("month").alias("mes"),
        "n_reports",
        estimate.alias("n_streets"),
    )


def approx_busiest_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-text district names that account for at least 0.1% of reports, in one pass."""
    names = (
        read_table(spark, data_dir, "flood_reports").select("nm_subprefeitura").dropna()
    )
    k = F.lit(int(1 / _HEAVY_HITTER_SHARE) + 1)
    max_tracked = F.lit(_MAX_TRACKED_NAMES)
    top_k = F.call_function("approx_top_k", F.upper("nm_subprefeitura"), k, max_tracked)
    return (
        names.agg(top_k.alias("top"), F.count("*").alias("n_total"))
        .select(F.inline("top").alias("district_text", "n_reports"), "n_total")
        .filter(F.col("n_reports") >= _HEAVY_HITTER_SHARE * F.col("n_total"))
    )
