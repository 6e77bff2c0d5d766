"""Input tables and derived views of a data directory, shared by most jobs."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.models.packages import (
    EventPackage,
    ForestPackage,
    load_current_event_package,
    load_current_forest_package,
)
from freshet.models.store import ModelStore
from freshet.operators.districts import DistrictMatcher, with_report_date
from freshet.operators.features import build_rainy_day_features, build_risk_features
from freshet.operators.labels import filter_by_districts, placed_readings
from freshet.operators.readings import (
    READING_COLUMNS,
    daily_readings,
    get_tiebreaker_columns,
    pack_days,
    valid_sheets,
)
from freshet.operators.requests import accepted, rejected, deduplicate_requests
from freshet.operators.series import repartition_for_windows
from freshet.runtime import files
from freshet.runtime.session import series_rows_per_task, repartition_small_scan
from freshet.sources.landed_files import read_text_files
from freshet.sources.tables import read_table, table_path

_DOCUMENT_BYTES_PER_TASK = 4 * 2**20


class Inputs:
    """Reader for a data directory's tables and commonly derived datasets.

    ``model_dir`` is a model store that overrides the directory's models. ``rain_dir`` is the
    ``daily_rain`` output of an ingest job, read instead of the directory's sheets.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        rain_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.models = ModelStore(spark, model_dir or data_dir)
        self._rain_dir = rain_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    def documents(
        self, table_name: str, key_col: str, files_dir: str | None = None
    ) -> DataFrame:
        """Read ``key_col`` and ``body`` from a table, or from ``files_dir`` keyed by file name."""
        if files_dir:
            return read_text_files(self.spark, files_dir).withColumnRenamed(
                "file_name", key_col
            )
        # Repartition: a scan can't split a row group, and parsing costs far more than a shuffle.
        n_bytes = files.size(self.spark, table_path(self.data_dir, table_name))
        n_cores = self.spark.sparkContext.defaultParallelism
        tasks_per_core = n_bytes // (n_cores * _DOCUMENT_BYTES_PER_TASK) + 1
        return self.table(table_name).repartition(n_cores * tasks_per_core, key_col)

    def sheets(self, spread_out: bool = False) -> DataFrame:
        """Read the monthly rain sheets with their day columns packed.

        Each sheet explodes to about 30 rows, so jobs that write those rows without a shuffle
        set ``spread_out`` to repartition the sheets first.
        """
        wide_df = self.table("rain_sheets")
        return pack_days(
            repartition_small_scan(wide_df, "sheet_id") if spread_out else wide_df
        )

    def readings(self, spread_out: bool = False) -> DataFrame:
        """Return the daily rainfall readings from all sheets."""
        if self._rain_dir:
            return self.spark.read.parquet(self._rain_dir)
        return daily_readings(self.sheets(spread_out)).select(READING_COLUMNS)

    def placed_readings(
        self,
        spread_out: bool = False,
        stem: str | None = None,
        end_date: datetime.date | None = None,
        to_label: bool = False,
    ) -> DataFrame:
        """Return daily readings for stations in a listed district, optionally filtered by ``stem``.

        Set ``to_label`` if the result is only used for labelling; whole sheets then stay packed.
        """
        stations_df = self.table("stations")
        districts_df = self.table("districts")
        districts_df = (
            districts_df if stem is None else districts_df.filter(F.col("stem") == stem)
        )
        if self._rain_dir:
            readings_df = self.readings()
            columns = [
                *get_tiebreaker_columns(readings_df),
                "data_obs",
                "posto",
                "district_id",
                "chuva_mm",
            ]
            matched_df = filter_by_districts(
                readings_df, stations_df, districts_df
            ).select(columns)
        else:
            sheets_df = self.sheets(spread_out)
            sheets_df = (
                sheets_df.filter(F.col("ano") <= end_date.year)
                if end_date
                else sheets_df
            )
            matched_df = placed_readings(
                sheets_df, stations_df, districts_df, packed=to_label and not end_date
            )
        return (
            matched_df.filter(F.col("data_obs") <= end_date) if end_date else matched_df
        )

    def district_matcher(self) -> DistrictMatcher:
        """Build a matcher for all listed districts."""
        return DistrictMatcher(self.table("districts"))

    def report_counts(self) -> DataFrame:
        """Count reports per district and day. Unparseable dates are grouped under a null day."""
        return self.district_matcher().daily_counts(
            with_report_date(self.table("flood_reports"))
        )

    def days(self) -> DataFrame:
        """Read the labelled days, selecting only the columns used by features and models."""
        days_df = self.table("labelled_days")
        return days_df.select("row_id", "posto", "data_obs", "chuva_mm", "flag_evento")

    def flood_rows(self) -> DataFrame:
        """Build the flood model's feature rows."""
        return build_rainy_day_features(self.days())

    def risk_rows(self, before: datetime.date | None = None) -> DataFrame:
        """Build the three-class risk model's feature rows.

        Lags depend only on earlier rows, so the ``before`` filter can be applied first.
        """
        readings_df = self.readings()
        lengths_df = None
        fits_in_task = False
        if not self._rain_dir:
            # Repartition before exploding, or each scan task would shuffle about 30x its input.
            sheets_df = valid_sheets(self.sheets())
            lengths_df = sheets_df.groupBy("posto").agg(
                (31 * F.count("*")).alias("count")
            )
            n_rows, max_series_length = (
                lengths_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
            )
            fits_in_task = max_series_length <= series_rows_per_task(self.spark)
            sheets_df = repartition_for_windows(
                sheets_df, ["posto" if fits_in_task else "sheet_id"], n_rows
            )
            readings_df = daily_readings(sheets_df).select(READING_COLUMNS)
        filtered_df = (
            readings_df.filter(readings_df.data_obs < before) if before else readings_df
        )
        return build_risk_features(filtered_df, lengths_df, fits_in_task)

    def accepted_requests(self) -> DataFrame:
        """Return deduplicated valid requests with their features."""
        return accepted(deduplicate_requests(self.table("score_requests")))

    def rejected_requests(self) -> DataFrame:
        """Return deduplicated invalid requests with their rejection reason."""
        return deduplicate_requests(rejected(self.table("score_requests")))

    def flood_package(self) -> EventPackage:
        """The current flood model. Raises ``UnusableModel`` if it names an unknown feature."""
        return load_current_event_package(self.models.read("event_models"))

    def risk_package(self) -> ForestPackage:
        """The current risk forest. Raises ``UnusableModel`` if it names an unknown feature."""
        return load_current_forest_package(self.models.read("risk_models"))
