"""Ingest raw data into clean tables and quarantine invalid records.

Jobs given ``files_dir`` read the CSV or GeoJSON files in that directory instead of the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.rain import nan_to_null
from freshet.operators.readings import DROPPED_CELL_COLUMNS, dropped_cells
from freshet.operators.requests import REQUEST_AMOUNTS, validate_requests
from freshet.plans.daily_table import write_sheet_lines
from freshet.plans.inputs import Inputs
from freshet.runtime.output import JobOutput
from freshet.runtime.workspace import cached
from freshet.sources.geojson import explode_occurrences, parse_pages
from freshet.sources.labelled_csv import read_labelled_csv, write_labelled_csv
from freshet.sources.landed_files import read_files
from freshet.sources.notes import parse_scenarios
from freshet.sources.sheet_text import csv_sheets
from freshet.sources.tables import read_table
from freshet.sources.workbooks import workbook_sheets


def daily_rain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the monthly sheets into one row per sheet and day with a rain amount."""
    output = JobOutput(spark, "daily_rain", out_dir)
    return output.table("daily_rain", Inputs(spark, data_dir).readings(spread_out=True))


def sheet_dropped_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine readings with a missing station or an invalid date, and record the reason."""
    dropped_df = dropped_cells(Inputs(spark, data_dir).sheets())
    output = JobOutput(spark, "sheet_dropped_cells", out_dir)
    return output.table("quarantine", dropped_df.select(DROPPED_CELL_COLUMNS))


def sheet_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None
) -> DataFrame:
    """Ingest daily rainfall from CSVs of varying layouts, quarantining invalid files and lines."""
    files_df = Inputs(spark, data_dir).documents("sheet_files", "file_id", files_dir)
    output = JobOutput(spark, "sheet_csv_ingest", out_dir)
    return write_sheet_lines(output, csv_sheets(files_df, "file_id"), "file_id")


def sheet_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    worksheet: str | None = None
) -> DataFrame:
    """Ingest daily rainfall from each Excel workbook's named worksheet, quarantining invalid ones.

    If ``worksheet`` is set, read ``.xlsx`` files from ``data_dir`` instead of ``sheet_workbooks``.
    """
    if worksheet:
        key_col = "file_name"
        workbooks_df = read_files(spark, data_dir, "*.xlsx").withColumn(
            "sheet_name", F.lit(worksheet)
        )
    else:
        key_col = "workbook_id"
        workbooks_df = Inputs(spark, data_dir).documents("sheet_workbooks", key_col)
    output = JobOutput(spark, "sheet_workbook_ingest", out_dir)
    return write_sheet_lines(output, workbook_sheets(workbooks_df, key_col), key_col)


def geojson_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None
) -> DataFrame:
    """Flatten GeoJSON pages into one table of occurrences, quarantining unreadable pages."""
    pages_df = Inputs(spark, data_dir).documents("geojson_pages", "page_id", files_dir)
    output = JobOutput(spark, "geojson_features", out_dir)
    with cached(parse_pages(pages_df, "page_id")) as parsed_df:
        unreadable_df = parsed_df.filter(F.col("status") == "unreadable")
        output.table(
            "quarantine",
            unreadable_df.select("page_id", F.col("status").alias("reason")),
        )
        occurrences_df = explode_occurrences(parsed_df).select(
            "page_id",
            "feature_no",
            "feature_id",
            "date_text",
            "district_text",
            "x",
            "y",
        )
        return output.table("occurrences", occurrences_df)


def geojson_column_discovery(
    spark: SparkSession, data_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """Detect which properties, if any, hold the date and district in each GeoJSON page."""
    pages_df = Inputs(spark, data_dir).documents("geojson_pages", "page_id", files_dir)
    return parse_pages(pages_df, "page_id").select(
        "page_id", "status", "n_features", "date_column", "district_column"
    )


def scenario_note_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text notes into one four-day request per scenario."""
    return parse_scenarios(
        Inputs(spark, data_dir).documents("scenario_notes", "note_id"), "note_id"
    )


def request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply defaults to scoring requests and write valid and invalid ones to separate tables."""
    requests_df = read_table(spark, data_dir, "score_requests").drop("posto")
    deduplicated_df = requests_df.groupBy(requests_df.columns).agg(
        F.count("*").alias("n_deliveries")
    )
    columns = [
        "request_id",
        "data_ref",
        *REQUEST_AMOUNTS,
        "n_defaults",
        "n_deliveries",
        "accepted",
    ]
    output = JobOutput(spark, "request_validation", out_dir)
    validated_df = validate_requests(deduplicated_df).select(columns)
    valid_df, invalid_df = output.tables(
        accepted=validated_df.filter("accepted"),
        quarantine=validated_df.filter(~F.col("accepted")),
    )
    return valid_df.union(invalid_df)


def labelled_table_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled days to CSV and read them back as a training job would."""
    days_df = read_table(spark, data_dir, "labelled_days").drop("loaded_at")
    labels_dir = JobOutput(spark, "labelled_table_store", out_dir).path("labels")
    write_labelled_csv(
        days_df.withColumn("chuva_mm", nan_to_null(F.col("chuva_mm"))), labels_dir
    )
    return read_labelled_csv(spark, labels_dir, days_df.schema)
