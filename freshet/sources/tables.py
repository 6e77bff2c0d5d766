"""Input tables and their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
Timestamps are UTC and read as ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession

_DAY_COLUMNS_DDL = ", ".join(f"d{day} double" for day in range(1, 32))

TREES_TYPE = "array<array<struct<feature:int, cut:double, lo:int, hi:int, shares:array<double>>>>"

SCHEMAS = {
    "districts": "district_id bigint, district_name string, stem string",
    "stations": "posto string, district_id bigint",
    "rain_sheets": f"""
        sheet_id bigint, posto string, ano int, mes string, {_DAY_COLUMNS_DDL},
        obs string, received_at timestamp_ntz""",
    "sheet_files": "file_id bigint, file_name string, body string",
    "sheet_workbooks": "workbook_id bigint, file_name string, sheet_name string, content binary",
    "flood_reports": """
        report_id bigint, dt_ocorrencia string, nm_subprefeitura string, logradouro string,
        descricao string, geom struct<geom_type:string, coordinates:array<double>>,
        dt_carga timestamp_ntz""",
    "geojson_pages": "page_id bigint, fetched_at timestamp_ntz, body string",
    "labelled_days": """
        row_id bigint, posto string, data_obs date, chuva_mm double, n_eventos int,
        flag_evento int, loaded_at timestamp_ntz""",
    "score_requests": """
        request_id bigint, posto string, requested_at timestamp_ntz, data_ref date,
        chuva_hoje double, chuva_ontem double, chuva_2d double, chuva_3d double""",
    "scenario_notes": "note_id bigint, posto string, saved_at timestamp_ntz, body string",
    "event_models": """
        model_id bigint, saved_at timestamp_ntz, features array<string>,
        coefficients array<double>, intercept double, rain_min_mm double""",
    "risk_models": f"""
        model_id bigint, saved_at timestamp_ntz, features array<string>, classes array<int>,
        class_labels array<string>, trees {TREES_TYPE}""",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
