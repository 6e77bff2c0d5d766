"""Helpers for building small test tables and reading job output."""

import datetime
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.operators.requests import REQUEST_AMOUNTS
from freshet.sources.tables import SCHEMAS

NAN = float("nan")
parse_date = datetime.date.fromisoformat
parse_timestamp = datetime.datetime.fromisoformat


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    projected = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in projected.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_output_rows(path: Path, *columns: str) -> list[tuple]:
    table = pq.read_table(path, columns=list(columns))
    table = table.sort_by([(name, "ascending") for name in columns])
    return [tuple(row.values()) for row in table.to_pylist()]


def read_report(out_dir: Path, name: str) -> dict:
    return json.loads(
        (out_dir / "reports" / f"{name}.json").read_text(encoding="utf-8")
    )


def make_sheet(
    sheet_id, posto, ano, mes, cells: dict, received_at="2024-03-01"
) -> dict:
    return {
        "sheet_id": sheet_id,
        "posto": posto,
        "ano": ano,
        "mes": mes,
        "received_at": parse_timestamp(received_at),
        **{f"d{day}": amount for day, amount in cells.items()},
    }


def report(
    report_id, occurred_at, district, loaded_at="2024-01-10", street=None
) -> dict:
    return {
        "report_id": report_id,
        "dt_ocorrencia": occurred_at,
        "nm_subprefeitura": district,
        "logradouro": street,
        "geom": {"geom_type": "Point", "coordinates": [float(report_id), 2.0]},
        "dt_carga": parse_timestamp(loaded_at),
    }


def make_labelled_day(row_id, posto, offset, rain_mm, flood=0, delay=1) -> dict:
    """Build a row dated ``offset`` days after 1 January 2022 and loaded ``delay`` days later."""
    day_start = parse_timestamp("2022-01-01") + datetime.timedelta(days=offset)
    return {
        "row_id": row_id,
        "posto": posto,
        "data_obs": day_start.date(),
        "chuva_mm": rain_mm,
        "n_eventos": flood,
        "flag_evento": flood,
        "loaded_at": day_start + datetime.timedelta(days=delay, minutes=30),
    }


def make_request(
    request_id, amounts, data_ref=None, posto="A", at="2024-01-01T00:30"
) -> dict:
    return {
        "request_id": request_id,
        "posto": posto,
        "requested_at": parse_timestamp(at),
        "data_ref": data_ref and parse_date(data_ref),
        **dict(zip(REQUEST_AMOUNTS, amounts)),
    }


def make_event_model(model_id, coefficients: dict, intercept, rain_min_mm=5.0) -> dict:
    return {
        "model_id": model_id,
        "saved_at": parse_timestamp("2024-01-01"),
        "features": list(coefficients),
        "coefficients": list(coefficients.values()),
        "intercept": intercept,
        "rain_min_mm": rain_min_mm,
    }


def make_stump(feature, threshold, left_probs, right_probs) -> list[dict]:
    """Build a single-split decision tree with its leaves stored in reverse order."""
    root = {"feature": feature, "cut": threshold, "lo": 2, "hi": 1}
    return [root, {"shares": right_probs}, {"shares": left_probs}]


def make_risk_model(model_id, features, classes, trees, labels=None) -> dict:
    return {
        "model_id": model_id,
        "saved_at": parse_timestamp("2024-01-01"),
        "features": features,
        "classes": classes,
        "class_labels": labels,
        "trees": trees,
    }


def make_geojson_page(*properties: dict | None) -> str:
    point = {"type": "Point", "coordinates": [1, 2.5]}
    features = [
        {"type": "Feature", "id": f"f{i}", "geometry": point, "properties": values}
        for i, values in enumerate(properties)
    ]
    return json.dumps({"type": "FeatureCollection", "features": features})


def documents(id_column: str, bodies: list[str | None]) -> list[dict]:
    """Build rows for ``sheet_files``, ``geojson_pages`` or ``scenario_notes``."""
    ts = parse_timestamp("2024-01-01T00:30")
    return [
        {
            id_column: i,
            "file_name": f"{i}.csv",
            "saved_at": ts,
            "fetched_at": ts,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def write_workbook(path, worksheets: dict[str, str], shared_strings: list[str]):
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="id{name}"/>' for name in worksheets
    )
    rels_xml = "".join(
        f'<Relationship Id="id{name}" Target="w/{name}.xml"/>' for name in worksheets
    )
    strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml", f"<workbook {main_ns} {rels_ns}>{sheets_xml}</workbook>"
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/sharedStrings.xml", f"<sst {main_ns}>{strings_xml}</sst>")
        for name, rows in worksheets.items():
            content = f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>"
            archive.writestr(f"xl/w/{name}.xml", content)
