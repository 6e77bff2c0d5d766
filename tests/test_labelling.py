"""Tests for building the labelled table from flood reports and GeoJSON pages."""

import json

import pytest
from pyspark.sql import functions as F
from freshet.functions.dates import parse_leading_date
from freshet.plans import ingest
from tests.awkward import DATES, PAGES
from tests.building import (
    parse_date,
    documents,
    make_labelled_day,
    make_geojson_page,
    report,
    make_sheet,
    collect_sorted,
    read_output_rows,
)

ONE_DISTRICT = {
    "districts": [{"district_id": 1, "district_name": "Águas", "stem": "GUAS"}],
    "stations": [{"posto": "Sé", "district_id": 1}],
    "rain_sheets": [
        make_sheet(1, "Sé", 2024, "Jan", {n: float(n) for n in range(1, 8)})
    ],
}


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_valid_dates_in_supported_formats(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    text_df = spark.createDataFrame([(text,) for text in DATES], "text string")
    parsed_df = text_df.select(
        "text", parse_leading_date(F.col("text")).cast("string").alias("day")
    ).dropna()
    assert dict(parsed_df.collect()) == {
        "2024-01-01": "2024-01-01",
        "2024-01-02T23:30:00-03:00": "2024-01-02",
        "2024-01-02Z": "2024-01-02",
        "03/01/2024 17:05": "2024-01-03",
        "29/02/2024": "2024-02-29",
        "2023-12-31": "2023-12-31",
        "1500-02-28": "1500-02-28",
    }


def test_truncated_and_overlong_pages_are_quarantined(spark, awkward_dir, tmp_path):
    ingest.geojson_features(spark, awkward_dir, str(tmp_path))
    assert read_output_rows(tmp_path / "quarantine", "page_id") == [
        (i,) for i in range(7, len(PAGES))
    ]


def test_corrupt_page_handling_matches_strict_json_parser(spark, data_with):
    def count_features(body):
        try:
            return len(json.loads(body)["features"])
        except (ValueError, KeyError):
            return None

    # Synthetic corruption: every prefix of a page, plus single-character deletions and insertions.
    page = (
        make_geojson_page({"DATA": "1", "n": [1, {"a": None}]}, None)[:-1]
        + ', "crs": {"b": [2]}}'
    )
    offsets = range(len(page) + 1)
    bodies = [page[:i] for i in offsets] + [page[:i] + page[i + 1 :] for i in offsets]
    bodies += [page[:i] + char + page[i:] for i in offsets for char in '{}[],"x']
    result_df = ingest.geojson_column_discovery(
        spark, data_with(geojson_pages=documents("page_id", bodies))
    )
    assert collect_sorted(result_df, "page_id", "n_features") == list(
        enumerate(map(count_features, bodies))
    )


def test_selects_date_field_by_document_order_and_district_by_priority(
    spark, awkward_dir, tmp_path
):
    body = make_geojson_page(
        {"z_data": "z", "nm_subprefeitura": "n", "a_data": "a"}, {"SUBPREFE": "Sé"}
    )
    (tmp_path / "one.json").write_text(body)
    assert collect_sorted(
        ingest.geojson_features(spark, awkward_dir, files_dir=str(tmp_path))
    ) == [
        ("one.json", 0, "f0", "z", None, 1.0, 2.5),
        ("one.json", 1, "f1", None, "Sé", 1.0, 2.5),
    ]


def test_csv_round_trip_is_lossless(spark, data_with):
    codes = [
        '"',
        '""',
        'a"',
        '\\"',
        "\\",
        ",",
        "\n",
        "\r",
        "a\r",
        "\t",
        " ",
        "",
        "null",
        "#",
        "🌧",
    ]
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 123456789.123456789]
    rows = [
        make_labelled_day(i, code, i, amounts[i % 5]) for i, code in enumerate(codes)
    ]
    stored_df = ingest.labelled_table_store(spark, data_with(labelled_days=rows))
    assert collect_sorted(stored_df) == [
        tuple(row[name] for name in stored_df.columns) for row in rows
    ]


def test_page_must_be_exactly_one_json_object(spark, data_with):
    page = make_geojson_page({"DATA": "2024-01-03", "SUBPREF": "North"})
    # Synthetic corruption around and inside a valid page.
    bodies = [
        page + ',"y":1',
        page[:-1] + ',"x":NaN}',
        '{}},{"page":' + page,
        f"{page},{page}",
        page + "]",
        page[:-1],
        f"[{page}]",
        f" {page}\n",
    ]
    data_dir = data_with(geojson_pages=documents("page_id", bodies))
    result_df = ingest.geojson_column_discovery(spark, data_dir)
    assert collect_sorted(result_df, "page_id", "status") == [
        *((n, "unreadable") for n in range(7)),
        (7, "ok"),
    ]
