"""Tests for ingesting rain sheets from tables, CSV text and Excel workbooks."""

from freshet.operators.readings import (
    daily_readings,
    find_day_columns,
    dropped_cells,
    find_gaps,
    pack_days,
)
from freshet.plans import ingest
from tests.building import (
    NAN,
    parse_date,
    make_df,
    make_sheet,
    collect_sorted,
    write_workbook,
    read_output_rows,
)


def make_packed_sheets(spark, *sheets):
    return pack_days(make_df(spark, "rain_sheets", list(sheets)))


def test_day_columns_are_found_by_name():
    column_names = ["0", "1", "d2", "31", "32", "d01", "d3x", "obs"]
    assert find_day_columns(column_names) == {1: "1", 2: "d2", 31: "31"}


def test_sheet_with_numbered_and_missing_day_columns(spark):
    schema = "Ano int, Mes string, Posto string, `3` int, `1` double, Obs string"
    wide_df = spark.createDataFrame([(2024, "Set", "A", 7, 0.5, "checked")], schema)
    assert collect_sorted(
        daily_readings(pack_days(wide_df)), "data_obs", "chuva_mm", "Obs"
    ) == [
        (parse_date("2024-09-01"), 0.5, "checked"),
        (parse_date("2024-09-03"), 7.0, "checked"),
    ]


def test_each_value_becomes_a_reading_or_is_dropped_with_first_matching_reason(spark):
    sheets_df = make_packed_sheets(
        spark,
        make_sheet(1, "A", 2024, "Fev", {1: NAN, 2: -99.0, 29: 5.0, 30: 7.0, 31: NAN}),
        make_sheet(2, "A", 2023, "Fev", {28: 0.0, 29: 9.0}),
        make_sheet(3, "A", 2024, "jan", {1: 4.0}),
        make_sheet(4, "A", 24, "Xyz", {31: 3.0}),
        make_sheet(5, None, None, None, {2: 1.0}),
    )
    assert collect_sorted(
        daily_readings(sheets_df), "sheet_id", "data_obs", "chuva_mm"
    ) == [
        (1, parse_date("2024-02-02"), -99.0),
        (1, parse_date("2024-02-29"), 5.0),
        (2, parse_date("2023-02-28"), 0.0),
    ]
    assert collect_sorted(dropped_cells(sheets_df), "sheet_id", "dia", "reason") == [
        (1, 30, "no_such_day"),
        (2, 29, "no_such_day"),
        (3, 1, "bad_month"),
        (4, 31, "bad_year"),
        (5, 2, "no_posto"),
    ]


def test_gaps_span_years_and_are_filled_by_any_sheet(spark):
    sheets_df = make_packed_sheets(
        spark,
        make_sheet(1, "A", 2023, "Dez", {28: 1.0, 30: 0.0}),
        make_sheet(2, "A", 2023, "Dez", {29: 0.0}),
        make_sheet(3, "A", 2024, "Fev", {2: 1.0}),
        make_sheet(4, "B", 2024, "Jan", {15: 1.0}),
    )
    assert collect_sorted(find_gaps(daily_readings(sheets_df))) == [
        ("A", parse_date("2023-12-31"), parse_date("2024-02-01"), 33)
    ]


def test_bad_csv_files_and_lines_are_quarantined(spark, awkward_dir, tmp_path):
    ingest.sheet_csv_ingest(spark, awkward_dir, str(tmp_path))
    assert read_output_rows(
        tmp_path / "quarantine", "file_id", "line_no", "reason"
    ) == [
        (2, 2, "field_count"),
        (2, 3, "field_count"),
        (2, 4, "bad_year"),
        (2, 5, "bad_month"),
        (2, 6, "no_posto"),
        (3, 2, "bad_year"),
        (4, None, "missing_header"),
        (6, None, "missing_header"),
        (7, None, "no_body"),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, awkward_dir, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Ano,Mes,Posto,1\n2024,Mar,Sé,2.5\n", encoding="utf-8-sig"
    )
    (tmp_path / "b.csv").write_text(
        "2,2,Posto,Mes,Ano\r\n4,5,B,Mar,2024\r\n", encoding="utf-8"
    )
    assert collect_sorted(
        ingest.sheet_csv_ingest(spark, awkward_dir, files_dir=str(tmp_path))
    ) == [
        ("a.csv", 2, parse_date("2024-03-01"), "Sé", 2.5),
        ("b.csv", 2, parse_date("2024-03-02"), "B", 4.0),
    ]


def test_workbook_ingest_handles_shared_strings_sparse_cells_and_corrupt_files(
    spark, tmp_path
):
    shared_strings = [
        "<t>Ano</t>",
        "<t>Mes</t>",
        "<r><t>Pos</t></r><r><t>to</t></r>",
        "<t>Fev</t>",
    ]
    sheet_xml = """
        <row r="1">
          <c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
          <c r="D1"><v>1</v></c><c><v>2.0</v></c><c><v>3</v></c><c><v>4</v></c>
          <c r="AA1"><v>29</v></c><c r="AB1"><v>30</v></c>
        </row>
        <row r="4">
          <c r="A4"><v>2024</v></c><c r="B4" t="s"><v>3</v></c>
          <c r="C4" t="inlineStr"><is><t>Sé</t></is></c><c r="E4"><v>1E-3</v></c>
          <c r="F4" t="e"><v>#N/A</v></c><c r="G4" t="b"><v>1</v></c>
          <c r="AA4"><f>10+2.5</f><v>12.5</v></c><c r="AB4"><v>9</v></c><c r="AC4"><v>8</v></c>
        </row>
        <row r="5"><c r="A5"><v>2024</v></c></row>"""
    workbooks_dir = tmp_path / "books"
    workbooks_dir.mkdir()
    write_workbook(
        workbooks_dir / "good.xlsx", {"COVER": "", "RAIN": sheet_xml}, shared_strings
    )
    write_workbook(workbooks_dir / "other.xlsx", {"COVER": sheet_xml}, shared_strings)
    write_workbook(workbooks_dir / "blank.xlsx", {"RAIN": ""}, [])
    # Synthetic corruption: a workbook truncated about halfway through.
    (workbooks_dir / "cut.xlsx").write_bytes(
        (workbooks_dir / "good.xlsx").read_bytes()[:900]
    )

    daily_df = ingest.sheet_workbook_ingest(
        spark, str(workbooks_dir), str(tmp_path), worksheet="RAIN"
    )
    assert collect_sorted(daily_df) == [
        ("good.xlsx", 4, parse_date("2024-02-02"), "Sé", 0.001),
        ("good.xlsx", 4, parse_date("2024-02-29"), "Sé", 12.5),
    ]
    assert read_output_rows(
        tmp_path / "quarantine", "file_name", "line_no", "reason"
    ) == [
        ("blank.xlsx", None, "missing_header"),
        ("cut.xlsx", None, "unreadable"),
        ("good.xlsx", 5, "no_posto"),
        ("other.xlsx", None, "no_worksheet"),
    ]
