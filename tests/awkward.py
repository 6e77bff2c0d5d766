"""Small test tables covering many edge cases. All data, including malformed text, is synthetic."""

import datetime
import json
import random

from tests.building import (
    NAN,
    documents,
    make_event_model,
    make_labelled_day,
    parse_timestamp,
    make_geojson_page,
    report,
    make_request,
    make_risk_model,
    make_sheet,
    make_stump,
)

STATIONS = [
    "A",
    "a",
    " A ",
    "",
    'São "X", sul',
    "two\r\nlines\\",
    "#7",
    "unplaced",
    "nowhere",
]
AMOUNTS = [
    None,
    NAN,
    0.0,
    -0.0,
    0.0,
    0.1,
    4.999,
    5.0,
    7.25,
    19.999,
    20.0,
    59.9,
    60.0,
    999.9,
    -99.0,
]

STEMS = [
    "VELUMBR",
    "VELUMBR",
    "VELUM",
    "Z",
    "A.B",
    "lower",
    "🌧 RIO",
    "JARDIM SANTA CECÍLI",
    "NONE",
]
NAMES = [
    "VELUMBRÃ",
    " velumbra ",
    "Velumbrã / VELUMBRA",
    "VELUM",
    "a.b e Z",
    "AXB",
    "lower",
    "do\n🌧 rio",
    "Jardim Santa Cecília",
    "",
    None,
]
DATES = [
    "2024-01-01",
    "2024-01-02T23:30:00-03:00",
    "2024-01-02Z",
    "03/01/2024 17:05",
    "29/02/2024",
    "2023-12-31",
    "1500-02-28",
    "2023-02-29",
    "31/04/2024",
    " 2024-01-01",
    "2024-1-2",
    "2024-01-1 ",
    "2024/01/02",
    "0000-01-01",
    "",
    None,
]

CSV_FILES = [
    "Ano,Mes,Posto,1,2,29,30\n2024,Fev,A,1.5,-2,3,4\n2023,Fev,A,0,NaN,3,s/d\n",
    "\ufeffPosto,2,Obs,Mes,1,1,0,32,01,Ano\r\n B,7,x,Jan,8,9,1,1,1,2024\r\n"
    "\r\nB,1.,,Mar,.5,,,,,2024",
    "Ano,Mes,Posto,1\n2024,Jan,A,1,5\n2024,Jan\n24,Jan,A,1\n2024,jan,A,1\n2024,Jan,,1\n",
    "Ano,Mes,Posto,1,2,3\n1677,Jan,A,1,1,1\n2261,Dez,A,1e3,+1,007\n2024,Jan,A, 1,1 ,2\r",
    "ano,Mes,Posto,1\n2024,Jan,A,1",
    "Ano,Mes,Posto\n2024,Jan,A",
    "",
    None,
]

_VALID_PAGE = make_geojson_page(
    {"dt_z": "2024-01-01", "DATA": "2024-01-02", "SUBPREF": "Velumbrã"}
)
PAGES = [
    _VALID_PAGE,
    json.dumps(json.loads(_VALID_PAGE), indent=2, ensure_ascii=False) + "\n",
    make_geojson_page(
        None,
        {"nm_subprefeitura": "VELUMBRA", "data": None},
        {"NM_SUBPREF": "Z", "dt_x": "1"},
    ),
    make_geojson_page(
        {"Data_Evento": "02/01/2024", "subpref": "Z"}, {"Data_Evento": 20240102}
    ),
    make_geojson_page({"SUBPREF": "VELUMBRA", "when": "2024-01-01"}),
    make_geojson_page(),
    json.dumps(
        {
            "features": [
                None,
                7,
                {"id": 12, "geometry": None, "properties": []},
                {"geometry": {"coordinates": [[1, 2], [3, 4]], "type": "LineString"}},
                {"geometry": {"type": "Point", "coordinates": [1]}},
                {"properties": {"x": {"dt_": 1}}},
                {
                    "geometry": {"type": "Point", "coordinates": [1, 2e3, 3]},
                    "id": 'a"b',
                },
                {"properties": {"DT_OCOR": "2024-01-03", "SUBPREFE": None}},
            ]
        }
    ),
    _VALID_PAGE[:-1],
    _VALID_PAGE[:-2],
    _VALID_PAGE[:-3],
    _VALID_PAGE[:-4],
    _VALID_PAGE + "}",
    _VALID_PAGE + " trailing",
    _VALID_PAGE * 2,
    f"[{_VALID_PAGE}]",
    _VALID_PAGE.replace('"', "'"),
    '{"features": null}',
    '{"features": {"id": 1}}',
    '{"features": "[]"}',
    '{"other": {"features": []}}',
    "<ServiceException/>",
    "null",
    "",
    None,
]

NOTES = [
    "Dia 1 - 31,4mm \tDia 1 - 7mm\r\nDia 2 - 0mm Dia 2 - 0,00mm\r\nDia 4 - 60mm\r\nDia 1 - 20mm",
    "Dia 5 - 1mm Dia 3 - 2mm dia 1 - 3mm Dia 1 - 4.5mm Dia  1 - 6mm Dia 2 - 7,mm Dia 2 - 08mmDia",
    "Dia 1 - ??mm Dia 1 - 5mm\rDia 1 - 4,999mm",
    "no entry",
    "",
    None,
]


def edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    district_ids = [0, 1, 2, 3, 0, 4, 6, None, 99]
    return {
        "districts": [
            {"district_id": district_id, "district_name": stem, "stem": stem}
            for district_id, stem in enumerate(STEMS)
        ],
        "stations": [
            {"posto": name, "district_id": district_id}
            for name, district_id in zip(STATIONS, district_ids)
        ],
        "rain_sheets": _sheets(rng),
        "flood_reports": _reports(rng),
        "labelled_days": _days(rng),
        "score_requests": _requests(rng),
        "events": _events(rng),
        "sheet_files": documents("file_id", CSV_FILES),
        "sheet_workbooks": [],
        "geojson_pages": documents("page_id", PAGES),
        "scenario_notes": documents("note_id", NOTES),
        "event_models": [
            make_event_model(
                9,
                {"mes": -0.1, "api": 0.01, "chuva_mm": 0.04, "acum_30d": -0.001},
                -2.5,
                7.0,
            ),
            make_event_model(4, {"chuva_mm": 1.0, "API": 1.0, " mes": 1.0}, 0.0),
            make_event_model(3, {"dia_semana": 0.5}, -3.0, 0.0),
            make_event_model(
                1, {"acum_3d": 0.02, "acum_7d": -0.01, "chuva_lag3": 0.01}, -1.0
            ),
        ],
        "risk_models": [
            make_risk_model(
                8,
                ["mes", "chuva_lag2", "chuva_mm"],
                [7, 2, 0],
                [
                    make_stump(2, 20.0, [0, 0, 1], [1, 0, 0]),
                    make_stump(1, 5.0, [0, 1, 0], [0.5, 0, 0.5]),
                    [{"shares": [0.25, 0.375, 0.375]}],
                ],
            ),
            make_risk_model(5, ["api"], [0, 1], [make_stump(0, 1.0, [1, 0], [0, 1])]),
            make_risk_model(
                2,
                ["dia_semana"],
                [1, 0],
                [make_stump(0, 0.0, [1, 0], [0, 1])],
                ["um", "zero"],
            ),
        ],
    }


def _sheets(rng: random.Random) -> list[dict]:
    rows = []
    for sheet_id in range(160):
        cells = {
            n: rng.choice(AMOUNTS) for n in range(1, rng.choice([1, 3, 32, 32, 32]))
        }
        rows.append(
            make_sheet(
                sheet_id,
                rng.choice([*STATIONS, "A", "A", "A", "unlisted", None]),
                rng.choice(
                    [2024] * 8 + [2023] * 5 + [1677, 1678, 2261, 2262, 24, None]
                ),
                rng.choice(["Jan", "Fev", "Dez"] * 5 + ["Abr", "jan", "Abr ", None]),
                cells,
                rng.choice(["2023-12-31T23:59:59", "2024-01-01", "2025-01-01T01:00"]),
            )
        )
    month_end = [
        make_sheet(200, "edge", 2024, "Jan", {29: 1.0, 30: 2.0, 31: 3.0}, "2024-02-01"),
        make_sheet(201, "edge", 2024, "Jan", {31: 30.0}, "2024-02-02"),
        make_sheet(202, "edge", 2024, "Fev", {1: 25.0, 30: 9.0}),
        make_sheet(203, "edge", 2024, "Mar", {1: NAN}),
    ]
    return rows + month_end


def _reports(rng: random.Random) -> list[dict]:
    load_times = [
        "2023-12-31T23:59:59",
        "2024-01-04T23:59:59",
        "2024-01-05",
        "2025-01-01",
    ]
    rows = [
        report(
            report_id,
            rng.choice(DATES),
            rng.choice(NAMES),
            loaded_at,
            rng.choice(["r", None]),
        )
        for report_id in range(250)
        for loaded_at in rng.sample(load_times, rng.choice([1, 1, 1, 3]))
    ]
    return rows + rng.choices(rows, k=60)


def _days(rng: random.Random) -> list[dict]:
    rows = [
        make_labelled_day(
            row_id,
            rng.choice([*STATIONS, "A", "A", "A", "A"]),
            rng.randrange(690, 770),
            rng.choice(AMOUNTS),
            flood=int(rng.random() < 0.15),
            delay=rng.choice([0, 1, 1, 1, 2, 90]),
        )
        for row_id in rng.sample(range(-500, 500), 700)
    ]
    short_series = [
        make_labelled_day(1000, "dry", 0, 0.0),
        make_labelled_day(1001, "silent", 0, NAN),
        *(make_labelled_day(1010 + n, "three", n, 9.0, flood=1) for n in range(3)),
        *(make_labelled_day(1020 + n, "calm", n, 9.0) for n in range(6)),
        *(make_labelled_day(1030 + n, "sunk", 0, 9.0, flood=1) for n in range(6)),
    ]
    return rows + short_series


def _requests(rng: random.Random) -> list[dict]:
    rows = [
        make_request(
            request_id,
            rng.choices(AMOUNTS, k=4),
            rng.choice(["2024-02-29", "2023-12-31", None]),
            rng.choice(["A", "a", None]),
            rng.choice(["2024-01-01T00:30", "2023-12-31T23:59:59", "2018-11-04T00:30"]),
        )
        for request_id in range(200)
    ]
    return rows + rng.choices(rows, k=40)


def _events(rng: random.Random) -> list[dict]:
    timestamps = [
        parse_timestamp("2024-01-01") + datetime.timedelta(microseconds=n)
        for n in range(20)
    ]
    rows = [
        {
            "event_id": rng.randrange(10),
            "ts": rng.choice([*timestamps, None]),
            "event_type": rng.choice(["a", "a", "a", "A", "", None]),
            "value": rng.choice([*AMOUNTS, float("inf"), -float("inf")]),
        }
        for _ in range(300)
    ]
    return (
        rows
        + [{"event_id": 5, "ts": timestamps[9], "event_type": "a", "value": 1.5}] * 150
    )
