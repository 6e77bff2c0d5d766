"""DuckDB SQL equivalents of the jobs in :mod:`freshet.plans.ingest`."""

from freshet.plans.shared_sql import DAYS, READINGS, REQUESTS

DAILY_RAIN = f"WITH {READINGS} SELECT sheet_id, data_obs, posto, chuva_mm FROM readings"

DROPPED_CELLS = f"""
WITH {READINGS}
SELECT sheet_id, dia, chuva_mm,
       CASE WHEN posto IS NULL THEN 'no_posto'
            WHEN ano IS NULL OR ano NOT BETWEEN 1678 AND 2261 THEN 'bad_year'
            WHEN month_no IS NULL THEN 'bad_month'
            WHEN try(make_date(ano, month_no, dia)) IS NULL THEN 'no_such_day' END AS reason
FROM cells WHERE reason IS NOT NULL
"""

CSV_DAILY_RAIN = r"""
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM sheet_files
),
lines AS (
    SELECT file_id, split(lines[1], ',') AS header, split(unnest(lines), ',') AS fields,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
cells AS (
    SELECT file_id, line_no, dia,
           fields[list_position(header, 'Ano')] AS ano,
           list_position(['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out',
                          'Nov', 'Dez'], fields[list_position(header, 'Mes')]) AS month_no,
           fields[list_position(header, 'Posto')] AS posto,
           fields[list_position(header, dia::VARCHAR)] AS cell
    FROM lines, generate_series(1, 31) AS month_days(dia)
    WHERE line_no > 1 AND len(fields) = len(header)
)
SELECT file_id, line_no, try(make_date(ano::INT, month_no, dia)) AS data_obs, posto,
       try_cast(cell AS DOUBLE) AS chuva_mm
FROM cells
WHERE posto <> '' AND regexp_full_match(ano, '\d{4}') AND ano BETWEEN '1678' AND '2261'
  AND regexp_full_match(cell, '-?\d+(\.\d+)?') AND data_obs IS NOT NULL
"""

# CTEs: `layouts` has each page's feature count and detected properties, `occurrences` its features.
GEOJSON_PAGES = """
lists AS (
    SELECT page_id,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body, '$.features') = 'ARRAY'
                    THEN json_extract(body, '$.features[*]') END END AS items
    FROM geojson_pages
),
layouts AS (
    SELECT page_id, items, len(items)::INT AS n_features,
           flatten([json_keys(item, '$.properties') FOR item IN items]) AS names,
           [name FOR name IN names IF regexp_matches(upper(name), 'DATA|DT_')][1] AS date_column,
           [name FOR name IN ['SUBPREF', 'SUBPREFE', 'SUBPREFEITURA', 'NM_SUBPREF',
                              'nm_subprefeitura'] IF name IN names][1] AS district_column
    FROM lists
),
occurrences AS (
    SELECT page_id, (place - 1)::INT AS feature_no, item ->> 'id' AS feature_id,
           item -> 'properties' ->> date_column AS date_text,
           item -> 'properties' ->> district_column AS district_text,
           CASE WHEN (item ->> '$.geometry.type') = 'Point'
                THEN try_cast(item ->> '$.geometry.coordinates[0]' AS DOUBLE) END AS x,
           CASE WHEN (item ->> '$.geometry.type') = 'Point'
                THEN try_cast(item ->> '$.geometry.coordinates[1]' AS DOUBLE) END AS y
    FROM (SELECT page_id, date_column, district_column, unnest(items) AS item,
                 generate_subscripts(items, 1) AS place FROM layouts)
)"""

OCCURRENCES = f"WITH {GEOJSON_PAGES} SELECT * FROM occurrences"

PAGE_LAYOUTS = f"""
WITH {GEOJSON_PAGES}
SELECT page_id,
       CASE WHEN n_features IS NULL THEN 'unreadable' WHEN n_features = 0 THEN 'empty'
            WHEN date_column IS NULL THEN 'no_date' WHEN district_column IS NULL THEN 'no_district'
            ELSE 'ok' END AS status,
       n_features, date_column, district_column
FROM layouts
"""

SCENARIOS = r"""
WITH lines AS (
    SELECT note_id, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(unnest(lines), 'Dia [1-4] - \d+(,\d+)?mm') AS found
    FROM (SELECT note_id, split(body, chr(10)) AS lines FROM scenario_notes)
),
entries AS (
    SELECT note_id, line_no, scenario, entry[5] AS day,
           replace(entry[9:-3], ',', '.')::DOUBLE AS amount
    FROM (SELECT note_id, line_no, unnest(found) AS entry,
                 (generate_subscripts(found, 1) - 1)::INT AS scenario FROM lines)
)
SELECT note_id, scenario,
       arg_max(amount, line_no) FILTER (day = '1') AS chuva_hoje,
       arg_max(amount, line_no) FILTER (day = '2') AS chuva_ontem,
       arg_max(amount, line_no) FILTER (day = '3') AS chuva_2d,
       arg_max(amount, line_no) FILTER (day = '4') AS chuva_3d
FROM entries GROUP BY ALL
"""

VALIDATED_REQUESTS = f"""
WITH {REQUESTS},
deliveries AS (
    SELECT request_id, count(*) AS n_deliveries,
           max((data_ref IS NULL)::INT + len(
               [x FOR x IN [chuva_hoje, chuva_ontem, chuva_2d, chuva_3d] IF x IS NULL OR isnan(x)]
           ))::INT AS n_defaults
    FROM score_requests GROUP BY ALL
)
SELECT request_id, data_ref, chuva_hoje, chuva_ontem, chuva_2d, chuva_3d, n_defaults, n_deliveries,
       request_id IN (SELECT request_id FROM four_days) AS accepted
FROM requests JOIN deliveries USING (request_id)
"""

STORED_LABELLED_DAYS = f"""
WITH {DAYS} SELECT row_id, posto, data_obs, chuva_mm, n_eventos, flag_evento FROM days
"""
