"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_sql`` modules.

The definitions are written for clarity rather than scalability.
"""

RISK_CLASS = "CASE WHEN chuva_mm < 20 THEN 0 WHEN chuva_mm < 60 THEN 1 ELSE 2 END"
RISK_NAMES = "['Sem risco', 'Risco de Inundação Transitável', 'Risco de Inundação Intransitável']"
BAND = "CASE WHEN p < 0.1 THEN 'Baixa' WHEN p < 0.3 THEN 'Moderada' WHEN p >= 0.3 THEN 'Alta' END"

# Parses the date at the start of the `date_text` column.
LEADING_DATE = r"""CASE
    WHEN regexp_matches(date_text, '^(0000|\d\d/\d\d/0000)') THEN NULL
    WHEN regexp_matches(date_text, '^\d{4}-\d\d-\d\d') THEN try_strptime(date_text[:10], '%Y-%m-%d')
    WHEN regexp_matches(date_text, '^\d\d/\d\d/\d{4}') THEN try_strptime(date_text[:10], '%d/%m/%Y')
END::DATE"""

# cells: the sheets' unpivoted rainfall values. readings: cells with a station and a valid date.
READINGS = """
cells AS (
    SELECT sheet_id, posto, ano, received_at, chuva_mm, cell[2:]::INT AS dia,
           list_position(['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun',
                          'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'], mes) AS month_no
    FROM (UNPIVOT rain_sheets ON COLUMNS('^d[0-9]+$') INTO NAME cell VALUE chuva_mm)
    WHERE NOT isnan(chuva_mm)
),
readings AS (
    SELECT sheet_id, try(make_date(ano, month_no, dia)) AS data_obs, posto, chuva_mm, received_at
    FROM cells
    WHERE posto IS NOT NULL AND ano BETWEEN 1678 AND 2261 AND data_obs IS NOT NULL
)"""

# placed: readings inner-joined to their station's district.
READINGS_WITH_DISTRICT = f"""{READINGS},
placed AS (
    SELECT sheet_id, data_obs, posto, district_id, chuva_mm, stem
    FROM readings JOIN stations USING (posto) JOIN districts USING (district_id)
)"""

# risk_rows: feature rows for the three-class risk model.
RISK_ROWS = f"""{READINGS},
risk_rows AS (
    SELECT sheet_id, data_obs, posto, chuva_mm,
           lag(chuva_mm, 1) OVER w AS chuva_lag1, lag(chuva_mm, 2) OVER w AS chuva_lag2,
           lag(chuva_mm, 3) OVER w AS chuva_lag3,
           month(data_obs)::INT AS mes, (isodow(data_obs) - 1)::INT AS dia_semana,
           {RISK_CLASS} AS classe_risco
    FROM readings
    WINDOW w AS (PARTITION BY posto ORDER BY data_obs, sheet_id)
    QUALIFY row_number() OVER w > 3
)"""

# reports: flood reports with parsed dates. matched: one row per report and matching district.
# day_counts: report counts per district and day.
REPORTS = f"""
reports AS (
    SELECT *, {LEADING_DATE} AS data_obs
    FROM (SELECT *, dt_ocorrencia AS date_text FROM flood_reports)
),
matched AS (SELECT * FROM reports JOIN districts ON contains(upper(nm_subprefeitura), stem)),
day_counts AS (
    SELECT district_id, data_obs, count(*) AS n_eventos
    FROM matched WHERE data_obs IS NOT NULL GROUP BY ALL
)"""

# days: labelled days with NaN rainfall converted to null.
DAYS = """
days AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(chuva_mm) THEN chuva_mm END AS chuva_mm)
    FROM labelled_days
)"""

# features: row-based window features over `series`.
ROW_FEATURES = """
features AS (
    SELECT *,
           lag(chuva_mm, 1) OVER w AS chuva_lag1, lag(chuva_mm, 2) OVER w AS chuva_lag2,
           lag(chuva_mm, 3) OVER w AS chuva_lag3,
           sum(chuva_mm) OVER (w ROWS 2 PRECEDING) AS acum_3d,
           sum(chuva_mm) OVER (w ROWS 6 PRECEDING) AS acum_7d,
           sum(chuva_mm) OVER (w ROWS 29 PRECEDING) AS acum_30d,
           list_reduce(list(coalesce(chuva_mm, 0)) OVER (w ROWS 400 PRECEDING),
                       lambda total, rain: total * 0.9::DOUBLE + rain) AS api,
           year(data_obs)::INT AS ano, month(data_obs)::INT AS mes, day(data_obs)::INT AS dia,
           (isodow(data_obs) - 1)::INT AS dia_semana
    FROM series
    WINDOW w AS (PARTITION BY posto ORDER BY data_obs, row_id)
    QUALIFY chuva_lag1 + chuva_lag2 + chuva_lag3 IS NOT NULL
)"""

# features: the flood model's training rows.
RAINY_FEATURES = f"{DAYS}, series AS (FROM days WHERE chuva_mm >= 5), {ROW_FEATURES}"

# requests: deduplicated requests with defaults applied.
# four_days: valid requests with columns renamed to the model feature names.
REQUESTS = """
requests AS (
    SELECT DISTINCT request_id, posto, requested_at,
           coalesce(data_ref, requested_at::DATE) AS data_ref,
           if(NOT isnan(chuva_hoje), chuva_hoje, 0) AS chuva_hoje,
           if(NOT isnan(chuva_ontem), chuva_ontem, 0) AS chuva_ontem,
           if(NOT isnan(chuva_2d), chuva_2d, 0) AS chuva_2d,
           if(NOT isnan(chuva_3d), chuva_3d, 0) AS chuva_3d
    FROM score_requests
),
four_days AS (
    SELECT request_id, posto, requested_at, data_ref AS day, chuva_hoje AS chuva_mm,
           chuva_ontem AS chuva_lag1, chuva_2d AS chuva_lag2, chuva_3d AS chuva_lag3
    FROM requests WHERE least(chuva_hoje, chuva_ontem, chuva_2d, chuva_3d) >= 0
)"""

# four_days: every labelled day with the rainfall of the previous three calendar days.
PAST_FOUR_DAYS = f"""{DAYS},
daily AS (FROM days QUALIFY row_id = max(row_id) OVER (PARTITION BY posto, data_obs)),
four_days AS (
    SELECT d.row_id, d.data_obs AS day, coalesce(d.chuva_mm, 0) AS chuva_mm,
           coalesce(d1.chuva_mm, 0) AS chuva_lag1, coalesce(d2.chuva_mm, 0) AS chuva_lag2,
           coalesce(d3.chuva_mm, 0) AS chuva_lag3
    FROM days d
    LEFT JOIN daily d1 ON d1.posto = d.posto AND d1.data_obs = d.data_obs - 1
    LEFT JOIN daily d2 ON d2.posto = d.posto AND d2.data_obs = d.data_obs - 2
    LEFT JOIN daily d3 ON d3.posto = d.posto AND d3.data_obs = d.data_obs - 3
)"""

# features: derived only from the values in `four_days`.
FOUR_DAY_FEATURES = """
features AS (
    SELECT *, chuva_mm + chuva_lag1 + chuva_lag2 AS acum_3d,
           acum_3d + chuva_lag3 AS acum_7d, acum_7d AS acum_30d,
           chuva_mm + 0.9 * chuva_lag1 + 0.81 * chuva_lag2 + 0.729 * chuva_lag3 AS api,
           year(day)::INT AS ano, month(day)::INT AS mes, day(day)::INT AS dia,
           (isodow(day) - 1)::INT AS dia_semana
    FROM four_days
)"""

# odds: logit (z) and probability (p) for each row of `features` and each usable flood package.
FLOOD_PROBABILITIES = """
flood_packages AS (
    SELECT *, model_id = max(model_id) OVER () AS is_current,
           [list_position(['chuva_mm', 'chuva_lag1', 'chuva_lag2', 'chuva_lag3', 'acum_3d',
                           'acum_7d', 'acum_30d', 'api', 'mes', 'dia_semana'], name)
            FOR name IN features] AS places
    FROM event_models
    QUALIFY list_count(places) = len(features)
),
odds AS (
    SELECT f.*, model_id, is_current, rain_min_mm,
           list_reduce([coefficients[i] * [chuva_mm, chuva_lag1, chuva_lag2, chuva_lag3, acum_3d,
                                           acum_7d, acum_30d, api, mes, dia_semana][place]
                        FOR place, i IN places], lambda total, term: total + term, intercept) AS z,
           1 / (1 + exp(-z)) AS p
    FROM features f, flood_packages
)"""

# scores: the current package's predictions, with probability 0 below its rainfall threshold.
FLOOD_SCORES = f"""{FLOOD_PROBABILITIES},
scores AS (
    SELECT *, chuva_mm < rain_min_mm AS gated, if(gated, 0, p) AS probability,
           if(gated, NULL, {BAND}) AS band
    FROM odds WHERE is_current
)"""

# votes: class probabilities per `asked.id` and usable forest.
# winners: the current forest's predicted class. Requires WITH RECURSIVE.
FOREST_VOTES = """
forests AS (
    SELECT *, [list_position(['chuva_mm', 'chuva_lag1', 'chuva_lag2', 'chuva_lag3', 'mes',
                              'dia_semana'], name) FOR name IN features] AS places
    FROM risk_models WHERE list_count(places) = len(features)
),
nodes AS MATERIALIZED (
    SELECT model_id, tree_no, node_no - 1 AS node_no, places[node.feature + 1] AS place, node.*
    FROM (SELECT * EXCLUDE (tree), unnest(tree) AS node, generate_subscripts(tree, 1) AS node_no
          FROM (SELECT model_id, places, unnest(trees) AS tree,
                       generate_subscripts(trees, 1) AS tree_no FROM forests))
),
walk AS (
    SELECT id, [chuva_mm, chuva_lag1, chuva_lag2, chuva_lag3, mes, dia_semana] AS x,
           model_id, tree_no, node_no
    FROM asked, nodes WHERE node_no = 0
    UNION ALL
    SELECT id, x, model_id, tree_no, if(x[place] <= cut, lo, hi)
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NOT NULL
),
votes AS (
    SELECT id, model_id, classes[class_no] AS class, class_labels[class_no] AS label, share
    FROM (SELECT id, model_id, class_no, avg(share) AS share
          FROM (SELECT id, model_id, unnest(shares) AS share,
                       generate_subscripts(shares, 1) AS class_no
                FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL)
          GROUP BY ALL)
    JOIN forests USING (model_id)
),
winners AS (
    SELECT id, first(class ORDER BY round(share, 12) DESC, class) AS pred_class,
           max(share) FILTER (class = 0) AS p_0, max(share) FILTER (class = 1) AS p_1,
           max(share) FILTER (class = 2) AS p_2
    FROM votes WHERE model_id = (SELECT max(model_id) FROM risk_models) GROUP BY id
)"""
