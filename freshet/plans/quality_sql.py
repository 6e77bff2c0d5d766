"""DuckDB SQL equivalents of the exact computations in :mod:`freshet.plans.quality`."""

from freshet.plans.shared_sql import (
    DAYS,
    READINGS_WITH_DISTRICT,
    READINGS,
    REPORTS,
    RISK_CLASS,
    RISK_NAMES,
)

SERIES_HEALTH = f"""
WITH {DAYS}
SELECT posto, count(*) AS n_rows, count(DISTINCT data_obs) AS n_days,
       min(data_obs) AS first_day, max(data_obs) AS last_day,
       count(*) FILTER (chuva_mm IS NULL) AS n_missing,
       count(*) FILTER (chuva_mm >= 5 AND flag_evento = 1) AS n_pos,
       count(*) FILTER (chuva_mm >= 5 AND flag_evento = 0) AS n_neg,
       greatest(n_pos + n_neg - 3, 0) AS n_feature_rows,
       CASE WHEN n_pos + n_neg = 0 THEN 'no_rainy_days' WHEN n_pos = 0 THEN 'no_events'
            WHEN n_feature_rows = 0 THEN 'no_features' ELSE 'ok' END AS status
FROM days GROUP BY posto
"""

SERIES_GAPS = f"""
WITH {READINGS}
SELECT posto, data_obs + 1 AS gap_start,
       lead(data_obs) OVER (PARTITION BY posto ORDER BY data_obs) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS n_days
FROM readings QUALIFY n_days > 0
"""

RISK_CLASS_COUNTS = f"""
WITH {READINGS}
SELECT posto, year(data_obs)::INT AS ano, classe_risco,
       {RISK_NAMES}[classe_risco + 1] AS risk_label,
       count(*) AS n_readings, count(DISTINCT data_obs) AS n_days
FROM (SELECT *, {RISK_CLASS} AS classe_risco FROM readings) GROUP BY ALL
"""

DISTRICT_HEALTH = f"""
WITH {REPORTS}
SELECT district_id, count(report_id) AS n_reports, n_reports - count(data_obs) AS n_bad_dates,
       count(DISTINCT data_obs) AS n_days, min(data_obs) AS first_day, max(data_obs) AS last_day,
       CASE WHEN n_reports = 0 THEN 'no_reports' WHEN n_days = 0 THEN 'no_dates'
            ELSE 'ok' END AS status
FROM districts LEFT JOIN matched USING (district_id) GROUP BY district_id
"""

UNMATCHED_NAMES = """
SELECT nm_subprefeitura,
       (SELECT count(*) FROM districts WHERE contains(upper(nm_subprefeitura), stem))
           AS n_districts,
       n_reports
FROM (SELECT nm_subprefeitura, count(*) AS n_reports FROM flood_reports GROUP BY ALL)
WHERE nm_subprefeitura IS NOT NULL AND n_districts <> 1
"""

FLOOD_DAYS_WITHOUT_RAIN = f"""
WITH {READINGS_WITH_DISTRICT}, {REPORTS}
SELECT c.*, EXISTS (FROM stations s WHERE s.district_id = c.district_id) AS has_station
FROM day_counts c ANTI JOIN placed USING (district_id, data_obs)
"""

PACKAGE_STATUS = """
WITH packages AS (
    SELECT 'event' AS kind, model_id, features, false AS default_labels,
           ['acum_3d', 'acum_7d', 'acum_30d', 'api'] AS also_known
    FROM event_models
    UNION ALL
    SELECT 'risk', model_id, features, class_labels IS NULL, [] FROM risk_models
),
checked AS (
    SELECT *, [name FOR name IN features IF NOT list_contains(also_known || ['chuva_mm',
               'chuva_lag1', 'chuva_lag2', 'chuva_lag3', 'mes', 'dia_semana'], name)] AS missing
    FROM packages
)
SELECT kind, model_id, len(features)::INT AS n_features,
       coalesce(array_to_string(missing, ','), '') AS missing_features, len(missing) = 0 AS usable,
       model_id = max(model_id) OVER (PARTITION BY kind) AS is_current, default_labels
FROM checked
"""

MONTHLY_STREETS = f"""
WITH {REPORTS}
SELECT year(data_obs) AS ano, month(data_obs) AS mes, count(*) AS n_reports,
       count(DISTINCT upper(nm_subprefeitura) || chr(0) || upper(logradouro)) AS n_streets
FROM reports WHERE data_obs IS NOT NULL GROUP BY ALL
"""
