"""DuckDB SQL equivalents of the jobs in :mod:`freshet.plans.maintenance`, as full recomputes."""

from freshet.plans.shared_sql import (
    READINGS_WITH_DISTRICT,
    RAINY_FEATURES,
    READINGS,
    REPORTS,
)

CURRENT_DAILY_RAIN = f"""
WITH {READINGS},
latest AS (
    SELECT sheet_id FROM rain_sheets
    QUALIFY row_number() OVER (PARTITION BY posto, ano, mes
                               ORDER BY received_at DESC, sheet_id DESC) = 1
)
SELECT posto, data_obs, chuva_mm, sheet_id FROM readings JOIN latest USING (sheet_id)
"""

CURRENT_REPORTS = """
SELECT report_id, dt_ocorrencia, nm_subprefeitura, logradouro,
       count(DISTINCT dt_carga) OVER (PARTITION BY report_id) AS n_versions
FROM flood_reports QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY dt_carga DESC) = 1
"""

CORRECTED_LABELS = f"""
WITH {READINGS_WITH_DISTRICT}, {REPORTS},
counts AS (
    SELECT district_id, data_obs, count(*) FILTER (dt_carga::DATE <= data_obs + 2) AS n_before,
           count(*) AS n_after
    FROM matched GROUP BY ALL
)
SELECT sheet_id, data_obs, posto, n_before, n_after, n_before = 0 AS flag_changed
FROM placed JOIN counts USING (district_id, data_obs) WHERE n_after > n_before
"""

REPAIRED_FEATURES = f"""
WITH {RAINY_FEATURES},
earlier AS (
    SELECT row_id FROM series WHERE loaded_at::DATE <= data_obs + 1
    QUALIFY row_number() OVER (PARTITION BY posto ORDER BY data_obs, row_id) > 3
)
SELECT row_id, chuva_mm, chuva_lag1, chuva_lag2, chuva_lag3, acum_3d, acum_7d, acum_30d, api, mes,
       dia_semana, row_id NOT IN (FROM earlier) AS is_new
FROM features
"""
