"""DuckDB reference queries for the :mod:`freshet.plans.datasets` jobs without random sampling."""

from freshet.plans.shared_sql import RAINY_FEATURES, RISK_ROWS

TEMPORAL_SPLIT_SUMMARY = f"""
WITH {RISK_ROWS}
SELECT if(data_obs < DATE '2024-01-01', 'train', 'test') AS subset, classe_risco,
       count(*) AS n_rows, count(DISTINCT posto) AS n_stations,
       min(data_obs) AS first_day, max(data_obs) AS last_day
FROM risk_rows GROUP BY ALL
"""

STATION_OVERSAMPLING = f"""
WITH {RAINY_FEATURES},
counts AS (
    SELECT posto, count(*) FILTER (flag_evento = 1) AS n_pos,
           count(*) FILTER (flag_evento = 0) AS n_neg
    FROM features GROUP BY ALL
)
SELECT *,
       if(n_pos = 0, 0, least(greatest(trunc(0.2::DOUBLE * n_neg / 0.8::DOUBLE)::BIGINT, n_pos),
                              3 * n_neg)) AS target_pos,
       target_pos // greatest(n_pos, 1) AS full_copies,
       target_pos % greatest(n_pos, 1) AS extra_draws
FROM counts
"""

CLASS_WEIGHTS = f"""
WITH {RISK_ROWS}
SELECT sheet_id, data_obs, classe_risco,
       count(*) OVER () / (count(DISTINCT classe_risco) OVER ()
                           * count(*) OVER (PARTITION BY classe_risco)) AS weight
FROM risk_rows WHERE data_obs < DATE '2024-01-01'
"""
