"""DuckDB reference query for the final station states of :mod:`freshet.streaming.rain`."""

from freshet.plans.shared_sql import DAYS

STATION_STATES = f"""
WITH {DAYS},
daily AS (
    SELECT posto, data_obs, coalesce(chuva_mm, 0) AS rain,
           max(data_obs) OVER (PARTITION BY posto) - data_obs AS age
    FROM days QUALIFY row_id = max(row_id) OVER (PARTITION BY posto, data_obs)
)
SELECT posto, max(data_obs) AS last_day, count(*) AS n_days,
       sum(rain) FILTER (age < 3) AS acum_3d, sum(rain) FILTER (age < 7) AS acum_7d,
       sum(rain) FILTER (age < 30) AS acum_30d, sum(rain * pow(0.9, age)) AS api
FROM daily GROUP BY ALL
"""
