"""DuckDB SQL equivalents of the jobs in :mod:`freshet.plans.features`.

Antecedent indices use a 400-step lookback, since older values have a weight below 1e-18.
"""

from freshet.plans.shared_sql import (
    DAYS,
    FOUR_DAY_FEATURES,
    PAST_FOUR_DAYS,
    RAINY_FEATURES,
    REQUESTS,
    RISK_ROWS,
    ROW_FEATURES,
)

_LAGS_AND_SUMS = "chuva_lag1, chuva_lag2, chuva_lag3, acum_3d, acum_7d, acum_30d"

RAINY_DAY_FEATURES = f"""
WITH {RAINY_FEATURES}
SELECT row_id, posto, data_obs, chuva_mm, {_LAGS_AND_SUMS}, api, ano, mes, dia, dia_semana,
       flag_evento
FROM features
"""

ALL_DAY_FEATURES = f"""
WITH {DAYS}, series AS (FROM days), {ROW_FEATURES}
SELECT row_id, posto, data_obs, chuva_mm, {_LAGS_AND_SUMS} FROM features
"""

LATEST_FEATURES = f"""
WITH {DAYS}, series AS (FROM days), {ROW_FEATURES}
SELECT posto, row_id, data_obs, chuva_mm, {_LAGS_AND_SUMS}, api FROM features
QUALIFY row_number() OVER (PARTITION BY posto ORDER BY data_obs DESC, row_id DESC) = 1
"""

STATION_INDEX = f"""
WITH {DAYS}
SELECT row_id, posto, data_obs,
       list_reduce(list(coalesce(chuva_mm, 0)) OVER w,
                   lambda total, rain: total * 0.9::DOUBLE + rain) AS api
FROM days WINDOW w AS (PARTITION BY posto ORDER BY data_obs, row_id ROWS 400 PRECEDING)
"""

LONG_SERIES_INDEX = """
WITH steps AS (
    SELECT event_id, event_type, ts, if(isfinite(value), value, 0) AS amount
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
)
SELECT event_id, event_type, amount,
       list_reduce(list(amount) OVER w, lambda total, rain: total * 0.9::DOUBLE + rain) AS api
FROM steps WINDOW w AS (PARTITION BY event_type ORDER BY ts, event_id, amount ROWS 400 PRECEDING)
"""

RISK_CLASS_FEATURES = f"WITH {RISK_ROWS} SELECT * FROM risk_rows"

CALENDAR_DAY_FEATURES = f"""
WITH {DAYS},
daily AS (
    SELECT posto, data_obs, arg_max(chuva_mm, row_id) AS chuva_mm
    FROM days WHERE chuva_mm IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT d.*, d.data_obs - e.data_obs AS age, e.chuva_mm AS rain
    FROM daily d JOIN daily e USING (posto) WHERE age BETWEEN 0 AND 400
)
SELECT posto, data_obs, chuva_mm,
       max(rain) FILTER (age = 1) AS chuva_lag1, max(rain) FILTER (age = 2) AS chuva_lag2,
       max(rain) FILTER (age = 3) AS chuva_lag3, sum(rain) FILTER (age < 3) AS acum_3d,
       sum(rain) FILTER (age < 7) AS acum_7d, sum(rain) FILTER (age < 30) AS acum_30d,
       sum(rain * pow(0.9, age)) AS api
FROM pairs GROUP BY ALL
"""

REQUEST_FEATURES = f"""
WITH {REQUESTS}, {FOUR_DAY_FEATURES}
SELECT request_id, chuva_mm, {_LAGS_AND_SUMS}, api, ano, mes, dia, dia_semana FROM features
"""

TRAIN_SERVE_SKEW = f"""
WITH trained AS (WITH {RAINY_FEATURES} SELECT row_id, {_LAGS_AND_SUMS}, api FROM features),
served AS (
    WITH {PAST_FOUR_DAYS}, {FOUR_DAY_FEATURES} SELECT row_id, {_LAGS_AND_SUMS}, api FROM features
)
SELECT feature, avg(train) AS mean_train, avg(serve) AS mean_serve,
       avg(abs(train - serve)) AS mean_abs_diff
FROM (UNPIVOT trained ON {_LAGS_AND_SUMS}, api INTO NAME feature VALUE train)
JOIN (UNPIVOT served ON {_LAGS_AND_SUMS}, api INTO NAME feature VALUE serve) USING (row_id, feature)
GROUP BY ALL
"""
