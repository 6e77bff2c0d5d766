"""DuckDB SQL equivalents of the queries in :mod:`freshet.plans.scoring`."""

from freshet.plans.ingest_sql import SCENARIOS
from freshet.plans.shared_sql import (
    FLOOD_SCORES,
    FOREST_VOTES,
    FOUR_DAY_FEATURES,
    PAST_FOUR_DAYS,
    READINGS,
    REQUESTS,
    RISK_CLASS,
    RISK_NAMES,
)

# Defines the `features`, `votes` and `winners` CTEs for valid requests.
REQUEST_VOTES = f"""{REQUESTS}, {FOUR_DAY_FEATURES},
asked AS (SELECT request_id AS id, *, {RISK_CLASS} AS rule_class FROM features), {FOREST_VOTES}"""

# four_days: same-day and lagged rainfall for every scenario in the notes.
SCENARIO_DAYS = f"""
four_days AS (
    SELECT note_id, scenario, saved_at::DATE AS day,
           coalesce(chuva_hoje, 0) AS chuva_mm, coalesce(chuva_ontem, 0) AS chuva_lag1,
           coalesce(chuva_2d, 0) AS chuva_lag2, coalesce(chuva_3d, 0) AS chuva_lag3
    FROM ({SCENARIOS}) JOIN scenario_notes USING (note_id)
)"""

_RISK_PREDICTION_COLUMNS = f"""pred_class, coalesce({RISK_NAMES}[pred_class + 1], 'Desconhecido') AS pred_label,
p_0, p_1, p_2, {RISK_CLASS} AS rule_class"""

FLOOD_PREDICTIONS = f"""
WITH {REQUESTS}, {FOUR_DAY_FEATURES}, {FLOOD_SCORES}
SELECT request_id, {RISK_NAMES}[{RISK_CLASS} + 1] AS rule_label, gated, probability, band
FROM scores
"""

RISK_PREDICTIONS = f"""
WITH RECURSIVE {REQUEST_VOTES}
SELECT request_id, {_RISK_PREDICTION_COLUMNS} FROM asked JOIN winners USING (id)
"""

SCENARIO_RISK_PREDICTIONS = f"""
WITH RECURSIVE {SCENARIO_DAYS}, {FOUR_DAY_FEATURES},
asked AS (SELECT [note_id, scenario] AS id, * FROM features), {FOREST_VOTES}
SELECT note_id, scenario, {_RISK_PREDICTION_COLUMNS} FROM asked JOIN winners USING (id)
"""

CLASS_PROBABILITIES = f"""
WITH RECURSIVE {REQUEST_VOTES}
SELECT id AS request_id, model_id, class AS classe_risco,
       coalesce(label, {RISK_NAMES}[class + 1], 'Desconhecido') AS class_label, share AS probability
FROM votes
"""

HISTORY_SCORES = f"""
WITH {PAST_FOUR_DAYS}, {FOUR_DAY_FEATURES}, {FLOOD_SCORES}
SELECT row_id, gated, probability, band FROM scores
"""

STATION_BOARD = f"""
WITH {READINGS},
daily AS (
    SELECT *, max(data_obs) OVER (PARTITION BY posto) - data_obs AS age FROM readings
    QUALIFY row_number() OVER (PARTITION BY posto, data_obs
                               ORDER BY received_at DESC, sheet_id DESC) = 1
),
four_days AS (
    SELECT posto, max(data_obs) AS day, sum(if(age = 0, d.chuva_mm, 0)) AS chuva_mm,
           sum(if(age = 1, d.chuva_mm, 0)) AS chuva_lag1,
           sum(if(age = 2, d.chuva_mm, 0)) AS chuva_lag2,
           sum(if(age = 3, d.chuva_mm, 0)) AS chuva_lag3
    FROM daily d GROUP BY posto
), {FOUR_DAY_FEATURES}, {FLOOD_SCORES}
SELECT posto, day AS data_obs, chuva_mm, {RISK_CLASS} AS rule_class, probability, band FROM scores
"""
