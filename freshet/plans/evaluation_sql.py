"""DuckDB SQL equivalents of the jobs in :mod:`freshet.plans.evaluation`."""

from freshet.plans.labelling_sql import FLOOD_LABELS
from freshet.plans.scoring_sql import REQUEST_VOTES
from freshet.plans.shared_sql import (
    BAND,
    DAYS,
    FLOOD_PROBABILITIES,
    FOREST_VOTES,
    FOUR_DAY_FEATURES,
    RAINY_FEATURES,
    REQUESTS,
    RISK_CLASS,
    RISK_ROWS,
)

# Zero-filled confusion matrix built from the `outcomes` CTE.
_CONFUSION_MATRIX = """
seen AS (SELECT true_class FROM outcomes UNION SELECT pred_class FROM outcomes)
SELECT true_class, pred_class, count(id) AS n_rows
FROM (FROM seen, seen AS predicted (pred_class))
LEFT JOIN outcomes USING (true_class, pred_class) GROUP BY ALL"""

FLOOD_CONFUSION_MATRIX = f"""
WITH {RAINY_FEATURES}, {FLOOD_PROBABILITIES},
outcomes (id, true_class, pred_class) AS (
    SELECT row_id, flag_evento, (p > 0.5)::INT FROM odds WHERE is_current
), {_CONFUSION_MATRIX}
"""

FLOOD_CLASS_REPORT = f"""
WITH {RAINY_FEATURES}, {FLOOD_PROBABILITIES},
outcomes AS (SELECT flag_evento AS truth, (p > 0.5)::INT AS guess FROM odds WHERE is_current),
counts AS (
    SELECT class, count(*) FILTER (truth = class AND guess = class) AS hits,
           count(*) FILTER (guess = class) AS guessed, count(*) FILTER (truth = class) AS size
    FROM outcomes, (SELECT truth AS class FROM outcomes UNION SELECT guess FROM outcomes)
    GROUP BY class
),
classes AS (
    SELECT *, hits / greatest(guessed, 1) AS p, hits / greatest(size, 1) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
),
entries (entry, precision_score, recall_score, f1_score, support) AS (
    SELECT class::VARCHAR, p, r, f, size FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(size)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', weighted_avg(p, size), weighted_avg(r, size),
                     weighted_avg(f, size), sum(size)::BIGINT FROM classes
    UNION ALL SELECT 'accuracy', sum(hits) / sum(size) AS a, a, a, sum(size)::BIGINT FROM classes
)
SELECT * FROM entries WHERE support IS NOT NULL
"""

BAND_OUTCOMES = f"""
WITH {RAINY_FEATURES}, {FLOOD_PROBABILITIES}
SELECT {BAND} AS band, count(*) AS n_rows, sum(flag_evento)::BIGINT AS n_floods,
       avg(flag_evento) AS flood_rate, avg(p) AS mean_probability
FROM odds WHERE is_current GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH {RAINY_FEATURES}, {FLOOD_PROBABILITIES},
losses AS (
    SELECT model_id, count(*) AS n_rows, avg(ln(1 + exp(if(flag_evento = 1, -z, z)))) AS log_loss
    FROM odds GROUP BY ALL
),
pairs AS (
    SELECT model_id, avg((sign(wet.z - dry.z) + 1) / 2) AS roc_auc
    FROM odds wet JOIN odds dry USING (model_id)
    WHERE wet.flag_evento = 1 AND dry.flag_evento = 0 GROUP BY ALL
)
SELECT model_id, coalesce(n_rows, 0) AS n_rows, log_loss, roc_auc
FROM flood_packages LEFT JOIN losses USING (model_id) LEFT JOIN pairs USING (model_id)
"""

BAND_CHANGES = f"""
WITH {REQUESTS}, {FOUR_DAY_FEATURES}, {FLOOD_PROBABILITIES},
answers AS (
    SELECT list(if(chuva_mm < rain_min_mm, 'gated', {BAND}) ORDER BY model_id DESC) AS bands
    FROM odds GROUP BY request_id
)
SELECT bands[2] AS old_band, bands[1] AS new_band, count(*) AS n_requests
FROM answers WHERE len(bands) > 1 GROUP BY ALL
"""

RISK_CONFUSION_MATRIX = f"""
WITH RECURSIVE {RISK_ROWS},
asked AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM risk_rows WHERE data_obs >= DATE '2024-01-01'
), {FOREST_VOTES},
outcomes AS (SELECT id, classe_risco AS true_class, pred_class FROM asked JOIN winners USING (id)),
{_CONFUSION_MATRIX}
"""

RULE_AGREEMENT = f"""
WITH RECURSIVE {REQUEST_VOTES}
SELECT posto, count(*) AS n_requests, count(*) FILTER (pred_class < rule_class) AS n_model_lower,
       count(*) FILTER (pred_class > rule_class) AS n_model_higher,
       avg((pred_class = rule_class)::INT) AS agreement
FROM asked JOIN winners USING (id) GROUP BY ALL
"""

RULE_ALARMS = f"""
WITH {DAYS},
counts AS (
    SELECT posto, cut_mm,
           count(*) FILTER (chuva_mm >= cut_mm AND flag_evento = 1) AS tp,
           count(*) FILTER (chuva_mm >= cut_mm AND flag_evento = 0) AS fp,
           count(*) FILTER (chuva_mm < cut_mm AND flag_evento = 1) AS fn,
           count(*) FILTER (chuva_mm < cut_mm AND flag_evento = 0) AS tn
    FROM days, (VALUES (20), (60)) AS cuts (cut_mm) WHERE chuva_mm IS NOT NULL GROUP BY ALL
)
SELECT *, tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM counts
"""

THRESHOLD_CURVE = f"""
WITH {DAYS}
SELECT DISTINCT chuva_mm + 0.0 AS threshold_mm, count(*) OVER w AS n_days,
       (sum(flag_evento) OVER w)::BIGINT AS n_floods, n_floods / n_days AS precision_score,
       n_floods / greatest(sum(flag_evento) OVER (), 1) AS recall_score
FROM days WHERE chuva_mm IS NOT NULL WINDOW w AS (ORDER BY chuva_mm DESC)
"""

DECAY_SWEEP = f"""
WITH RECURSIVE {DAYS},
steps AS MATERIALIZED (
    SELECT posto, flag_evento, coalesce(chuva_mm, 0) AS rain,
           row_number() OVER (PARTITION BY posto ORDER BY data_obs, row_id) AS step
    FROM days
),
decays AS (SELECT unnest([50, 70, 80, 90, 95, 99]) AS decay_pct),
indexed AS (
    SELECT decay_pct, posto, step, flag_evento, rain AS api FROM steps, decays WHERE step = 1
    UNION ALL
    SELECT decay_pct, s.posto, s.step, s.flag_evento, decay_pct / 100 * api + rain
    FROM indexed i JOIN steps s ON s.posto = i.posto AND s.step = i.step + 1
)
SELECT decay_pct, avg(api) FILTER (flag_evento = 1) AS mean_flood,
       avg(api) FILTER (flag_evento = 0) AS mean_other,
       nullif(corr(api, flag_evento), 'NaN'::DOUBLE) AS correlation
FROM decays LEFT JOIN indexed USING (decay_pct) GROUP BY ALL
"""

FLOOD_RATES = f"""
SELECT month(data_obs)::INT AS mes, {RISK_CLASS} AS classe_risco, count(*) AS n_readings,
       sum(flag_evento)::BIGINT AS n_flooded, avg(flag_evento) AS flood_rate
FROM ({FLOOD_LABELS}) GROUP BY ALL
"""
