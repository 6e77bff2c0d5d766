"""DuckDB reference queries for the final results of :mod:`freshet.streaming.requests`."""

from freshet.plans.shared_sql import (
    FLOOD_SCORES,
    FOUR_DAY_FEATURES,
    REQUESTS,
    RISK_CLASS,
)

REQUEST_SCORES = f"""
WITH {REQUESTS}, {FOUR_DAY_FEATURES}, {FLOOD_SCORES}
SELECT request_id, posto, gated, probability, band FROM scores
"""

HOURLY_REQUESTS = f"""
WITH {REQUESTS}
SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour,
       {RISK_CLASS} AS rule_class, count(*) AS n_requests, max(chuva_mm) AS max_chuva_mm
FROM four_days GROUP BY ALL
"""
