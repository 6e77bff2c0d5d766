"""DuckDB reference queries for the final results of :mod:`freshet.streaming.floods`."""

from freshet.plans.labelling_sql import FLOOD_LABELS
from freshet.plans.shared_sql import REPORTS

REVISED_DAY_COUNTS = f"""
WITH {REPORTS},
latest AS (SELECT report_id, max(dt_carga) AS dt_carga FROM flood_reports GROUP BY ALL)
SELECT district_id, data_obs, count(DISTINCT report_id) AS n_eventos
FROM matched JOIN latest USING (report_id, dt_carga) WHERE data_obs IS NOT NULL GROUP BY ALL
"""

STATION_LABELS = f"SELECT * EXCLUDE (district_id) FROM ({FLOOD_LABELS})"
