"""DuckDB SQL equivalents of the jobs in :mod:`freshet.plans.labelling`."""

from freshet.plans.ingest_sql import GEOJSON_PAGES
from freshet.plans.shared_sql import LEADING_DATE, READINGS_WITH_DISTRICT, REPORTS

HOME_DISTRICT_REPORTS = f"""
WITH {REPORTS}
SELECT report_id, nm_subprefeitura, data_obs FROM reports
WHERE contains(upper(nm_subprefeitura), 'VELUMBR') AND data_obs IS NOT NULL
"""

DISTRICT_DAY_COUNTS = f"WITH {REPORTS} SELECT * FROM day_counts"

FLOOD_LABELS = f"""
WITH {READINGS_WITH_DISTRICT}, {REPORTS}
SELECT sheet_id, data_obs, posto, district_id, chuva_mm, coalesce(c.n_eventos, 0) AS n_eventos,
       (c.n_eventos IS NOT NULL)::INT AS flag_evento
FROM placed LEFT JOIN day_counts c USING (district_id, data_obs)
"""

HOME_DISTRICT_LABELS = f"""
WITH {READINGS_WITH_DISTRICT}, {GEOJSON_PAGES},
day_counts AS (
    SELECT {LEADING_DATE} AS data_obs, count(*) AS n_eventos
    FROM occurrences JOIN layouts USING (page_id)
    WHERE district_column IS NULL OR contains(upper(district_text), 'VELUMBR')
    GROUP BY ALL
)
SELECT sheet_id, data_obs, posto, chuva_mm, coalesce(c.n_eventos, 0) AS n_eventos,
       (c.n_eventos IS NOT NULL)::INT AS flag_evento
FROM placed LEFT JOIN day_counts c USING (data_obs) WHERE stem = 'VELUMBR'
"""
