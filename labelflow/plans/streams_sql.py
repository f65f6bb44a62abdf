"""DuckDB SQL for the final results of the ``streams`` plans that have no batch equivalent."""

from labelflow.plans.dataset_sql import URL

CURRENT_CORRECTIONS = """
SELECT id, correction_id, corrected_at, categories,
       count(DISTINCT correction_id) OVER (PARTITION BY id) AS n_corrections
FROM label_corrections
QUALIFY row_number() OVER (PARTITION BY id ORDER BY corrected_at DESC, correction_id DESC) = 1"""

HOURLY_VOLUME = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (coalesce(message, '') = '') AS n_empty,
       count(*) FILTER (regexp_matches(lower(message), {URL})) AS n_with_url
FROM (SELECT DISTINCT * FROM incoming) GROUP BY hour_start"""
