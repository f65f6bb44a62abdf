"""DuckDB SQL equivalents of the ``description`` plans."""

from labelflow.plans.dataset_sql import CLEAN_CTE

_SHARES_CTE = f"""{CLEAN_CTE},
domain(label_value) AS (VALUES (0), (1), (2)),
main_genres(genre) AS (VALUES ('direct'), ('news'), ('social')),
genres AS (
    SELECT genre, count(*) AS n_rows, count(message) AS n_messages
    FROM clean WHERE genre IS NOT NULL GROUP BY genre
),
overall AS (
    SELECT label_no, label_value, count(message) AS n,
           100 * count(message) / (SELECT count(*) FROM clean) AS pct
    FROM cells GROUP BY label_no, label_value
),
per_genre AS (
    SELECT genre, label_no, label_value, count(message) AS n, 100 * count(message) / n_rows AS pct
    FROM cells JOIN genres USING (genre) GROUP BY genre, label_no, label_value, n_rows
)"""

OVERVIEW_SERIES = f"""
WITH {_SHARES_CTE}
SELECT 0 AS chart, genre, NULL::VARCHAR AS label, n_messages::DOUBLE AS amount FROM genres
UNION ALL
SELECT 1, NULL, label, pct FROM labels LEFT JOIN (FROM overall WHERE label_value = 1) USING (label_no)
UNION ALL
SELECT 2, genre, label, pct
FROM (FROM main_genres, labels)
LEFT JOIN (FROM per_genre WHERE label_value = 1) USING (genre, label_no)"""

GENRE_COUNTS = f"WITH {_SHARES_CTE} SELECT genre, n_messages FROM genres"

LABEL_DISTRIBUTION = f"""
WITH {_SHARES_CTE}
SELECT label_no, label, label_value, n, pct
FROM (FROM labels, domain) LEFT JOIN overall USING (label_no, label_value)"""

LABEL_DISTRIBUTION_BY_GENRE = f"""
WITH {_SHARES_CTE}
SELECT genre, label_no, label, label_value, n, pct
FROM (FROM main_genres, labels, domain) LEFT JOIN per_genre USING (genre, label_no, label_value)"""

LABEL_PREVALENCE = f"""
WITH {_SHARES_CTE}
SELECT genre, label_no, label, n, pct
FROM (FROM genres, labels) LEFT JOIN (FROM per_genre WHERE label_value = 1) USING (genre, label_no)"""

LABEL_COMBINATIONS = f"""
WITH {CLEAN_CTE}
SELECT label_values, len(regexp_extract_all(label_values, '1'))::INT AS n_positive,
       count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM usable) AS pct
FROM usable GROUP BY label_values"""

LABEL_COOCCURRENCE = f"""
WITH {CLEAN_CTE},
pairs AS (
    SELECT a.label AS label_a, b.label AS label_b, count(label_values) AS total,
           count(*) FILTER (label_values[a.label_no + 1] = '1') AS n_a,
           count(*) FILTER (label_values[b.label_no + 1] = '1') AS n_b,
           count(*) FILTER (label_values[a.label_no + 1] || label_values[b.label_no + 1] = '11')
               AS n_both
    FROM labels a JOIN labels b ON a.label_no < b.label_no LEFT JOIN usable ON true GROUP BY ALL
)
SELECT * EXCLUDE (total), n_both * total / nullif(n_a * n_b, 0) AS lift FROM pairs"""
