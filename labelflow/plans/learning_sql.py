"""DuckDB SQL equivalents of the ``learning`` plans that do not use a random forest."""

from labelflow.plans.dataset_sql import SPLIT_CTE, build_analysis_ctes, fitted

TRAINING_ROWS = f"WITH {SPLIT_CTE} SELECT * FROM usable"

TRAIN_TEST_SPLIT = f"WITH {SPLIT_CTE} SELECT * FROM sided"

FOLDS = f"WITH {SPLIT_CTE} SELECT * FROM folded"

STAGE_ROW_COUNTS = f"""
WITH {SPLIT_CTE}
SELECT 0 AS stage_no, 'etl' AS stage, count(*) AS n_rows FROM clean
UNION ALL SELECT 1, 'training', n_labels FROM label_count
UNION ALL SELECT 2, 'overview', count(DISTINCT genre) + 4 * (FROM label_count) FROM clean
UNION ALL SELECT 3, 'scoring', count(DISTINCT request_id) FROM incoming"""

NEIGHBOUR_VOTES = f"""
WITH {SPLIT_CTE},
{build_analysis_ctes("SELECT message FROM messages UNION ALL SELECT message FROM probe_messages")},
{fitted("folded")},
vectors AS (
    SELECT text_md5, term_index, weight FROM weights UNION ALL SELECT text_md5, -1, 0.5 FROM flagged
),
norms AS (SELECT text_md5, sum(weight * weight) AS norm FROM vectors GROUP BY text_md5),
probes AS (
    SELECT probe_id, text_md5, coalesce(norm, 0) AS norm
    FROM probe_messages LEFT JOIN norms ON text_md5 = md5(message)
),
voters AS (
    SELECT id, label_values, text_md5, coalesce(norm, 0) AS norm
    FROM folded LEFT JOIN norms ON text_md5 = md5(message)
),
products AS (
    SELECT probe_id, b.text_md5, sum(a.weight * b.weight) AS product
    FROM probes JOIN vectors a USING (text_md5) JOIN vectors b USING (term_index) GROUP BY ALL
),
nearest AS (
    SELECT p.probe_id, label_values,
           abs(round(p.norm + v.norm - 2 * coalesce(product, 0), 9)) AS sq_distance,
           row_number() OVER (PARTITION BY p.probe_id ORDER BY sq_distance, id, label_values) AS place
    FROM probes p JOIN voters v ON true
    LEFT JOIN products ON products.probe_id = p.probe_id AND products.text_md5 = v.text_md5
    QUALIFY place <= 5
),
votes AS (
    SELECT probe_id, k, label_no, label_values[label_no + 1] AS digit, count(*) AS n,
           max(sq_distance) AS sq_distance
    FROM nearest JOIN (VALUES (5), (2)) sizes(k) ON place <= k, labels GROUP BY ALL
),
winners AS (
    SELECT probe_id, k, label_no, first(digit ORDER BY n DESC, digit) AS digit,
           max(sq_distance) AS sq_distance
    FROM votes GROUP BY ALL
)
SELECT probe_id, k, string_agg(digit, '' ORDER BY label_no) AS predicted,
       max(sq_distance) AS sq_distance
FROM winners GROUP BY ALL"""


def _build_tree_level_ctes(depth: int) -> str:
    """Build the CTEs that derive ``splits_<depth>`` and the next level's rows from ``rows_<depth>``."""
    return f"""
held_{depth} AS (
    SELECT label_no, node_no, term, digit, count(*) AS n_held
    FROM rows_{depth} JOIN weights USING (text_md5) GROUP BY ALL
),
impurities_{depth} AS (
    SELECT label_no, node_no, term,
           round((sum(has) * (1 - sum(has * has) / sum(has) ** 2)
                  + sum(lacks) * (1 - sum(lacks * lacks) / sum(lacks) ** 2)) / sum(n), 12) AS gini
    FROM (
        SELECT *, coalesce(n_held, 0) AS has, n - has AS lacks
        FROM (SELECT label_no, node_no, digit, count(*) AS n FROM rows_{depth} GROUP BY ALL)
        JOIN (SELECT DISTINCT label_no, node_no, term FROM held_{depth}) USING (label_no, node_no)
        LEFT JOIN held_{depth} USING (label_no, node_no, term, digit)
    )
    GROUP BY ALL HAVING count(*) > 1 AND sum(lacks) > 0
),
splits_{depth} AS (
    SELECT label_no, node_no, first(term ORDER BY gini, term) AS term
    FROM impurities_{depth} GROUP BY ALL
),
rows_{depth + 1} AS (
    SELECT label_no, 2 * node_no + (weight IS NOT NULL)::INT AS node_no, digit, text_md5
    FROM rows_{depth} JOIN splits_{depth} USING (label_no, node_no)
    LEFT JOIN weights USING (text_md5, term)
)"""


KEYWORD_TREES = f"""
WITH {SPLIT_CTE}, {build_analysis_ctes()}, {fitted("folded")},
rows_0 AS (
    SELECT label_no, 1 AS node_no, label_values[label_no + 1]::INT AS digit, md5(message) AS text_md5
    FROM folded, labels
),
{", ".join(_build_tree_level_ctes(depth) for depth in range(5))},
nodes AS (
    SELECT label_no, node_no, digit, count(*) AS n
    FROM ({" UNION ALL ".join(f"FROM rows_{depth}" for depth in range(6))}) GROUP BY ALL
)
SELECT label_no, node_no, sum(n)::BIGINT AS n_rows, sum(if(digit = 1, n, 0))::BIGINT AS n_positive,
       first(digit ORDER BY n DESC, digit) AS prediction, term
FROM nodes
LEFT JOIN ({" UNION ALL ".join(f"FROM splits_{depth}" for depth in range(5))}) USING (label_no, node_no)
GROUP BY ALL"""
