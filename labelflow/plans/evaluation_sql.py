"""DuckDB SQL equivalents of the ``evaluation`` plans."""

from labelflow.plans.dataset_sql import LABELS_CTE, SPLIT_CTE

_PAIRS_CTE = """
pairs AS (
    SELECT * FROM (
        SELECT candidate, genre, (generate_subscripts(truth, 1) - 1)::INT AS label_no,
               unnest(truth) AS truth, unnest(prediction) AS prediction
        FROM past_predictions
    )
    WHERE truth IS NOT NULL AND prediction IS NOT NULL
)"""


def _build_metrics_ctes(group_keys: str) -> str:
    """Build the ``classes``, ``per_class`` and ``per_label`` CTEs from ``pairs`` by ``group_keys``."""
    averaged_metrics = ", ".join(
        f"if(average = 'binary', coalesce(max({metric}) FILTER (label_value = 1), 0), avg({metric}))"
        f" AS {metric}"
        for metric in ('"precision"', "recall", "f1")
    )
    return f"""
classes AS (
    SELECT {group_keys}, truth AS label_value FROM pairs UNION SELECT {group_keys}, prediction FROM pairs
),
per_class AS (
    SELECT {group_keys}, label_value, count(*) AS n, avg((truth = prediction)::INT) AS accuracy,
           count(*) FILTER (truth = label_value AND prediction = label_value) AS tp,
           count(*) FILTER (truth <> label_value AND prediction = label_value) AS fp,
           count(*) FILTER (truth = label_value AND prediction <> label_value) AS fn,
           tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM classes JOIN pairs USING ({group_keys}) GROUP BY {group_keys}, label_value
),
per_label AS (
    SELECT {group_keys}, max(n) AS n, if(bool_and(label_value IN (0, 1)), 'binary', 'macro') AS average,
           max(accuracy) AS accuracy, {averaged_metrics}
    FROM per_class GROUP BY {group_keys}
)"""


_MODEL_METRICS_CTE = f"{_PAIRS_CTE}, {_build_metrics_ctes('candidate, label_no')}"

LABEL_METRICS = f"WITH {_MODEL_METRICS_CTE} SELECT * FROM per_label"

NAMED_LABEL_METRICS = f"""
WITH {LABELS_CTE}, {_MODEL_METRICS_CTE}
SELECT candidate, label_no, label, n, average, accuracy, "precision", recall, f1
FROM per_label LEFT JOIN labels USING (label_no)"""

CONFUSION_MATRIX = f"""
WITH {_MODEL_METRICS_CTE},
square AS (
    SELECT candidate, label_no, a.label_value AS truth, b.label_value AS prediction
    FROM classes a JOIN classes b USING (candidate, label_no)
)
SELECT square.*, count(pairs.truth) AS n
FROM square LEFT JOIN pairs USING (candidate, label_no, truth, prediction) GROUP BY ALL"""

CLASS_METRICS = (
    f"WITH {_MODEL_METRICS_CTE} SELECT * EXCLUDE (n, accuracy) FROM per_class"
)

PREDICTED_CLASSES = """
SELECT candidate, label_no, string_agg(digit::VARCHAR, ',' ORDER BY digit) AS classes,
       count(*)::INT AS n_classes
FROM (
    SELECT DISTINCT candidate, (generate_subscripts(prediction, 1) - 1)::INT AS label_no,
           unnest(prediction) AS digit
    FROM past_predictions
)
WHERE digit IS NOT NULL GROUP BY ALL"""

EXACT_MATCH = """
SELECT candidate, fold, count(*) AS n_rows,
       count(*) FILTER (truth::VARCHAR = prediction::VARCHAR) AS n_exact, n_exact / n_rows AS score
FROM past_predictions WHERE len(truth) > 0 AND list_count(truth) = len(truth)
GROUP BY candidate, fold"""

CANDIDATE_RANKING = f"""
SELECT candidate, count(*)::INT AS n_folds, avg(score) AS mean_score, min(score) AS min_score,
       max(score) AS max_score,
       row_number() OVER (ORDER BY round(avg(score), 12) DESC, candidate) = 1 AS is_best
FROM ({EXACT_MATCH}) GROUP BY candidate"""

LABEL_METRICS_BY_GENRE = f"""
WITH {_PAIRS_CTE}, {_build_metrics_ctes("candidate, genre, label_no")}
SELECT * FROM per_label WHERE genre IN ('direct', 'news', 'social')"""

MAJORITY_BASELINE = f"""
WITH {SPLIT_CTE},
truths AS (SELECT side, label_no, label, label_values[label_no + 1]::INT AS truth FROM sided, labels),
commonest AS (
    SELECT label_no, first(truth ORDER BY n DESC, truth) AS prediction
    FROM (SELECT label_no, truth, count(*) AS n FROM truths WHERE side = 'train' GROUP BY ALL)
    GROUP BY label_no
),
pairs AS (SELECT * FROM truths JOIN commonest USING (label_no) WHERE side = 'test'),
{_build_metrics_ctes("label_no, label")}
SELECT label_no, label, prediction, n AS n_test, average, accuracy, "precision", recall, f1
FROM per_label JOIN commonest USING (label_no)"""

PREDICTION_REPORT = rf"""
WITH {LABELS_CTE},
shown AS (
    SELECT *, coalesce(array_to_string(list_transform(
        regexp_extract_all(replace(label, '_', ' '), '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), ''), '') AS display_name
    FROM labels
)
SELECT id, candidate, label_no, label, display_name, prediction[label_no + 1] AS prediction,
       coalesce(prediction[label_no + 1] = 1, false) AS is_positive
FROM past_predictions JOIN shown ON label_no < len(prediction)"""
