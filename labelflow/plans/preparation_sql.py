"""DuckDB SQL equivalents of the ``preparation`` plans."""

from labelflow.plans.dataset_sql import (
    CLEAN_CTE,
    DECODE_LABELS_EXPR,
    LABELS_CTE,
    build_clean_ctes,
)
from labelflow.plans.preparation import EMERGENCY_LABELS

_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",\r\n]*)"""

_RECORDS_CTE = f"""
fielded AS (
    SELECT *,
           CASE kind WHEN 'messages' THEN 'id,message,original,genre' ELSE 'id,categories' END
               AS header,
           list_transform(
               regexp_extract_all(csv_text || ',', '({_FIELD_PATTERN}),', 1),
               lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
           ) AS fields
    FROM csv_records WHERE kind IN ('messages', 'categories')
),
judged AS (
    SELECT *, CASE
        WHEN csv_text = header THEN 'header'
        WHEN NOT regexp_full_match(csv_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN 'bad_quoting'
        WHEN len(fields) <> len(string_split(header, ',')) THEN 'bad_field_count'
        WHEN NOT regexp_full_match(fields[1], '-?[0-9]{{1,18}}') THEN 'bad_id'
        ELSE 'accepted' END AS verdict
    FROM fielded
),
parsed AS (
    SELECT record_id, kind, fields[1]::BIGINT AS id,
           if(kind = 'messages', fields[2], NULL) AS message, fields[3] AS original,
           fields[4] AS genre, if(kind = 'categories', fields[2], NULL) AS categories
    FROM judged WHERE verdict = 'accepted'
)"""

CLEAN_TABLE = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEAN_TABLE_WITH_DELIVERIES = f"""
WITH {LABELS_CTE}, {_RECORDS_CTE},
all_messages AS (
    SELECT * FROM messages
    UNION ALL SELECT id, message, original, genre FROM parsed WHERE kind = 'messages'
),
all_categories AS (
    SELECT * FROM categories UNION ALL SELECT id, categories FROM parsed WHERE kind = 'categories'
),
{build_clean_ctes("all_messages", "all_categories")}
SELECT * FROM clean"""

CORRECTED_TABLE = f"""
WITH {CLEAN_CTE},
winners AS (
    SELECT id, correction_id, {DECODE_LABELS_EXPR} AS corrected FROM label_corrections, label_count
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT DISTINCT id, message, original, genre, coalesce(corrected, label_values) AS label_values,
       correction_id
FROM clean FULL JOIN winners USING (id)"""

PARSED_RECORDS = f"WITH {_RECORDS_CTE} SELECT * FROM parsed"

RECORD_STATUS_COUNTS = f"""
WITH {_RECORDS_CTE}
SELECT file_id, kind, count(*) AS n_records,
       count(*) FILTER (verdict = 'header') AS n_header,
       count(*) FILTER (verdict = 'bad_quoting') AS n_bad_quoting,
       count(*) FILTER (verdict = 'bad_field_count') AS n_bad_field_count,
       count(*) FILTER (verdict = 'bad_id') AS n_bad_id,
       count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM judged GROUP BY ALL"""

OUTER_MERGE = """
SELECT coalesce(m.id, c.id) AS id, message, original, genre, categories,
       CASE WHEN m.present AND c.present THEN 'both' WHEN m.present THEN 'messages_only'
            ELSE 'categories_only' END AS matched
FROM (SELECT *, true AS present FROM messages) m
FULL JOIN (SELECT *, true AS present FROM categories) c ON m.id = c.id"""

LABEL_NAMES = f"WITH {LABELS_CTE} SELECT * FROM labels"

DECODED_LABELS = f"""
WITH {LABELS_CTE}, decoded AS (SELECT id, {DECODE_LABELS_EXPR} AS label_values FROM categories, label_count)
SELECT id, label_no, label, try_cast(label_values[label_no + 1] AS INT) AS label_value
FROM decoded, labels"""

_LABEL_COLUMNS = ", ".join(
    f"nullif(regexp_extract(items[{position}], '[0-9]$'), '')::INT AS {label}"
    for position, label in enumerate(EMERGENCY_LABELS, start=1)
)

WIDE_LABELS = f"""
SELECT id, {_LABEL_COLUMNS} FROM (SELECT id, string_split(categories, ';') AS items FROM categories)"""

MALFORMED_LABELS = f"""
WITH {LABELS_CTE},
checked AS (
    SELECT id, categories, CASE
        WHEN coalesce(categories, '') = '' THEN 'missing'
        WHEN len(items) < len(expected) THEN 'too_few'
        WHEN len(items) > len(expected) THEN 'too_many'
        WHEN list_bool_or([NOT regexp_matches(item, '[0-9]$') FOR item IN items]) THEN 'not_digit'
        WHEN [left(item, -2) FOR item IN items] <> expected THEN 'wrong_name'
        WHEN list_bool_or([right(item, 1) > '2' FOR item IN items]) THEN 'out_of_range'
        END AS fault
    FROM (SELECT *, string_split(categories, ';') AS items FROM categories),
         (SELECT list(label ORDER BY label_no) AS expected FROM labels)
)
SELECT * FROM checked WHERE fault IS NOT NULL"""

DUPLICATE_ROWS = f"""
WITH {CLEAN_CTE} SELECT *, count(*) AS copies FROM joined GROUP BY ALL HAVING count(*) > 1"""

DIRECT_MESSAGES = f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE genre = 'direct'"

COLUMN_PROFILE = f"""
WITH {CLEAN_CTE},
stored(column_no, column_name, content) AS (
    SELECT 0, 'id', id::VARCHAR FROM clean
    UNION ALL SELECT 1, 'message', message FROM clean
    UNION ALL SELECT 2, 'original', original FROM clean
    UNION ALL SELECT 3, 'genre', genre FROM clean
    UNION ALL SELECT 4 + label_no, label, label_value::VARCHAR FROM cells
)
SELECT column_no, column_name, count(*) AS n_rows, count(*) - count(content) AS n_null,
       count(DISTINCT content) AS n_distinct
FROM stored GROUP BY ALL"""

ROW_COUNTS = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM messages) AS n_messages,
       (SELECT count(*) FROM categories) AS n_categories,
       (SELECT count(*) FROM joined) AS n_joined,
       count(*) AS n_clean,
       count(*) FILTER (message IS NULL) AS n_without_message,
       count(*) FILTER (contains(label_values, '?')) AS n_incomplete_labels,
       (SELECT count(*) FROM usable) AS n_usable
FROM clean"""

JOIN_KEY_AUDIT = f"""
WITH sides AS (
    SELECT id, count(*) FILTER (is_message) AS n_messages,
           count(*) FILTER (NOT is_message) AS n_categories
    FROM (SELECT id, true AS is_message FROM messages UNION ALL SELECT id, false FROM categories)
    GROUP BY id
),
merged AS (SELECT id, count(*) AS n_joined FROM ({OUTER_MERGE}) GROUP BY id)
SELECT sides.*, n_joined FROM sides JOIN merged ON sides.id IS NOT DISTINCT FROM merged.id
WHERE sides.id IS NULL OR n_messages <> 1 OR n_categories <> 1"""

LABEL_CONFLICTS = f"""
SELECT id, label_no, label, min(label_value) AS lowest, max(label_value) AS highest,
       count(label_value) AS n_annotations
FROM ({DECODED_LABELS}) WHERE id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT label_value) > 1"""
