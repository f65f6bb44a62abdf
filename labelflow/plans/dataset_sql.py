"""Shared DuckDB SQL common table expressions (CTEs) used by the ``*_sql`` modules."""

# labels(label_no, label)
LABELS_CTE = """
first_labelled AS (
    SELECT string_split(categories, ';') AS items FROM categories
    WHERE categories <> '' ORDER BY id NULLS LAST, categories LIMIT 1
),
labels AS (
    SELECT (generate_subscripts(items, 1) - 1)::INT AS label_no, left(unnest(items), -2) AS label
    FROM first_labelled
),
label_count AS (SELECT count(*) AS n_labels FROM labels)"""

# Decodes the "categories" column into label_values. The query must also select from label_count.
DECODE_LABELS_EXPR = """array_to_string(list_transform(
    list_resize(coalesce(string_split(categories, ';'), []), n_labels),
    lambda item: CASE WHEN right(item, 1) BETWEEN '0' AND '9' THEN right(item, 1) ELSE '?' END
), '')"""


def build_clean_ctes(
    messages_table: str = "messages", categories_table: str = "categories"
) -> str:
    """Build the ``joined``, ``clean``, ``usable`` and per-label ``cells`` CTEs from the given tables."""
    return f"""
joined AS (
    SELECT coalesce(m.id, c.id) AS id, nullif(message, '') AS message,
           nullif(original, '') AS original, nullif(genre, '') AS genre, {DECODE_LABELS_EXPR} AS label_values
    FROM {messages_table} m FULL JOIN {categories_table} c ON m.id = c.id, label_count
),
clean AS (SELECT DISTINCT * FROM joined),
usable AS (
    SELECT id, message, label_values FROM clean
    WHERE message IS NOT NULL AND NOT contains(label_values, '?')
),
cells AS (
    SELECT genre, message, label_no, label,
           try_cast(label_values[label_no + 1] AS INT) AS label_value
    FROM clean, labels
)"""


CLEAN_CTE = f"{LABELS_CTE}, {build_clean_ctes()}"

# Train/test split: sided(id, message, label_values, side)
# Cross-validation folds: folded(id, message, label_values, fold)
SPLIT_CTE = f"""{CLEAN_CTE},
sided AS (
    SELECT *, CASE WHEN ('0x' || left(md5('42:' || id), 8))::BIGINT % 100 < 20
                   THEN 'test' ELSE 'train' END AS side
    FROM usable
),
folded AS (
    SELECT * EXCLUDE (side), (('0x' || left(md5('43:' || id), 8))::BIGINT % 10)::INT AS fold
    FROM sided WHERE side = 'train'
)"""

URL = "'https?://[!$-_a-z]+'"
TOKEN_PATTERN = r"'[\p{L}\p{N}_]+(?:[-.][\p{L}\p{N}_]+)*|[^\x20\t\n\r\f]'"


def build_tokenise_expr(text_expr: str) -> str:
    masked_expr = f"regexp_replace(lower(coalesce({text_expr}, '')), {URL}, 'urlplaceholder', 'g')"
    return f"regexp_extract_all({masked_expr}, {TOKEN_PATTERN})"


def sentences(text_expr: str) -> str:
    """Build a SQL expression that splits text into non-blank sentences.

    RE2 has no lookbehind, so sentence boundaries are first replaced with a sentinel
    character that never occurs in the text.
    """
    delimited_expr = (
        rf"regexp_replace({text_expr}, '([.!?])[ \t\r\n]+', '\1' || chr(65535), 'g')"
    )
    is_not_blank = r"lambda piece: regexp_matches(piece, '[^ \t\r\n]')"
    return f"list_filter(string_split({delimited_expr}, chr(65535)), {is_not_blank})"


def build_analysis_ctes(messages_query: str = "SELECT message FROM messages") -> str:
    """Build the text analysis CTEs for the distinct messages in ``messages_query``.

    These include ``tokens`` (lemmatised), ``terms`` (unigram and bigram counts) and
    ``flagged`` (messages with a sentence that starts with a verb).
    """
    return f"""
texts AS (SELECT DISTINCT message FROM ({messages_query}) WHERE message IS NOT NULL),
surface AS (
    SELECT text_md5, generate_subscripts(found, 1) AS place, unnest(found) AS form
    FROM (SELECT md5(message) AS text_md5, {build_tokenise_expr("message")} AS found FROM texts)
),
tokens AS (
    SELECT text_md5, place, coalesce(lemma, form) AS token FROM surface LEFT JOIN lemmas USING (form)
),
terms AS (
    SELECT text_md5, term, count(*) AS occurrences
    FROM (
        SELECT text_md5, token AS term FROM tokens
        UNION ALL
        SELECT text_md5, token || ' ' || lead(token) OVER (PARTITION BY text_md5 ORDER BY place)
        FROM tokens
    )
    WHERE term IS NOT NULL GROUP BY ALL
),
flagged AS (
    SELECT DISTINCT md5(message) AS text_md5
    FROM (SELECT message, unnest({sentences("message")}) AS sentence FROM texts)
    LEFT JOIN lemmas ON form = {build_tokenise_expr("sentence")}[1]
    JOIN word_tags ON token = coalesce(lemma, {build_tokenise_expr("sentence")}[1])
    WHERE tag IN ('VB', 'VBP')
)"""


def fitted(documents_table: str = "messages") -> str:
    """Build the TF-IDF CTEs, which must follow those from ``build_analysis_ctes``.

    ``statistics`` and ``vocabulary`` are fitted on ``documents_table``, while ``weights``
    covers all analysed texts.
    """
    return f"""
statistics AS (
    SELECT term, sum(occurrences)::BIGINT AS term_count, count(*) AS doc_freq,
           (SELECT count(*) FROM {documents_table}) AS n_documents
    FROM {documents_table} JOIN terms ON text_md5 = md5(message) GROUP BY term
),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
           ln((1 + n_documents) / (1 + doc_freq)) + 1 AS idf
    FROM (
        SELECT * FROM statistics WHERE 4 * doc_freq <= n_documents
        ORDER BY term_count DESC, term LIMIT 5000
    )
),
weights AS (
    SELECT text_md5, term, term_index, occurrences,
           occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY text_md5))
               AS weight
    FROM terms JOIN vocabulary USING (term)
)"""
