"""DuckDB SQL equivalents of the ``language`` plans."""

from labelflow.plans.dataset_sql import (
    CLEAN_CTE,
    TOKEN_PATTERN,
    URL,
    build_analysis_ctes,
    build_tokenise_expr,
    sentences,
)

URLS = f"""
SELECT id, (generate_subscripts(urls, 1) - 1)::INT AS url_no, unnest(urls) AS url
FROM (SELECT id, regexp_extract_all(message, {URL}) AS urls FROM messages)"""

MASKED_MESSAGES = f"""
SELECT id, regexp_replace(message, {URL}, 'urlplaceholder', 'g') AS masked,
       coalesce(len(regexp_extract_all(message, {URL})), 0)::INT AS n_urls
FROM messages"""

WORD_TOKENS = f"""
SELECT id, coalesce(array_to_string(found, ' '), '') AS tokens,
       coalesce(len(found), 0)::INT AS n_tokens
FROM (SELECT id, regexp_extract_all(message, {TOKEN_PATTERN}) AS found FROM messages)"""

CLEAN_TOKENS = f"""
WITH {build_analysis_ctes()},
lines AS (
    SELECT text_md5, string_agg(token, ' ' ORDER BY place) AS line, count(*) AS n
    FROM tokens GROUP BY text_md5
)
SELECT id, coalesce(line, '') AS tokens, coalesce(n, 0)::INT AS n_tokens
FROM messages LEFT JOIN lines ON text_md5 = md5(message)"""

LEMMA_USAGE = f"""
WITH used AS (
    SELECT row_number() OVER () AS document, unnest({build_tokenise_expr("message")}) AS form FROM messages
)
SELECT form, lemma, count(document) AS n_tokens, count(DISTINCT document) AS n_documents
FROM lemmas LEFT JOIN used USING (form) GROUP BY ALL"""

SENTENCES = f"""
SELECT id, (generate_subscripts(pieces, 1) - 1)::INT AS sentence_no, unnest(pieces) AS sentence
FROM (SELECT id, {sentences("message")} AS pieces FROM messages)"""

LEADING_TAGS = f"""
WITH firsts AS (
    SELECT id, sentence_no, coalesce(lemma, form) AS token
    FROM (SELECT *, {build_tokenise_expr("sentence")}[1] AS form FROM ({SENTENCES}))
    LEFT JOIN lemmas USING (form)
)
SELECT id, sentence_no, token, tag FROM firsts LEFT JOIN word_tags USING (token)"""

STARTING_VERB = f"""
WITH {build_analysis_ctes()}
SELECT id, message, text_md5 IS NOT NULL AS starting_verb
FROM messages LEFT JOIN flagged ON text_md5 = md5(message)"""

STARTING_VERB_BY_LABEL = f"""
WITH {CLEAN_CTE}, {build_analysis_ctes()}
SELECT label_no, label, label_values[label_no + 1]::INT AS label_value, count(*) AS n_rows,
       count(text_md5) AS n_flagged, count(text_md5) / count(*) AS share
FROM usable LEFT JOIN flagged ON text_md5 = md5(message), labels GROUP BY ALL"""
