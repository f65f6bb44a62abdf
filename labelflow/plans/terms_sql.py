"""DuckDB SQL equivalents of the ``terms`` plans."""

from labelflow.plans.dataset_sql import (
    CLEAN_CTE,
    SPLIT_CTE,
    build_analysis_ctes,
    fitted,
)

_CORPUS_CTE = f"{build_analysis_ctes()}, {fitted()}"
_DISTINCT_TEXTS = "(SELECT DISTINCT id, md5(message) AS text_md5 FROM messages)"
_REQUESTS_CTE = f"""
{build_analysis_ctes("SELECT message FROM messages UNION ALL SELECT message FROM incoming")}, {fitted()},
requests AS (SELECT DISTINCT request_id, sent_at, md5(message) AS text_md5 FROM incoming)"""

NGRAM_COUNTS = f"WITH {_CORPUS_CTE} SELECT term, term_count, doc_freq FROM statistics"

TERMS_ABOVE_MAX_DF = f"""
WITH {_CORPUS_CTE}, limits(max_df_pct) AS (VALUES (25), (15))
SELECT max_df_pct, term, doc_freq, n_documents,
       count(*) FILTER (100 * doc_freq <= max_df_pct * n_documents) OVER (PARTITION BY max_df_pct)
           AS n_kept
FROM statistics, limits QUALIFY 100 * doc_freq > max_df_pct * n_documents"""

VOCABULARY = (
    f"WITH {_CORPUS_CTE} SELECT term, term_index, term_count, doc_freq FROM vocabulary"
)

IDF_WEIGHTS = (
    f"WITH {_CORPUS_CTE} SELECT term, doc_freq, n_documents, idf FROM vocabulary"
)

TERM_COUNTS = f"""
WITH {_CORPUS_CTE}
SELECT id, text_md5, term, occurrences::INT AS occurrences
FROM {_DISTINCT_TEXTS} JOIN weights USING (text_md5)"""

TFIDF = f"""
WITH {_CORPUS_CTE}
SELECT id, text_md5, term, weight FROM {_DISTINCT_TEXTS} JOIN weights USING (text_md5)"""

REQUEST_FEATURES = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, term_index AS feature_no, weight FROM requests JOIN weights USING (text_md5)
UNION ALL
SELECT request_id, (SELECT count(*) FROM vocabulary)::INT, 0.5::DOUBLE
FROM requests JOIN flagged USING (text_md5)"""

HOLDOUT_FEATURES = f"""
WITH {SPLIT_CTE}, {build_analysis_ctes()}, {fitted("folded")}
SELECT id, text_md5, term, weight
FROM (SELECT DISTINCT id, md5(message) AS text_md5 FROM sided WHERE side = 'test')
JOIN weights USING (text_md5)"""

FOLD_VOCABULARIES = f"""
WITH {SPLIT_CTE}, {build_analysis_ctes()},
limits(max_df_pct) AS (VALUES (25), (15)),
documents AS (
    SELECT held_out::INT AS fold, md5(message) AS text_md5,
           count(*) OVER (PARTITION BY held_out) AS n_documents
    FROM range(10) folds(held_out) JOIN folded ON folded.fold <> held_out
),
statistics AS (
    SELECT fold, n_documents, term, sum(occurrences)::BIGINT AS term_count, count(*) AS doc_freq
    FROM documents JOIN terms USING (text_md5) GROUP BY ALL
)
SELECT fold, max_df_pct, term, term_count, doc_freq,
       ln((1 + n_documents) / (1 + doc_freq)) + 1 AS idf
FROM statistics, limits WHERE 100 * doc_freq <= max_df_pct * n_documents
QUALIFY row_number() OVER (PARTITION BY fold, max_df_pct ORDER BY term_count DESC, term) <= 5000"""

TOP_TERMS_PER_LABEL = f"""
WITH {CLEAN_CTE}, {_CORPUS_CTE},
positives AS (
    SELECT label_no, label, md5(message) AS text_md5, count(*) OVER (PARTITION BY label_no) AS n
    FROM usable, labels WHERE label_values[label_no + 1] = '1'
),
means AS (
    SELECT label_no, label, term, sum(weight) / max(n) AS mean_weight, count(*) AS n_rows
    FROM positives JOIN weights USING (text_md5) GROUP BY ALL
)
SELECT label_no, label,
       row_number() OVER (PARTITION BY label_no ORDER BY round(mean_weight, 9) DESC, term)::INT
           AS term_rank,
       term, mean_weight, n_rows
FROM means QUALIFY term_rank <= 20"""

VOCABULARY_COVERAGE = f"""
WITH {_REQUESTS_CTE},
per_text AS (
    SELECT text_md5, sum(occurrences) AS n, sum(occurrences) FILTER (idf IS NOT NULL) AS known
    FROM terms LEFT JOIN vocabulary USING (term) GROUP BY text_md5
)
SELECT sent_at::DATE AS sent_date, count(*) AS n_requests, coalesce(sum(n), 0)::BIGINT AS n_terms,
       coalesce(sum(known), 0)::BIGINT AS n_known, count(*) - count(known) AS n_uncovered,
       coalesce(sum(known), 0) / sum(n) AS coverage
FROM requests LEFT JOIN per_text USING (text_md5) GROUP BY sent_date"""
