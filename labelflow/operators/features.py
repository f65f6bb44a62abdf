"""Model features: TF-IDF weights over a fitted vocabulary, followed by the starting-verb flag.

Each document's sparse vector is stored in two array columns, ``feature_nos`` (ascending) and
``weights``. Documents are never shuffled, so the same code works for batch and streaming DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.functions.columns import (
    array_literal,
    with_pushdown_barrier,
    build_hash_lookup,
)
from labelflow.functions.labels import positive_positions
from labelflow.operators.vocabulary import Vocabulary


class BlockWeights(NamedTuple):
    """Scaling factors for the L2-normalised TF-IDF block and the verb flag."""

    text: float = 1.0
    verb: float = 0.5

    def __str__(self) -> str:
        return f"{self.text:g}:{self.verb:g}"


DEFAULT_WEIGHTS = BlockWeights()


def _known_terms(vocabulary: Vocabulary) -> Column:
    """Map each term occurrence in ``tokens`` to its vocabulary index, dropping out-of-vocabulary terms."""
    lookup_index = build_hash_lookup(
        {term: index for index, term in enumerate(vocabulary.terms)}, "int"
    )
    return F.array_compact(
        F.transform(text.terms("tokens", vocabulary.max_ngram), lookup_index)
    )


def term_at(feature_no: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the term for a feature index, or null for the verb flag."""
    return F.get(array_literal(vocabulary.terms, "string"), feature_no)


def with_term_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``feature_nos`` and the corresponding term counts as integer ``weights``."""
    run_ends = "transform(_found, (index, at) -> if(index <=> get(_found, at + 1), NULL, at + 1))"
    return (
        documents.withColumn(
            "_found", with_pushdown_barrier(F.sort_array(_known_terms(vocabulary)))
        )
        .selectExpr("*", f"array_compact({run_ends}) AS _ends")
        .selectExpr(
            "* EXCEPT (_found, _ends)",
            "array_distinct(_found) AS feature_nos",
            "zip_with(_ends, slice(array(0) || _ends, 1, size(_ends)), (a, b) -> a - b) AS weights",
        )
    )


def with_tfidf(
    documents: DataFrame, vocabulary: Vocabulary, use_idf: bool = True
) -> DataFrame:
    """Add ``feature_nos`` and L2-normalised ``weights``: term counts, multiplied by IDF if ``use_idf`` is set."""
    vectors = with_term_counts(documents, vocabulary)
    if use_idf:
        idf = array_literal(vocabulary.idf, "double")
        tfidf = F.zip_with(
            "feature_nos",
            "weights",
            lambda feature_no, count: count * F.get(idf, feature_no),
        )
        vectors = vectors.withColumn("weights", tfidf)
    l2_norm = (
        "sqrt(aggregate(weights, 0D, (squares, weight) -> squares + pow(weight, 2)))"
    )
    normalised = f"zip_with(weights, array_repeat({l2_norm}, size(weights)), (part, whole) -> part / whole)"
    return vectors.withColumn("weights", F.expr(normalised))


def with_features(
    documents: DataFrame,
    vocabulary: Vocabulary,
    block_weights: BlockWeights = DEFAULT_WEIGHTS,
    use_idf: bool = True,
) -> DataFrame:
    """Apply ``with_tfidf``, then append ``starting_verb`` as an extra feature excluded from normalisation."""
    vectors = with_tfidf(documents, vocabulary, use_idf)
    if block_weights.text != 1:
        vectors = vectors.withColumn(
            "weights",
            F.transform("weights", lambda weight: weight * block_weights.text),
        )
    return with_verb_flag(vectors, len(vocabulary), block_weights.verb)


def with_verb_flag(
    vectors: DataFrame, feature_no: int, weight: float = DEFAULT_WEIGHTS.verb
) -> DataFrame:
    return vectors.selectExpr(
        "* EXCEPT (feature_nos, weights)",
        f"feature_nos || if(starting_verb, array({feature_no}), array()) AS feature_nos",
        f"weights || if(starting_verb, array({weight}D), array()) AS weights",
    )


def explode_features(vectors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode vectors to long format: ``key_cols``, ``feature_no`` and ``weight``."""
    return vectors.selectExpr(
        *key_cols, "inline(arrays_zip(feature_nos, weights)) AS (feature_no, weight)"
    )


def explode_terms(
    vectors: DataFrame, vocabulary: Vocabulary, key_cols: Sequence[str]
) -> DataFrame:
    """Explode vectors to long format, with ``term`` in place of the feature index."""
    return explode_features(vectors, key_cols).select(
        *key_cols, term_at("feature_no", vocabulary).alias("term"), "weight"
    )


def top_terms_per_label(
    vectors: DataFrame, vocabulary: Vocabulary, k: int = 20
) -> DataFrame:
    """Return the ``k`` terms with the highest mean weight among each label's positive rows."""
    # Append sentinel feature -1 to every row; its count is the number of positive rows per label.
    with_sentinel = vectors.select(
        positive_positions("label_values").alias("positives"),
        F.expr("array_append(feature_nos, -1) AS feature_nos"),
        "weights",
    )
    return (
        explode_features(with_sentinel, ["positives"])
        .selectExpr("explode_outer(positives) AS label_no", "feature_no", "weight")
        .filter("label_no IS NOT NULL")
        .groupBy("label_no", "feature_no")
        .agg(F.expr("sum(weight) AS total"), F.expr("count(*) AS n_rows"))
        .selectExpr(
            "*", "total / max(n_rows) OVER (PARTITION BY label_no) AS mean_weight"
        )
        .filter("feature_no >= 0")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY label_no"
            " ORDER BY round(mean_weight, 9) DESC, feature_no) AS term_rank",
        )
        .filter(f"term_rank <= {k}")
        .withColumn("term", term_at("feature_no", vocabulary))
        .select("label_no", "term_rank", "term", "mean_weight", "n_rows")
    )


def vocabulary_coverage(
    documents: DataFrame,
    vocabulary: Vocabulary,
    group_cols: Sequence[str],
    max_ngram: int = 2,
) -> DataFrame:
    """Return, per group, the in-vocabulary fraction of term occurrences and the count of documents with none."""
    n_terms = " + ".join(
        f"greatest(size(tokens) - {offset}, 0)" for offset in range(max_ngram)
    )
    return (
        documents.select(
            *group_cols,
            F.expr(f"{n_terms} AS n"),
            F.size(_known_terms(vocabulary)).alias("known"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_documents"),
            F.expr("sum(n) AS n_terms"),
            F.expr("sum(known) AS n_known"),
            F.expr("count_if(known = 0) AS n_uncovered"),
        )
        .selectExpr("*", "try_divide(n_known, n_terms) AS coverage")
    )
