"""Approximate statistics for datasets where an exact result would require too large a shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.functions.columns import array_literal, build_hash_lookup
from labelflow.operators.cleaning import (
    MESSAGE_COLUMNS,
    empty_as_null,
    aggregate_message_counts,
)
from labelflow.operators.labels import with_label_values
from labelflow.operators.profiles import MAIN_GENRES, label_prevalence
from labelflow.operators.skew import attach, having_keys
from labelflow.operators.vocabulary import (
    DEFAULT_VOCABULARY_PARAMS,
    Vocabulary,
    VocabularyParams,
    count_occurrences,
    select_top_terms,
    term_occurrences,
)
from labelflow.sources.storage import checkpoint

# A million counters keep the collision noise per counter near one millionth of all occurrences.
SKETCH_COUNTERS = 1 << 20
# A proportion estimated from this many rows has a standard error of at most 0.16 percentage points.
PREVIEW_ROWS = 100_000
HOT_ID_ANNOTATION_THRESHOLD = 4
CONTENT_HASH = f"xxhash64({', '.join(MESSAGE_COLUMNS)})"


def sketch_vocabulary(
    documents: DataFrame,
    params: VocabularyParams = DEFAULT_VOCABULARY_PARAMS,
    n_counters: int = SKETCH_COUNTERS,
) -> Vocabulary:
    """Fit the vocabulary with a frequency sketch instead of counting every distinct term.

    The first pass hashes each occurrence into one of ``n_counters`` counters, so each counter is an
    upper bound on the counts of its terms. The second pass counts only the terms in the highest counters.
    It repeats with a lower threshold while an excluded term could exceed the least frequent vocabulary term
    by more than two millionths of all occurrences. The returned counts are exact.
    """
    n_documents = documents.count()
    occurrences = term_occurrences(documents, params.max_ngram).selectExpr(
        "*", f"pmod(xxhash64(term), {n_counters}) AS counter"
    )
    exploded_terms = documents.select(
        F.explode(text.terms("tokens", params.max_ngram)).alias("term")
    )
    counters = checkpoint(
        exploded_terms.groupBy(
            F.expr(f"pmod(xxhash64(term), {n_counters}) AS counter")
        ).count()
    )
    total = counters.selectExpr("nvl(sum(count), 0)").first()[0]
    tolerance = 2 * math.ceil(total / 1e6)
    top_counters = counters.orderBy(F.desc("count")).limit(4 * params.max_terms)
    threshold = top_counters.selectExpr("nvl(min(count), 0)").first()[0]
    while True:
        # The broadcast is bounded by n_counters values.
        selected_counters = F.broadcast(
            counters.filter(f"count >= {threshold}").select("counter")
        )
        term_stats = count_occurrences(
            occurrences.join(selected_counters, "counter", "left_semi")
        )
        vocabulary = select_top_terms(term_stats, params, n_documents)
        is_full = len(vocabulary) == params.max_terms
        required_threshold = (
            min(vocabulary.term_counts) + tolerance + 1 if is_full else 1
        )
        if threshold <= required_threshold:
            return vocabulary
        threshold = max(required_threshold, threshold // 4)


def estimate_distinct_terms(
    documents: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the document count and HyperLogLog estimates of distinct unigrams and bigrams per group."""
    # 2^14 registers give a relative standard error below one percent.
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_sketch_agg({term_expr}, 14)) AS {name}")
        for name, term_expr in [
            ("est_unigrams", "token"),
            ("est_bigrams", "token || ' ' || next"),
        ]
    ]
    token_pairs = "posexplode_outer(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (at, pair)"
    return (
        documents.selectExpr(*group_cols, token_pairs)
        .selectExpr(*group_cols, "at", "pair.tokens AS token", "pair.`1` AS next")
        .groupBy(*group_cols)
        .agg(F.expr("count_if(nvl(at, 0) = 0) AS n_documents"), *estimates)
    )


def estimate_length_quantiles(
    messages: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate token count percentiles per group, with a rank error of at most 0.01%."""
    lengths = messages.select(
        *group_cols, F.size(text.normal_tokens("message")).alias("length")
    )
    quantiles = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        lengths.groupBy(*group_cols)
        .agg(F.expr("count(*) AS n_documents"), quantiles.alias("n_tokens"))
        .withColumn("pct", array_literal(percentiles, "int"))
        .selectExpr(*group_cols, "n_documents", "inline(arrays_zip(pct, n_tokens))")
        .select(*group_cols, "pct", "n_documents", "n_tokens")
    )


def estimate_prevalence(
    messages: DataFrame,
    categories: DataFrame,
    labels: Sequence[str],
    genres: Sequence[str] = MAIN_GENRES,
    sample_size: int = PREVIEW_ROWS,
) -> DataFrame:
    """Estimate label prevalence (``est_pct``) per genre from about ``sample_size`` messages of each genre.

    Messages are sampled by content hash, so duplicates are sampled together and reruns are deterministic.
    The sampling interval is derived from the genre's distinct id count and is 1 for small genres. It is also 1
    for hot ids, which have enough annotations to skew the sample.
    """
    filtered_messages = empty_as_null(messages).filter(F.col("genre").isin(*genres))
    id_counts = (
        filtered_messages.groupBy("genre").agg(F.approx_count_distinct("id")).collect()
    )
    sampling_intervals = {
        genre: max(n_ids // sample_size, 1) for genre, n_ids in id_counts
    }
    counts = _estimate_counts_from_sample(
        filtered_messages, categories, labels, sampling_intervals
    )
    return label_prevalence(counts, labels).selectExpr(
        "genre", "label_no", "label", "nvl(pct, 0) AS est_pct"
    )


def _estimate_counts_from_sample(
    messages: DataFrame,
    categories: DataFrame,
    labels: Sequence[str],
    sampling_intervals: Mapping[str, int],
) -> DataFrame:
    """Estimate counts per genre and label vector, weighting each sampled message by its sampling interval."""
    hot_ids = checkpoint(
        categories.groupBy("id")
        .count()
        .filter(f"count > {HOT_ID_ANNOTATION_THRESHOLD}")
    )
    interval = F.when(
        F.expr("count IS NULL"),
        build_hash_lookup(sampling_intervals, "bigint")(F.col("genre")),
    )
    counts = checkpoint(
        attach(messages, hot_ids, "id")
        .withColumn("weight", F.coalesce(interval, F.lit(1)))
        .filter(f"pmod({CONTENT_HASH}, weight) = 0")
        .select(*MESSAGE_COLUMNS, "weight")
        .distinct()
        .groupBy("id", "genre")
        .agg(
            F.expr("sum(weight) AS n_rows"),
            F.expr("sum(if(message IS NULL, 0, weight)) AS n_messages"),
        )
    )
    return aggregate_message_counts(
        counts, with_label_values(having_keys(categories, counts, "id"), labels), labels
    )
