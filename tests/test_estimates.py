import math

import numpy as np
import pytest

from labelflow.operators import estimates
from labelflow.operators.vocabulary import (
    VocabularyParams,
    fit_vocabulary,
    term_statistics,
)
from labelflow.plans.dataset import Dataset


def assert_within_error_bound(approx_top_k, exact_top_k, true_counts):
    error_bound = math.ceil(sum(true_counts.values()) / 1e6)
    min_count = min(exact_top_k.values())
    assert len(approx_top_k) == len(exact_top_k)
    assert all(
        count == true_counts[term] >= min_count - 2 * error_bound
        for term, count in approx_top_k.items()
    )
    assert {
        term
        for term, count in exact_top_k.items()
        if count > min_count + 2 * error_bound
    } <= set(approx_top_k)


@pytest.mark.parametrize(
    "rule, n_counters",
    [(VocabularyParams(2, 25, 40), 900), (VocabularyParams(2, 1, 20), 1 << 20)],
)
def test_sketch_meets_error_bound_with_noisy_or_pruned_counters(
    spark, sample_dir, rule, n_counters
):
    docs_df = Dataset(spark, sample_dir).documents()
    approx_vocabulary = estimates.sketch_vocabulary(docs_df, rule, n_counters)
    assert max(approx_vocabulary.doc_freqs) <= rule.max_doc_freq(
        approx_vocabulary.n_documents
    )
    term_counts = (
        dict(zip(v.terms, v.term_counts))
        for v in (approx_vocabulary, fit_vocabulary(docs_df, rule))
    )
    assert_within_error_bound(
        *term_counts, dict(term_statistics(docs_df).drop("doc_freq").collect())
    )
