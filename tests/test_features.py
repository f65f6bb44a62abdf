import math

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from labelflow.operators import features, splits
from labelflow.operators.vocabulary import (
    Vocabulary,
    VocabularyParams,
    count_occurrences,
    fit_fold_vocabularies,
    fit_vocabulary,
    fold_sizes,
    term_occurrences,
    term_statistics,
)
from labelflow.plans.dataset import Dataset
from tests.support import to_multiset, collect_column, final_plan

DOCUMENT_SCHEMA = "tokens array<string>, starting_verb boolean"


@pytest.fixture
def documents(table):
    lines = ["need water water", "need food", "storm", ""]
    return table(
        DOCUMENT_SCHEMA, [(line.split(), line.startswith("need")) for line in lines]
    )


def test_tfidf_weights(documents):
    vocabulary = fit_vocabulary(documents, VocabularyParams(1, 100))
    assert vocabulary.terms == ("food", "need", "storm", "water")
    assert vocabulary.idf == pytest.approx([1.916291, 1.510826, 1.916291, 1.916291])
    vectors_df = features.with_tfidf(documents, vocabulary)
    assert collect_column(vectors_df, "feature_nos") == [[1, 3], [0, 1], [2], []]
    weights = sum(collect_column(vectors_df, "weights"), [])
    assert weights == pytest.approx(
        [0.366739, 0.930324, 0.785288, 0.619130, 1], abs=1e-6
    )


def test_block_weights_apply_after_normalization_with_idf_disabled(documents):
    vocabulary = fit_vocabulary(documents, VocabularyParams(1, 100))
    row = features.with_features(
        documents, vocabulary, features.BlockWeights(0.5, 2), False
    ).first()
    assert row.feature_nos == [1, 3, 4]
    assert row.weights == pytest.approx([0.5 / math.sqrt(5), 1 / math.sqrt(5), 2])


@pytest.mark.parametrize(
    "rule, terms",
    [
        (VocabularyParams(1, 50), ("food", "need", "storm", "water")),
        (VocabularyParams(1, 25), ("food", "storm", "water")),
        (VocabularyParams(1, 15), ()),
        (VocabularyParams(1, 100, 3), ("food", "need", "water")),
    ],
)
def test_max_doc_freq_is_inclusive_and_ties_are_broken_by_term(documents, rule, terms):
    assert fit_vocabulary(documents, rule).terms == terms


def test_empty_vocabulary_yields_only_starting_verb_feature(spark, documents):
    empty_vocabulary = Vocabulary.from_table(
        fit_vocabulary(documents, VocabularyParams(1, 15)).to_table(spark)
    )
    assert collect_column(
        features.with_features(documents, empty_vocabulary), "feature_nos"
    ) == [[0], [0], [], []]


@pytest.mark.parametrize("values", [(0, 25, 10), (1, 0, 10), (1, 25, 10**9)])
def test_rejects_invalid_vocabulary_params(values):
    with pytest.raises(ValueError):
        VocabularyParams(*values)


@hypothesis_settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from('abc"\\\U0001f30a～'), max_size=9), min_size=1)
)
def test_vectors_have_unit_norm_or_are_empty(table, token_lists):
    docs_df = table(DOCUMENT_SCHEMA, [(tokens, False) for tokens in token_lists])
    vocabulary = fit_vocabulary(docs_df, VocabularyParams(2, 100))
    for row in features.with_tfidf(docs_df, vocabulary).collect():
        terms = {*row.tokens, *map(" ".join, zip(row.tokens, row.tokens[1:]))}
        assert [vocabulary.terms[index] for index in row.feature_nos] == sorted(terms)
        assert math.hypot(*row.weights) == pytest.approx(1 if row.tokens else 0)


def test_fold_vocabularies_match_independent_fits(spark, sample_dir):
    folds_df = splits.with_fold(Dataset(spark, sample_dir).split[0], n_folds=3)
    param_grid = [
        VocabularyParams(1, 15, 40),
        VocabularyParams(2, 25, 300),
        VocabularyParams(1, 25, 9000),
    ]
    for (params, fold), actual in fit_fold_vocabularies(
        folds_df, param_grid, fold_sizes(folds_df)
    ).items():
        assert actual == fit_vocabulary(folds_df.filter(f"fold <> {fold}"), params)


def test_feature_plan_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, odd_dir
):
    dataset = Dataset(spark, odd_dir)
    vectors_df = features.with_features(
        dataset.lexicon.analyse(dataset.table("messages")), dataset.vocabulary()
    )
    plan = final_plan(
        features.explode_features(vectors_df.filter("size(weights) > 1"), ["id"])
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<id:bigint,message:string>" in plan


def test_split_covers_all_rows_and_depends_only_on_id(spark):
    df = spark.range(2000).selectExpr("id DIV 2 AS id")
    train_ids, test_ids = (
        collect_column(split_df, "id") for split_df in splits.train_test_split(df)
    )
    assert len(train_ids) + len(test_ids) == 2000 and not set(train_ids) & set(test_ids)
    assert 0.16 < len(test_ids) / 2000 < 0.24
    assert to_multiset(splits.with_fold(df.repartition(7))) == to_multiset(
        splits.with_fold(df)
    )


def test_terms_are_counted_without_explode(table):
    token_lists = [list("abab"), ["a b", "a", "b"], ["a", None, "b"], [], None, ["b"]]
    df = table(
        "genre string, tokens array<string>",
        [(genre, tokens) for genre in ("x", None) for tokens in token_lists],
    )
    expected = to_multiset(
        count_occurrences(term_occurrences(df, 3, ["genre"]), ["genre"])
    )
    for partitioned_df in (df.coalesce(1), df.repartition(12, "tokens")):
        assert to_multiset(term_statistics(partitioned_df, 3, ["genre"])) == expected
    assert "Generate" not in final_plan(term_statistics(df))
