import math
from collections import Counter

import pyarrow as pa
import pytest

from labelflow.llm import queries
from labelflow.llm.corpus import read_corpus_table
from labelflow.llm.language_id import (
    LanguageModel,
    NgramHasher,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import edge_case_rows
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING = [
    (1, "The weather was thought to be worth the wait", "en"),
    (2, "which way should they walk", "en"),
    (3, "Die Straße führt über zwei schöne Brücken", "de"),
    (4, "Погода сегодня очень хорошая", "ru"),
    (5, "zzz qqq", None),
    (6, None, "xx"),
]


def ngrams(text):
    padded = (
        "  "
        + "".join(char.lower() if char.isalpha() else " " for char in text or "")
        + "  "
    )
    return Counter(
        ngram
        for n in (1, 2, 3)
        for i in range(len(padded) - n + 1)
        if (ngram := padded[i : i + n]).strip()
    )


@pytest.fixture(scope="module")
def model(documents):
    return LanguageModel.fit(documents(TRAINING, SCHEMA), bits=22)


def test_hasher_counts_each_ngram_occurrence_once():
    texts = [text for _, text in edge_case_rows()]
    totals = Counter()
    for rows, features, counts in NgramHasher(3, 28).counts(pa.array(texts)):
        totals.update(
            dict(
                zip(
                    zip(rows.tolist(), features.tolist(), strict=True),
                    counts.tolist(),
                    strict=True,
                )
            )
        )
    expected = [
        (row, count)
        for row, text in enumerate(texts)
        for count in ngrams(text).values()
    ]
    assert to_multiset(
        (row, count) for (row, _), count in totals.items()
    ) == to_multiset(expected)


def test_scores_match_reference_naive_bayes(documents, model):
    counts = {
        lang: sum(
            (ngrams(text) for _, text, label in TRAINING if label == lang), Counter()
        )
        for lang in model.languages
    }
    vocabulary = set().union(*counts.values())
    priors = {"de": 0.25, "en": 0.5, "ru": 0.25}
    for row in identify_languages(
        documents(list(enumerate(["we", "ÜBER", "день", "the Brücken", "e"]))), model
    ).collect():
        known_ngrams = [
            ngram for ngram in ngrams(row.text).elements() if ngram in vocabulary
        ]
        scores = {
            lang: priors[lang]
            * math.prod(
                (lang_counts[ngram] + 0.1)
                / (lang_counts.total() + 0.1 * len(vocabulary))
                for ngram in known_ngrams
            )
            ** (1 / 3)
            for lang, lang_counts in counts.items()
        }
        assert row.lang_pred == max(scores, key=scores.get)
        coverage = len(known_ngrams) / ngrams(row.text).total()
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()) * coverage, abs=1e-5
        )


def test_texts_without_letters_are_undetermined_and_filtered_out(documents, model):
    docs = documents(
        [
            (1, None),
            (2, ""),
            (3, "12 + 30 = 42 🙂"),
            (4, "日本語"),
            *[(None, "they wait")] * 2,
        ]
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in identify_languages(docs, model).collect()
    }
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 4)] == [("und", 0.0)] * 3 + [
        ("en", 0.0)
    ]
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text", "score")) == to_multiset(
        [(None, "they wait", "extra")] * 2
    )


def test_model_without_training_data_predicts_undetermined(documents, model):
    untrained = LanguageModel.fit(documents([], SCHEMA))
    docs = documents([(1, "words"), (2, "7")])
    assert to_multiset(
        identify_languages(docs, untrained).select("lang_pred", "score")
    ) == to_multiset([("und", 0.0)] * 2)
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained).collect()
    ] == [1]
    assert identify_languages(documents([]), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    eval_rows = predictions.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert len(eval_rows) > 40
    assert sum(row.lang_pred == row.lang for row in eval_rows) >= 0.95 * len(eval_rows)
    assert all(0 <= row.score <= 1 for row in eval_rows)
