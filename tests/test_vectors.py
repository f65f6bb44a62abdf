import pyarrow as pa
import pytest
from labelflow.models import growth
from labelflow.models.classifier import MessageModel, ModelParams
from labelflow.models.vectors import term_weights
from labelflow.operators import features
from labelflow.operators.vocabulary import Vocabulary, VocabularyParams, fit_vocabulary
from labelflow.sources.storage import checkpoint
from tests.support import make_synthetic_rows


def test_term_weights_respect_row_and_chunk_boundaries_and_handle_unknown_terms(table):
    token_lists = [
        list("abab"),
        ["a b", "a", "b"],
        ["a", None, "b"],
        [],
        ["a"],
        ["b"],
        ["unseen"],
    ]
    rows = [(tokens, flag) for flag in (True, False, None) for tokens in token_lists]
    documents = table("tokens array<string>, starting_verb boolean", rows)
    chunked_table = pa.Table.from_batches(
        documents.toArrow().combine_chunks().to_batches(3)
    )
    for vocabulary in (
        fit_vocabulary(documents.limit(2), VocabularyParams(3, 100)),
        Vocabulary.of([], 0),
    ):
        expected = (
            features.with_features(documents, vocabulary)
            .select("feature_nos", "weights")
            .toArrow()
        )
        actual = term_weights(vocabulary).read(*chunked_table.columns).to_lists()
        assert [array.to_pylist() for array in actual] == list(
            expected.to_pydict().values()
        )


def test_forests_compute_term_weights_in_tasks_without_checkpointing_vectors(
    table, lexicon, monkeypatch
):
    checkpointed_columns = []
    monkeypatch.setattr(
        growth,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    monkeypatch.setattr(
        features,
        "_known_terms",
        lambda _: pytest.fail("Terms were looked up one by one"),
    )
    train_df = table(
        "id bigint, message string, label_values string", make_synthetic_rows()
    )
    model = MessageModel.fit(
        lexicon.analyse(train_df),
        list("abc"),
        lexicon,
        ModelParams(max_ngram=1, n_trees=10),
    )
    assert all(
        row.predicted == row.label_values for row in model.predict(train_df).collect()
    )
    assert "weights" not in checkpointed_columns
