from dataclasses import replace

import numpy as np
import pytest

from labelflow.models import keyword_trees
from labelflow.models.classifier import MessageModel, ModelParams
from labelflow.operators import features, splits
from labelflow.operators.features import BlockWeights, with_features
from labelflow.operators.vocabulary import fit_vocabulary
from labelflow.sources.storage import checkpoint
from tests.support import to_multiset, final_plan, make_synthetic_rows

LABELS = ["needs_water", "severity", "never_set"]
ROW_SCHEMA = "id bigint, message string, label_values string"
FAST_PARAMS = ModelParams(max_ngram=1, n_trees=10)


def exact_match_ratio(predictions_df):
    return predictions_df.selectExpr("avg(int(predicted = label_values))").first()[0]


@pytest.fixture(scope="module")
def split(table, lexicon):
    train_df, test_df = splits.train_test_split(
        table(ROW_SCHEMA, make_synthetic_rows())
    )
    test_df = test_df.selectExpr(
        "id", "message || ' unseen' AS message", "label_values"
    )
    return checkpoint(lexicon.analyse(train_df)), test_df


@pytest.fixture(scope="module")
def model(split, lexicon):
    return MessageModel.fit(split[0], LABELS, lexicon, FAST_PARAMS)


def test_learns_synthetic_labels_from_training_data_only(model, split):
    assert model.vocabulary.terms == ("quake", "storm", "water")
    assert exact_match_ratio(model.predict(split[1])) == 1


def test_predictions_include_label_names(model, table):
    messages_df = table("message string", [["WATER and a storm"], ["quake"], [None]])
    rows = model.classify(messages_df).collect()
    assert [row.positive_labels for row in rows] == ["Needs Water; Severity", "", ""]
    assert rows[1].predictions == {"needs_water": 0, "severity": 2, "never_set": 0}
    assert rows[2].predicted == "000"


def test_filtering_predictions_does_not_repeat_tokenization_or_inference(model, split):
    plan = final_plan(
        model.classify(checkpoint(split[1])).filter("positive_labels <> ''")
    )
    assert (plan.count("regexp_extract_all"), plan.count("ArrowEvalPython")) == (1, 1)


def test_save_overwrites_existing_model_and_preserves_predictions(
    spark, model, split, tmp_path
):
    replace(model, labels=["an", "earlier", "model"]).save(str(tmp_path))
    model.save(str(tmp_path))
    loaded = MessageModel.load(spark, str(tmp_path))
    assert (loaded.labels, loaded.params, loaded.vocabulary) == (
        LABELS,
        FAST_PARAMS,
        model.vocabulary,
    )
    assert to_multiset(loaded.predict(split[1])) == to_multiset(model.predict(split[1]))
    assert all(str(tmp_path) in path for path in loaded.steps.lemmas.inputFiles())


def test_keyword_trees_checkpoint_once_for_all_levels(split, monkeypatch):
    checkpoint_calls = []
    monkeypatch.setattr(
        keyword_trees,
        "checkpoint",
        lambda df: checkpoint_calls.append(df) or checkpoint(df),
    )
    nodes_df = keyword_trees.fit_keyword_trees(
        split[0], fit_vocabulary(split[0], FAST_PARAMS.rule), max_depth=3
    )
    assert to_multiset(nodes_df.dropna().select("label_no", "term")) == to_multiset(
        [(0, "water"), (1, "storm"), (1, "quake")]
    )
    assert len(checkpoint_calls) == 1
