import numpy as np
import pyarrow as pa
import pytest

from labelflow.models import trees, verdicts
from labelflow.models.arrays import SparseRows
from labelflow.models.classifier import MessageModel, ModelParams
from labelflow.models.forests import ForestPredictor, ForestVariant, tree_group_to_batch
from labelflow.models.routing import QuantizedRouter
from tests.support import to_multiset, make_synthetic_rows

N_FEATURES = 60


def to_sparse(dense):
    return SparseRows(len(dense), *dense.nonzero(), dense[dense > 0])


def random_weights(rng, n_rows):
    return (
        rng.integers(1, 9, (n_rows, N_FEATURES))
        / 8
        * (rng.random((n_rows, N_FEATURES)) < 0.05)
    ).astype(np.float32)


def build_ensemble(dense, classes, n_trees, variants):
    rng, batches = np.random.default_rng(0), []
    for tree_id in range(n_trees):
        in_bag = rng.random(len(dense)) < 0.6
        feature_subsets = trees.partition_features(rng, N_FEATURES)
        tree_group = trees.grow(
            to_sparse(dense[in_bag]),
            classes[in_bag],
            np.ones(in_bag.sum(), np.int8),
            feature_subsets,
            tree_id,
            12,
            2,
        )
        batches.append(tree_group_to_batch(tree_id, tree_group))
    return ForestPredictor(
        pa.Table.from_batches(batches),
        [[0, 1, 3, 7]] * classes.shape[1],
        N_FEATURES,
        variants,
    )


@pytest.mark.parametrize(
    "n_train, n_trees", [(1, 4), (8, 2), (8, 40), (300, 1), (300, 40)]
)
def test_early_exit_predictions_match_full_vote_including_ties(
    n_train, n_trees, monkeypatch
):
    monkeypatch.setattr(verdicts, "RANKED_ROWS", 900)
    rng = np.random.default_rng(n_trees)
    dense = random_weights(rng, n_train)
    learnable_labels = [dense[:, 0] > 0, dense[:, :9].sum(1) < 0.4, np.ones(n_train)]
    classes = np.column_stack(
        [*learnable_labels, rng.integers(0, [2, 4], (n_train, 2))]
    ).astype(np.uint8)
    ensemble = build_ensemble(
        dense, classes, n_trees, [ForestVariant(), ForestVariant(18, 10)]
    )
    for inputs in (random_weights(rng, 2000), dense[:1], dense[:0], 0 * dense):
        assert np.array_equal(
            ensemble.winners(to_sparse(inputs)), ensemble.decide(to_sparse(inputs))[0]
        )


def test_voting_exits_early_once_prediction_cannot_change(monkeypatch):
    routing_results = []
    original_fn = QuantizedRouter.locate
    monkeypatch.setattr(
        QuantizedRouter,
        "locate",
        lambda *args: routing_results.append(original_fn(*args)) or routing_results[-1],
    )
    dense = random_weights(np.random.default_rng(1), 1000)
    build_ensemble(
        dense, (dense[:, :1] > 0).astype(np.uint8), 60, [ForestVariant()]
    ).winners(to_sparse(dense))
    assert 0 < sum(positions.size for positions in routing_results) < 0.2 * 60 * 1000


def test_model_predicts_without_probabilities(table, lexicon):
    df = table("id bigint, message string, label_values string", make_synthetic_rows())
    model = MessageModel.fit(
        lexicon.analyse(df), list("abc"), lexicon, ModelParams(max_ngram=1, n_trees=10)
    )
    assert to_multiset(model.classify(df).select("id", "predicted")) == to_multiset(
        df.select("id", "label_values")
    )
    assert model.predict(df, probabilities=False).columns == [*df.columns, "predicted"]
