import math
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from labelflow.models import forests as forests_module
from labelflow.models import trees
from labelflow.models.arrays import SparseRows, from_digit_matrix
from labelflow.models.forests import (
    ForestPredictor,
    ForestVariant,
    iter_tree_groups,
    resolve_min_split_rows,
)
from labelflow.models.growth import (
    ForestParams,
    bootstrap_sample,
    fit_forests,
    sample_tree_features,
)
from labelflow.models.routing import Router
from tests.support import to_multiset, collect_column, final_plan

N_FEATURES = 30
SMALL_FOREST_PARAMS = ForestParams(n_trees=6, max_depth=5)
VECTOR_SCHEMA = "id bigint, message string, label_values string, feature_nos array<int>, weights array<double>"


def random_rows(n_rows, seed):
    """Generate random sparse feature rows with four labels.

    Label 0 depends on the presence of feature 0 and label 1 on the weight of feature 1.
    Label 2 is noise and label 3 is constant.
    """
    rng, rows = np.random.default_rng(seed), []
    for row_id in range(n_rows):
        active_features = np.flatnonzero(
            rng.random(N_FEATURES) < [0.3, 0.5, *[0.1] * (N_FEATURES - 2)]
        )
        weights = dict(
            zip(active_features.tolist(), rng.uniform(0.01, 1, len(active_features)))
        )
        label_values = f"{2 * (0 in weights)}{int(weights.get(1, 0) > 0.5)}{rng.choice([0, 1, 3, 7, 9])}1"
        rows.append((row_id, "", label_values, list(weights), list(weights.values())))
    return rows


@pytest.fixture(scope="module")
def train(table):
    return table(VECTOR_SCHEMA, random_rows(500, 1))


@pytest.fixture(scope="module")
def unseen(table):
    return table(VECTOR_SCHEMA, random_rows(200, 2))


@pytest.fixture(scope="module")
def forests(train):
    return fit_forests(train, N_FEATURES, ForestParams(n_trees=30))


def weighted_gini_impurity(counts):
    """Return the Gini impurity multiplied by the row count, as an exact fraction."""
    return counts.total() - Fraction(
        sum(n * n for n in counts.values()), counts.total()
    )


@pytest.mark.parametrize("seed", range(24))
def test_each_split_matches_brute_force_optimum_for_its_feature_subset(seed):
    rng = np.random.default_rng(seed)
    dense = (
        rng.integers(1, 3 + 4 * seed, (80, 9)) * (rng.random((80, 9)) < 0.4)
    ).astype(np.float32)
    classes = rng.integers(0, [2, 3, 1], (80, 3)).astype(np.uint8)
    sample_weights = rng.integers(1, [4, 40, 4000][seed % 3], 80)
    subset_ids = trees.partition_features(rng, 9) if seed % 2 else np.zeros(9, int)
    tree_group = trees.grow(
        SparseRows(80, *dense.nonzero(), dense[dense > 0]),
        classes,
        sample_weights,
        subset_ids,
        seed,
        40,
        2,
    )

    def count_classes(rows, label):
        counts = Counter()
        for row in rows:
            counts[classes[row, label]] += int(sample_weights[row])
        return counts

    node_samples = {label: (np.arange(80), label) for label in range(3)}
    for node in range(3, len(tree_group.parent)):
        rows, label = node_samples[tree_group.parent[node]]
        impurities = [
            weighted_gini_impurity(count_classes(rows[mask], label))
            + weighted_gini_impurity(count_classes(rows[~mask], label))
            for feature in np.flatnonzero(
                subset_ids == subset_ids[tree_group.feature[node]]
            )
            for mask in (
                dense[rows, feature] >= threshold
                for threshold in np.unique(dense[rows, feature])[1:]
            )
        ]
        mask = dense[rows, tree_group.feature[node]] >= tree_group.threshold[node]
        assert weighted_gini_impurity(
            count_classes(rows[mask], label)
        ) + weighted_gini_impurity(count_classes(rows[~mask], label)) == min(impurities)
        node_samples[node], node_samples[tree_group.parent[node]] = (
            rows[mask],
            label,
        ), (rows[~mask], label)

    leaf_ids = tree_group.locate(dense.T.copy())
    for node, (rows, label) in node_samples.items():
        assert [
            count_classes(rows, label)[value] for value in range(3)
        ] == tree_group.counts[node].tolist()
        assert (leaf_ids[label, rows] == node).all()
        assert (
            seed % 2
            or len(count_classes(rows, label)) == 1
            or (dense[rows] == dense[rows[0]]).all()
        )
    leaf_impurity = sum(
        weighted_gini_impurity(count_classes(*samples))
        for samples in node_samples.values()
    )
    root_impurity = sum(
        weighted_gini_impurity(count_classes(range(80), label)) for label in range(3)
    )
    assert tree_group.gains()[2].sum() == pytest.approx(
        float(root_impurity - leaf_impurity)
    )


def test_bootstrap_samples_are_independent_and_bounded_in_size(spark):
    df = spark.range(50_000).selectExpr("id", "'' AS message")
    in_bag_counts = collect_column(
        bootstrap_sample(df, 50_000, ForestParams(n_trees=1, max_samples=10**6)),
        "draws",
    )
    counts = np.pad(in_bag_counts, (0, 50_000 - len(in_bag_counts)))
    assert (counts.mean(), (counts == 0).mean(), counts.var()) == pytest.approx(
        (1, 1 / math.e, 1), abs=0.02
    )

    bounded_df = bootstrap_sample(
        df.selectExpr("*", "id AS key"),
        50_000,
        ForestParams(n_trees=100, max_samples=2000),
    )
    assert collect_column(
        bounded_df.groupBy("tree").sum("draws"), "sum(draws)"
    ) == pytest.approx([2000] * 100, rel=0.1)
    assert bounded_df.select("key").distinct().count() == pytest.approx(
        50_000 * (1 - math.exp(-4)), rel=0.005
    )


def test_each_node_samples_its_own_sqrt_sized_feature_subset(forests):
    assert set(
        np.bincount(trees.partition_features(np.random.default_rng(0), 5001))
    ) == {70, 71}
    for tree_id, tree_group in iter_tree_groups(forests.table.toArrow()):
        _, subset_ids = sample_tree_features(ForestParams.seed, tree_id, N_FEATURES)
        assert (
            max(
                len(set(subset_ids[tree_group.feature[tree_group.level == level]]))
                for level in set(tree_group.level)
            )
            > 2
        )


def test_nodes_at_same_level_sample_feature_subsets_independently():
    n_matching_pairs = n_pairs = 0
    for seed in range(300):
        rng = np.random.default_rng(seed)
        dense = rng.random((300, 30)) * (rng.random((300, 30)) < 0.1)
        subset_ids = trees.partition_features(rng, 30)
        classes = rng.integers(0, 5, (300, 1), np.uint8)
        sample_weights = np.ones(300, np.int8)
        tree_group = trees.grow(
            SparseRows(300, *dense.nonzero(), dense[dense > 0]),
            classes,
            sample_weights,
            subset_ids,
            seed,
            8,
            2,
        )
        nodes_per_subset = np.bincount(
            subset_ids[tree_group.feature[tree_group.level == 8]]
        )
        n_matching_pairs += sum(math.comb(n, 2) for n in nodes_per_subset)
        n_pairs += math.comb(nodes_per_subset.sum(), 2)
    assert n_matching_pairs / n_pairs == pytest.approx(1 / 6, abs=0.02)


@pytest.mark.parametrize("n_hands", [1, 2, 12, 13])
def test_root_tries_all_feature_subsets_before_repeating(n_hands):
    informative_features = np.arange(n_hands)
    vectors = SparseRows(
        2 * n_hands, informative_features, informative_features, np.ones(n_hands)
    )
    classes = np.repeat([[1], [0]], n_hands, axis=0).astype(np.uint8)
    sample_weights = np.ones(2 * n_hands, np.int8)
    for seed in range(10):
        tree_group = trees.grow(
            vectors, classes, sample_weights, informative_features, seed, n_hands, 2
        )
        assert sorted(tree_group.feature[1:]) == informative_features.tolist()


def test_forests_learn_from_feature_presence_and_weight(forests, unseen):
    rows = forests.predict(unseen).collect()
    for label in (0, 1, 3):
        assert (
            np.mean([row.predicted[label] == row.label_values[label] for row in rows])
            > 0.97
        )
    assert {row.predicted[2] for row in rows} <= set("01379")
    assert all(
        0 < probability <= 1 for row in rows for probability in row.probabilities
    )
    assert "Exchange" not in final_plan(forests.predict(unseen))


def test_importances_sum_to_one_and_identify_informative_features(forests):
    flat_importances = collect_column(
        forests.importances().orderBy("label_no", "feature_no"), "importance"
    )
    importances = np.reshape(flat_importances, (4, N_FEATURES))
    assert importances.min() >= 0
    assert importances.sum(axis=1) == pytest.approx([1, 1, 1, 0])
    assert importances[:2].argmax(axis=1).tolist() == [0, 1]


def test_trees_are_invariant_to_partitioning_and_row_order(train):
    shuffled_df = train.repartition(3).sortWithinPartitions("weights")
    assert to_multiset(
        fit_forests(shuffled_df, N_FEATURES, SMALL_FOREST_PARAMS).table
    ) == to_multiset(fit_forests(train, N_FEATURES, SMALL_FOREST_PARAMS).table)


@pytest.mark.parametrize("label", [0, 1])
def test_single_label_fit_matches_multilabel_fit(forests, train, unseen, label):
    single_label_df = train.selectExpr(
        "* EXCEPT (label_values)",
        f"substr(label_values, {label + 1}, 1) AS label_values",
    )
    single_label_model = fit_forests(
        single_label_df, N_FEATURES, ForestParams(n_trees=30)
    )

    def collect_predictions(model, label_index):
        columns = [
            "id",
            f"substr(predicted, {label_index + 1}, 1) AS digit",
            f"round(probabilities[{label_index}], 4) AS share",
        ]
        return to_multiset(model.predict(unseen).selectExpr(columns))

    assert collect_predictions(single_label_model, 0) == collect_predictions(
        forests, label
    )


def test_predict_raises_when_model_exceeds_broadcast_limit(
    forests, unseen, monkeypatch
):
    monkeypatch.setattr(forests_module, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="max_samples"):
        replace(forests).predict(unseen)


@pytest.mark.parametrize("min_split", [12, 0.1])
def test_variant_matches_forest_fitted_with_same_params(
    forests, train, unseen, min_split
):
    expected = (
        fit_forests(train, N_FEATURES, ForestParams(n_trees=7, min_split=min_split))
        .predict(unseen)
        .toArrow()
    )
    variants = [
        ForestVariant(7, resolve_min_split_rows(min_split, 500)),
        ForestVariant(),
    ]
    predictor = ForestPredictor(
        forests.table.toArrow(), forests.classes, N_FEATURES, variants
    )
    predictions, probabilities = predictor.decide(
        SparseRows.of(*unseen.select("feature_nos", "weights").toArrow().columns)
    )
    assert (
        from_digit_matrix(predictions[0]).to_pylist()
        == expected["predicted"].to_pylist()
    )
    assert probabilities[0].tolist() == expected["probabilities"].to_pylist()


def test_fit_accepts_single_featureless_row_and_rejects_empty_input(table, unseen):
    single_row_model = fit_forests(
        table(VECTOR_SCHEMA, [(1, "", "27", [], [])]),
        N_FEATURES,
        ForestParams(n_trees=5),
    )
    assert set(collect_column(single_row_model.predict(unseen), "predicted")) == {"27"}
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_forests(table(VECTOR_SCHEMA, []), 1)


@pytest.mark.parametrize("max_rows, max_entries", [(1024, 10**6), (65, 10**6), (64, 5)])
def test_bitset_routing_matches_row_wise_traversal(forests, max_rows, max_entries):
    tree_groups = [
        tree_group for _, tree_group in iter_tree_groups(forests.table.toArrow())
    ][:5]
    rng = np.random.default_rng(3)
    dense = (
        rng.random((300, N_FEATURES)) * (rng.random((300, N_FEATURES)) < 0.15)
    ).astype(np.float32)
    split_nodes = np.flatnonzero(tree_groups[0].level > 0)[:100]
    dense[np.arange(len(split_nodes)), tree_groups[0].feature[split_nodes]] = (
        tree_groups[0].threshold[split_nodes]
    )
    dense[-3:] = 0
    router = Router(tree_groups, N_FEATURES)
    vectors = SparseRows(300, *dense.nonzero(), dense[dense > 0])
    actual = [
        list(router.locate(block)) for _, block in vectors.blocks(max_rows, max_entries)
    ]
    assert np.array_equal(
        np.concatenate(actual, axis=2),
        [tree_group.locate(dense.T.copy()) for tree_group in tree_groups],
    )


def with_truth(df, label_index):
    return df.selectExpr(
        "*", f"int(substr(label_values, {label_index + 1}, 1)) AS truth"
    )
