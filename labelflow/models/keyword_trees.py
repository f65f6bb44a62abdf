"""Shallow, deterministic decision trees, one per label, that split only on term presence."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import array_literal
from labelflow.models.arrays import (
    SparseRows,
    concat_ranges,
    count_keys_in_chunks,
    to_digit_matrix,
)
from labelflow.operators.features import with_term_counts
from labelflow.operators.labels import one_row_per_label
from labelflow.operators.vocabulary import Vocabulary
from labelflow.sources.storage import checkpoint
from labelflow.sources.tables import create_local_dataframe

NODE_SCHEMA = "label_no int, node_no int, n_rows bigint, n_positive bigint, prediction int, term string"
# Limits the number of nodes collected to the driver; a deeper tree would not be interpretable anyway.
MAX_TREE_DEPTH = 10
# Rows are processed in blocks of at most this many cells (rows x features) and this many term entries.
BLOCK_CELLS, BLOCK_ENTRIES = 1 << 22, 1 << 16


def fit_keyword_trees(
    documents: DataFrame, vocabulary: Vocabulary, max_depth: int = 5
) -> DataFrame:
    """Fit the trees for all labels together, with one pass per level, and return their nodes.

    Node 1 is the root. Node k routes rows without its term to node 2k and all other rows to 2k + 1.
    Each split uses the term with the lowest Gini impurity, with ties broken by code-point order.
    """
    if not 0 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(f"max_depth must be from 0 to {MAX_TREE_DEPTH}")
    train_df = checkpoint(
        with_term_counts(documents, vocabulary).select("feature_nos", "label_values")
    )
    label_counts = one_row_per_label(train_df.groupBy("label_values").count())
    root_counts = label_counts.groupBy("label_no", "label_value").sum("count").collect()
    classes = sorted({value for _, value, _ in root_counts})
    trees = [_Tree() for _ in {label_no for label_no, _, _ in root_counts}]
    for label_no, value, n in root_counts:
        trees[label_no].counts[1][value] = n

    for depth in range(max_depth if trees else 0):
        counts = _count_terms(train_df, trees, depth, len(vocabulary))
        for label_no, node_no, (feature_no, *present_counts) in _find_best_splits(
            counts, classes
        ).collect():
            trees[label_no].split(
                node_no, feature_no, Counter(dict(zip(classes, present_counts)))
            )

    nodes = [
        (label_idx, *node)
        for label_idx, tree in enumerate(trees)
        for node in tree.nodes(vocabulary)
    ]
    return create_local_dataframe(documents.sparkSession, nodes, NODE_SCHEMA)


class _Tree:
    """Decision tree for one label: class counts per node and the split feature of each internal node."""

    def __init__(self):
        self.counts = {1: Counter()}
        self.features: dict[int, int] = {}

    def split(self, node: int, feature: int, present_counts: Counter) -> None:
        self.features[node] = feature
        self.counts[2 * node], self.counts[2 * node + 1] = (
            self.counts[node] - present_counts,
            present_counts,
        )

    def commonest_state(self, depth: int) -> int:
        level_nodes = [node for node in self.counts if node >> depth == 1]
        state_counts = {
            10 * node + value: n
            for node in level_nodes
            for value, n in self.counts[node].items()
        }
        state_counts[0] = self.counts[1].total() - sum(state_counts.values())
        return max(state_counts, key=state_counts.get)

    def nodes(self, vocabulary: Vocabulary) -> list[tuple]:
        terms = {
            node: vocabulary.terms[feature] for node, feature in self.features.items()
        }
        return [
            (
                node,
                counts.total(),
                counts[1],
                max(sorted(counts), key=counts.get),
                terms.get(node),
            )
            for node, counts in self.counts.items()
        ]


def _count_terms(
    df: DataFrame, trees: Sequence[_Tree], depth: int, n_terms: int
) -> DataFrame:
    """Return partial counts ``n`` that sum to the row count per label, state and feature.

    Feature -1 is a sentinel present in every row. Most rows are in a label's modal (most common) state,
    so they are not counted per label. Their count is derived by subtracting the other states from the
    total number of rows containing the feature, which is tracked under label -1.
    """
    modal_states = [tree.commonest_state(depth) for tree in trees]
    split_features = np.array(
        [[tree.features.get(node, -1) for node in range(2**depth)] for tree in trees]
    )
    n_states, n_features = 20 << depth, n_terms + 1

    def iter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            label_values = to_digit_matrix(batch["label_values"], len(split_features))
            vectors = SparseRows.of(batch["feature_nos"], batch["feature_nos"])
            for row_slice, block in vectors.blocks(
                math.ceil(BLOCK_CELLS / n_features), BLOCK_ENTRIES
            ):
                states = _compute_row_states(
                    block, label_values[row_slice], split_features, depth, n_features
                )
                row, label = np.nonzero(states != modal_states)
                offsets = block.row.searchsorted(np.arange(block.n_rows + 1))
                base_keys = (
                    (label + 1) * n_states + states[row, label]
                ) * n_features + 1
                yield block.feature + 1
                yield base_keys.repeat(np.diff(offsets)[row]) + block.feature.take(
                    concat_ranges(offsets[row], offsets[row + 1])
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in count_keys_in_chunks(iter_keys(batches)):
            label, state, feature = np.unravel_index(
                keys, (len(split_features) + 1, n_states, n_features)
            )
            yield pa.record_batch(
                [label - 1, state, feature - 1, n], ["no", "state", "feature_no", "n"]
            )

    partial_counts_sql = """if(no < 0, transform(usual, (state, no) -> (no, state, n)),
                  array((no, state, n), (no, usual[no] AS state, -n AS n)))"""
    modal_states_col = array_literal(modal_states, "int")
    return (
        df.selectExpr("feature_nos || array(-1) AS feature_nos", "label_values")
        .mapInArrow(
            count_partition, "no bigint, state bigint, feature_no bigint, n bigint"
        )
        .selectExpr(
            "int(no) AS no", "int(state) AS state", "int(feature_no) AS feature_no", "n"
        )
        .groupBy("no", "state", "feature_no")
        .agg(F.expr("sum(n) AS n"))
        .withColumn("usual", modal_states_col)
        .selectExpr(
            "feature_no", f"inline({partial_counts_sql}) AS (label_no, state, n)"
        )
        .filter("state > 0")
    )


def _find_best_splits(counts: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Return each splittable node's best feature and the class counts of the rows containing that feature."""
    present_cols = [f"holding_{value}" for value in classes]
    absent_cols = [f"lacking_{value}" for value in classes]

    def total_sql(cols: list[str]) -> str:
        return f"({' + '.join(cols)})"

    def purity_sql(cols: list[str]) -> str:
        return f"({' + '.join(f'1D * {name} * {name}' for name in cols)}) / {total_sql(cols)}"

    impurity_sql = f"1 - ({purity_sql(present_cols)} + {purity_sql(absent_cols)}) / {total_sql(present_cols + absent_cols)}"
    n_classes_sql = " + ".join(
        f"sign({present} + {absent})"
        for present, absent in zip(present_cols, absent_cols)
    )
    agg_exprs = [
        f"sum(if(state % 10 = {value}, n, 0)) AS {present}"
        for value, present in zip(classes, present_cols)
    ]
    return (
        counts.withColumn("node_no", F.expr("state DIV 10"))
        .repartition("label_no", "node_no")
        .groupBy("label_no", "node_no", "feature_no")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            *(
                f"max({present}) OVER (PARTITION BY label_no, node_no) - {present} AS {absent}"
                for present, absent in zip(present_cols, absent_cols)
            ),
        )
        .filter(
            f"{total_sql(present_cols)} > 0 AND {total_sql(absent_cols)} > 0 AND {n_classes_sql} > 1"
        )
        .groupBy("label_no", "node_no")
        .agg(
            F.expr(
                f"min_by(struct(feature_no, {', '.join(present_cols)}),"
                f" (round({impurity_sql}, 12), feature_no))"
            )
        )
    )


def _compute_row_states(
    block: SparseRows,
    label_values: np.ndarray,
    split_features: np.ndarray,
    depth: int,
    n_features: int,
) -> np.ndarray:
    """Return a rows x labels state matrix: ``10 * node + value`` at ``depth``, or 0 for rows in an earlier leaf."""
    has_feature = np.zeros((block.n_rows, n_features), bool)
    has_feature[block.row, block.feature] = True
    (row, label), node = np.indices(label_values.shape, sparse=True), np.ones(
        label_values.shape, np.intp
    )
    for _ in range(depth):
        feature = split_features[label, node]
        node = (2 * node + has_feature[row, feature]) * (feature >= 0)
    return (10 * node + label_values) * (node > 0)
