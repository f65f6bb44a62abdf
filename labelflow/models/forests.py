"""Fitted random forests, stored as a table of trees and applied in a single pass without a shuffle."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import with_pushdown_barrier
from labelflow.models.arrays import SparseRows, to_equal_length_lists, from_digit_matrix
from labelflow.models.routing import Router
from labelflow.models.trees import TreeGroup
from labelflow.models.vectors import STORED_VECTORS, VectorSource
from labelflow.models.verdicts import MajorityVotePredictor
from labelflow.session import broadcast

TREE_GROUP_SCHEMA = (
    "number int, parent array<int>, level array<smallint>, feature array<int>, threshold array<float>, "
    "counts array<int>"
)
_TREE_GROUP_DTYPES = (np.int32, np.int16, np.int32, np.float32, np.int32)
# Model size is bounded by the hyperparameters, regardless of the amount of training data.
MAX_MODEL_BYTES = 1 << 30
# Rows are scored in blocks, which use one bit per (row, non-zero weight) pair.
BLOCK_ROWS, BLOCK_ENTRIES = 1024, 1 << 18


class ForestVariant(NamedTuple):
    """The first ``n_trees`` trees of a fitted forest, pruned at nodes with fewer than ``min_split`` rows."""

    n_trees: float = math.inf
    min_split: int = 2


def resolve_min_split_rows(min_split: float, n_samples: int) -> int:
    return max(math.ceil(min_split * n_samples if min_split < 1 else min_split), 2)


def tree_group_to_batch(tree_no: int, tree_group: TreeGroup) -> pa.RecordBatch:
    arrays = [
        to_equal_length_lists(values.astype(dtype).ravel(), 1)
        for values, dtype in zip(tree_group, _TREE_GROUP_DTYPES, strict=True)
    ]
    return pa.record_batch(
        [pa.array([tree_no], pa.int32()), *arrays], ["number", *TreeGroup._fields]
    )


def iter_tree_groups(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, TreeGroup]]:
    for idx in np.argsort(table["number"]):
        *node_arrays, counts = (
            table[name][idx].values.to_numpy() for name in TreeGroup._fields
        )
        yield table["number"][idx].as_py(), TreeGroup(
            *node_arrays, counts.reshape(len(node_arrays[0]), -1)
        )


def _pad_probabilities(probs: np.ndarray, width: int) -> np.ndarray:
    return np.pad(probs, [(0, 0), (0, width - probs.shape[1])])


class ForestPredictor:
    """Worker-side predictor that lazily unpacks a model's trees and reuses them across batches."""

    def __init__(
        self,
        trees: pa.Table,
        classes: list[list[int]],
        n_features: int,
        variants: Sequence[ForestVariant],
    ):
        self._groves = dict(iter_tree_groups(trees))
        self._n_features = n_features
        self._variants = variants
        # NumPy gathers rows fastest if their size is a power of two.
        self._width = 1 << (max(map(len, classes)) - 1).bit_length()
        self._digits = np.array(
            [np.resize(values, max(map(len, classes))) for values in classes], np.uint8
        )

    @cached_property
    def _trees(self) -> list[tuple[int, dict[int, np.ndarray]]]:
        min_splits = {variant.min_split for variant in self._variants}
        return [
            (
                tree_no,
                {
                    min_split: _pad_probabilities(
                        group.class_shares(min_split), self._width
                    )
                    for min_split in min_splits
                },
            )
            for tree_no, group in self._groves.items()
        ]

    @cached_property
    def _router(self) -> Router:
        return Router(list(self._groves.values()), self._n_features)

    @cached_property
    def _verdicts(self) -> list[MajorityVotePredictor]:
        return [
            MajorityVotePredictor(
                [group for tree_no, group in self._groves.items() if tree_no < n_trees],
                min_split,
                self._n_features,
            )
            for n_trees, min_split in self._variants
        ]

    def winners(self, vectors: SparseRows) -> np.ndarray:
        """Return the same predictions as ``decide``, but much faster because probabilities are not computed."""
        n_labels = len(self._digits)
        return self._digits[
            np.arange(n_labels),
            np.stack([predictor.of(vectors, n_labels) for predictor in self._verdicts]),
        ]

    def decide(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted label values and their probabilities, each with shape variants x rows x labels."""
        shape = len(self._variants), vectors.n_rows, len(self._digits)
        predictions = np.empty(shape, np.uint8)
        probs = np.empty(shape, np.float32)
        for rows, block in vectors.blocks(BLOCK_ROWS, BLOCK_ENTRIES):
            predictions[:, rows], probs[:, rows] = self._decide_block(block)
        return predictions, probs

    def _decide_block(self, block: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        n_labels, n_classes = self._digits.shape
        votes = np.zeros(
            (len(self._variants), n_labels, block.n_rows, self._width), np.float32
        )
        for (tree_no, probs), node_idx in zip(
            self._trees, self._router.locate(block), strict=True
        ):
            tree_votes = {
                size: node_probs.take(node_idx, axis=0, mode="clip")
                for size, node_probs in probs.items()
            }
            for variant_votes, (n_trees, min_split) in zip(
                votes, self._variants, strict=True
            ):
                if tree_no < n_trees:
                    variant_votes += tree_votes[min_split]
        votes = votes[..., :n_classes].swapaxes(1, 2)
        max_votes = votes.max(3)
        total_votes = votes.sum(3)
        probs = np.divide(
            max_votes, total_votes, out=np.ones_like(max_votes), where=total_votes > 0
        )
        return self._digits[np.arange(n_labels), votes.argmax(3)], probs


@dataclass
class Forests:
    """One random forest per label. ``classes`` lists the values seen for each label during training."""

    table: DataFrame
    classes: list[list[int]]
    n_features: int
    n_rows: int

    @cached_property
    def _shared(self) -> Broadcast:
        """Broadcast the trees once for reuse across all scored tables and streaming micro-batches."""
        n_bytes = (
            self.table.selectExpr(
                "sum(14L * size(parent) + 4L * size(counts))"
            ).first()[0]
            or 0
        )
        if n_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                "The forests are too large to broadcast; lower max_samples or n_trees"
            )
        predictor = ForestPredictor(
            self.table.toArrow(), self.classes, self.n_features, [ForestVariant()]
        )
        return broadcast(self.table.sparkSession, predictor)

    def predict(
        self,
        df: DataFrame,
        source: VectorSource = STORED_VECTORS,
        probabilities: bool = True,
    ) -> DataFrame:
        """Replace the ``source`` columns with ``predicted`` (one digit per label) and ``probabilities``.

        Setting ``probabilities=False`` gives the same predictions at a much lower cost.
        """
        predictor_bc = self._shared

        @F.arrow_udf(
            f"struct<predicted: string{', probabilities: array<float>' if probabilities else ''}>"
        )
        def predict_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                vectors = source.read(*batch)
                if probabilities:
                    predictions, probs = predictor_bc.value.decide(vectors)
                    columns = [
                        from_digit_matrix(predictions),
                        to_equal_length_lists(probs.ravel(), vectors.n_rows),
                    ]
                    yield pa.StructArray.from_arrays(
                        columns, ["predicted", "probabilities"]
                    )
                else:
                    yield pa.StructArray.from_arrays(
                        [from_digit_matrix(predictor_bc.value.winners(vectors))],
                        ["predicted"],
                    )

        scored = df.withColumn(
            "_won", with_pushdown_barrier(predict_udf(*source.columns))
        ).drop(*source.columns)
        return scored.selectExpr("* EXCEPT (_won)", "_won.*")

    def importances(self) -> DataFrame:
        """Return each feature's fraction of the total decrease in Gini impurity, per label."""

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, tree_group in iter_tree_groups(batch):
                    yield pa.record_batch(
                        list(tree_group.gains()), ["label_no", "feature_no", "gain"]
                    )

        zero_gains = self.table.sparkSession.range(len(self.classes)).selectExpr(
            "int(id)", f"explode(sequence(0, {self.n_features - 1}))", "0D"
        )
        return (
            self.table.mapInArrow(
                compute_gains, "label_no int, feature_no int, gain double"
            )
            .union(zero_gains)
            .groupBy("label_no", "feature_no")
            .agg(F.expr("sum(gain) AS gain"))
            .selectExpr(
                "label_no",
                "feature_no",
                "nvl(try_divide(gain, sum(gain) OVER (PARTITION BY label_no)), 0) AS importance",
            )
        )
