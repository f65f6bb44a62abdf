"""K-nearest-neighbour classification of messages by per-label majority vote."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import array_literal
from labelflow.models.arrays import (
    from_digit_matrix,
    list_parent_indices,
    to_digit_matrix,
)
from labelflow.models.neighbours import VECTOR_COLUMNS, NeighbourSearch
from labelflow.operators.features import BlockWeights, with_tfidf
from labelflow.operators.vocabulary import Vocabulary
from labelflow.sources.storage import checkpoint

NEIGHBOUR_COUNTS = (5, 2)
# Recall must be high: a prediction is correct across all labels only if nearly all its true neighbours are found.
SCORING_RECALL = 0.97
CANDIDATE_KEY = "struct(id, label_values, monotonically_increasing_id() AS row)"


def build_candidates(
    documents: DataFrame, vocabulary: Vocabulary, use_idf: bool = True
) -> DataFrame:
    """Build neighbour candidates from training rows. Ties break by id, then labels; duplicates each get a vote."""
    return with_tfidf(documents, vocabulary, use_idf).selectExpr(
        f"{CANDIDATE_KEY} AS candidate", *VECTOR_COLUMNS
    )


def predict_by_majority_vote(
    neighbours: DataFrame, k_values: Sequence[int], n_labels: int
) -> DataFrame:
    """Return the ``predicted`` digits and the farthest neighbour's squared distance per query, weighting and ``k``.

    Each label takes the most frequent value among the ``k`` nearest neighbours. Ties go to the smallest value.
    """

    @F.arrow_udf("string")
    def majority_vote(neighbour_labels: pa.Array) -> pa.Array:
        digits = to_digit_matrix(neighbour_labels.flatten(), n_labels)
        bins = (
            list_parent_indices(neighbour_labels)[:, None] * n_labels
            + np.arange(n_labels)
        ) * 10 + digits
        votes = np.bincount(
            bins.ravel(), minlength=len(neighbour_labels) * n_labels * 10
        )
        return from_digit_matrix(votes.reshape(-1, n_labels, 10).argmax(axis=2))

    return (
        neighbours.withColumn(
            "k", F.explode(array_literal(sorted(set(k_values)), "int"))
        )
        .filter("neighbour_no <= k")
        .groupBy("query", "weighting", "k")
        .agg(
            majority_vote(F.expr("collect_list(candidate.label_values)")).alias(
                "predicted"
            ),
            F.expr("max(sq_distance) AS sq_distance"),
        )
    )


@dataclass
class KnnModel:
    """A fitted k-NN classifier. ``table`` comes from ``build_candidates`` and is never collected to the driver."""

    table: DataFrame
    n_labels: int
    k: int
    block_weights: BlockWeights
    n_rows: int
    idf: list[float] | None = None

    @cached_property
    def _search(self) -> NeighbourSearch:
        return NeighbourSearch(self.table, self.k, [self.block_weights], idf=self.idf)

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Replace the vector columns with ``predicted``, one digit per label. Equal vectors get equal predictions."""
        queries = checkpoint(
            vectors.withColumn("_asker", F.monotonically_increasing_id())
        )
        neighbours = self._search.approximate(
            queries.selectExpr("_asker AS query", *VECTOR_COLUMNS), SCORING_RECALL
        )
        predictions = predict_by_majority_vote(
            neighbours, [self.k], self.n_labels
        ).selectExpr("query AS _asker", "predicted")
        return (
            queries.drop(*VECTOR_COLUMNS)
            .join(predictions, "_asker", "left")
            .drop("_asker")
        )
