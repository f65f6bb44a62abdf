"""Sparse vector readers for the tasks that train and apply trees.

These tasks already hold Arrow batches, where one hash lookup handles a whole column of terms. This is much
cheaper than the higher-order array functions in ``operators.features`` and gives bit-identical weights.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.models.arrays import ArrowColumn, SparseRows
from labelflow.operators.features import DEFAULT_WEIGHTS
from labelflow.operators.vocabulary import Vocabulary, extract_batch_terms


class VectorSource(NamedTuple):
    """The input ``columns`` that a task needs and the ``read`` function that converts them to sparse vectors."""

    columns: tuple[str, str]
    read: Callable[[ArrowColumn, ArrowColumn], SparseRows]


STORED_VECTORS = VectorSource(("feature_nos", "weights"), SparseRows.of)


def term_counts(vocabulary: Vocabulary) -> VectorSource:
    """Return a source that converts analysed rows to term counts, followed by the verb flag."""
    vocab_terms = pa.array(vocabulary.terms, pa.string())
    max_ngram = vocabulary.max_ngram

    def read(tokens: ArrowColumn, starting_verb: ArrowColumn) -> SparseRows:
        verb_rows = np.flatnonzero(
            starting_verb.fill_null(False).to_numpy(zero_copy_only=False)
        )
        keys = [verb_rows << 32 | len(vocab_terms)]
        n_rows = 0
        for chunk in tokens.chunks if isinstance(tokens, pa.ChunkedArray) else [tokens]:
            row, terms = extract_batch_terms(chunk, max_ngram)
            feature = pc.index_in(terms, vocab_terms).fill_null(-1).to_numpy()
            keys.append(((row + n_rows) << 32 | feature)[feature >= 0])
            n_rows += len(chunk)
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        feature = key.astype(np.int32)
        return SparseRows(
            n_rows,
            key >> 32,
            feature,
            np.where(feature < len(vocab_terms), count, DEFAULT_WEIGHTS.verb),
        )

    return VectorSource(("tokens", "starting_verb"), read)


def term_weights(vocabulary: Vocabulary, use_idf: bool = True) -> VectorSource:
    """Return a source that converts analysed rows to the same vectors as ``with_features``."""
    count_source = term_counts(vocabulary)
    factors = np.array([*vocabulary.factors(use_idf), 1.0])

    def read(tokens: ArrowColumn, starting_verb: ArrowColumn) -> SparseRows:
        return count_source.read(tokens, starting_verb).scaled(factors)

    return VectorSource(count_source.columns, read)


def with_vectors(df: DataFrame, source: VectorSource) -> DataFrame:
    """Replace the ``source`` columns with ``feature_nos`` and ``weights``, for rows that many tasks will read."""

    @F.arrow_udf("struct<feature_nos: array<int>, weights: array<double>>")
    def to_vector_struct(first_col: pa.Array, second_col: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            source.read(first_col, second_col).to_lists(), STORED_VECTORS.columns
        )

    vectors = df.withColumn("_vector", to_vector_struct(*source.columns)).drop(
        *source.columns
    )
    return vectors.selectExpr("* EXCEPT (_vector)", "_vector.*")
