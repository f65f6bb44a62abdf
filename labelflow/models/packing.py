"""Compact encoding of L2-normalised TF-IDF vectors, for shuffles that replicate each row many times.

Weights can be rebuilt from small integer term counts and the IDF, so each term needs a byte instead of a double.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import with_pushdown_barrier
from labelflow.models.arrays import SparseRows, find_runs


def pack_weights(df: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Encode ``weights`` as term ``counts``.

    A row keeps its ``weights`` instead if they are not proportional to small integer multiples of ``idf``.
    """
    idf_values = np.asarray(idf, float)

    @F.arrow_udf("array<tinyint>")
    def recover_term_counts(feature_nos: pa.Array, weights: pa.Array) -> pa.Array:
        n_rows, row, feature, weight = SparseRows.of(feature_nos, weights)
        ratios, (starts, lengths) = weight / idf_values[feature], find_runs(row)
        min_ratios = np.minimum.reduceat(ratios, starts).repeat(lengths)
        ratios = np.divide(
            ratios, min_ratios, out=np.zeros_like(ratios), where=min_ratios > 0
        )
        counts = np.rint(ratios).clip(1, 127).astype(np.int8)
        is_lossy = np.bincount(row[abs(ratios - counts) > 1e-13], minlength=n_rows) > 0
        offsets = row.searchsorted(np.arange(n_rows + 1)).astype(np.int32)
        return pc.if_else(is_lossy, None, pa.ListArray.from_arrays(offsets, counts))

    return df.withColumn(
        "counts", with_pushdown_barrier(recover_term_counts("feature_nos", "weights"))
    ).selectExpr(
        "* EXCEPT (feature_nos, weights)",
        f"cast(feature_nos AS array<{'smallint' if len(idf) <= 1 << 15 else 'int'}>) AS feature_nos",
        "if(counts IS NULL, weights, NULL) AS weights",
    )


def unpack_weights(table: pa.Table, idf: Sequence[float]) -> pa.Table:
    """Decode the output of ``pack_weights`` inside a task. Row order is not preserved."""
    unpacked = table.filter(table["counts"].is_null())
    packed = table.filter(table["counts"].is_valid())
    _, row, feature, counts = SparseRows.of(packed["feature_nos"], packed["counts"])
    weights = counts * np.asarray(idf, float)[feature]
    weights /= np.sqrt(np.bincount(row, weights * weights))[row]
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(packed["counts"]).to_numpy())
    ).astype(np.int32)
    field = table.schema.field("weights")
    restored = pa.ListArray.from_arrays(offsets, weights, field.type)
    packed = packed.set_column(table.schema.get_field_index("weights"), field, restored)
    return pa.concat_tables([unpacked, packed]).drop_columns("counts")
