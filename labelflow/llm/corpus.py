"""Helpers for reading a corpus, keying its documents and joining operator results back to it.

The document key is ``doc_id`` plus a hash of the text, so results join to the correct rows even
when ids are null or duplicated. Rows that match on both are treated as duplicates.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelflow.functions.columns import array_literal
from labelflow.sources.storage import checkpoint, create_scratch_folder
from labelflow.sources.tables import table_path

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
MAX_BROADCAST_BYTES = 48 << 20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 80


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using a single SQL expression."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(records, struct_type.simpleString()))
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text_hash, text)`` to avoid name collisions with an operator's own columns."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def doc_join_condition(docs: DataFrame, attrs: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to an attribute table on the document key."""
    same_text = F.xxhash64(docs["text"].cast("string")) == attrs["text_hash"]
    return docs["doc_id"].eqNullSafe(attrs["doc_id"]) & same_text


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it is computed once and survives executor loss."""
    path = f"{create_scratch_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Measure a materialised table and add a broadcast hint if it is small; otherwise joins shuffle it.

    ``payload_bytes`` is the size of a row's strings and arrays.
    """
    total_bytes = df.agg(
        F.sum(F.coalesce(F.lit(payload_bytes), F.lit(0)) + ROW_BYTES)
    ).first()[0]
    return F.broadcast(df) if (total_bytes or 0) <= MAX_BROADCAST_BYTES else df


def join_doc_attributes(
    docs: DataFrame, attrs: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Left join the non-key columns of ``attrs``, which must have at most one row per document key, to ``docs``.

    The joined columns replace existing columns of the same name, and are null for unmatched documents.
    """
    attrs = broadcast_if_small(materialise(attrs, "facts"), payload_bytes)
    attr_cols = [c for c in attrs.columns if c not in DOC_KEY_COLUMNS]
    docs = docs.drop(*attr_cols)
    return docs.join(attrs, doc_join_condition(docs, attrs), "left").select(
        docs["*"], *(attrs[c] for c in attr_cols)
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``excluded_keys``, preserving all columns."""
    excluded_keys = broadcast_if_small(
        materialise(excluded_keys.select(DOC_KEY_COLUMNS), "unwanted")
    )
    return docs.join(
        excluded_keys, doc_join_condition(docs, excluded_keys), "left_anti"
    )


def keep_representatives(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``decisions``, deduplicated by document key."""
    key_stats = decisions.groupBy(DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.max("kept").alias("kept")
    )
    affected_keys = checkpoint(key_stats.filter("n_rows > 1 OR NOT kept"))
    unaffected_docs = exclude_documents(docs, affected_keys)
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    deduplicated_docs = (
        docs.join(duplicate_keys, doc_join_condition(docs, duplicate_keys), "left_semi")
        .groupBy("doc_id", F.xxhash64("text"))
        .agg(F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row"))
    )
    return unaffected_docs.union(deduplicated_docs.select("row.*"))
