"""Input table schemas and helpers for reading them from a folder of Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelflow.session import task_slots
from labelflow.sources.storage import file_size

# Parquet files are only reliably splittable at row group boundaries; this is a typical row group size.
BYTES_PER_SPLIT = 128 << 20

SCHEMAS = {
    "messages": "id bigint, message string, original string, genre string",
    "categories": "id bigint, categories string",
    "csv_records": (
        "record_id bigint, file_id bigint, kind string, delivered_at timestamp_ntz, csv_text string"
    ),
    "label_corrections": (
        "correction_id bigint, id bigint, categories string, corrected_at timestamp_ntz"
    ),
    "incoming": "request_id bigint, message string, sent_at timestamp_ntz",
    "past_predictions": (
        "id bigint, candidate int, fold int, genre string, truth array<int>, prediction array<int>"
    ),
    "tagged_sentences": "sentence_id bigint, tokens array<string>, tags array<string>",
    "probe_messages": "probe_id bigint, message string",
    "lemmas": "form string, lemma string",
    "word_tags": "token string, tag string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small file scan across all task slots, by ``keys`` if given, before expensive per-row work.

    The shuffle is skipped if the table already has enough files or bytes to use every slot.
    """
    spark = df.sparkSession
    n_slots = task_slots(spark)
    files = df.inputFiles()
    if not 0 < len(files) < n_slots:
        return df
    is_small = len(files) * file_size(spark, files[0]) < n_slots * BYTES_PER_SPLIT
    return df.repartition(n_slots, *keys) if is_small else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
