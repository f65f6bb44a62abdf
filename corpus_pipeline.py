"""Corpus pipeline: language identification, exact and near deduplication, decontamination and tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return a subset of their input rows with every column unchanged. Each handles nulls in any column,
duplicate rows and empty input, and can run independently of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from labelflow.llm.bpe import Tokenizer, encode_documents
from labelflow.llm.corpus import read_corpus_table, materialise
from labelflow.llm.decontamination import drop_contaminated
from labelflow.llm.exact_dedup import drop_exact_duplicates
from labelflow.llm.language_id import LanguageModel, filter_by_language_score
from labelflow.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on rows with a ``lang``, then drop texts that are null, have no letters or score too low."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, with the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from the benchmark, or an entire shorter benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, text)`` per row, with text decoded from the ids. Null counts as empty."""
    return encode_documents(docs, Tokenizer.from_file(), round_trip=True)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
