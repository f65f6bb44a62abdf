"""Predefined queries, each applying one corpus operator to a full table in ``data_dir``.

Large outputs are returned as digests so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.bpe import Tokenizer, encode_documents
from labelflow.llm.corpus import create_literal_table, read_corpus_table
from labelflow.llm.decontamination import find_contamination
from labelflow.llm.exact_dedup import find_exact_duplicates
from labelflow.llm.expressions import total_span_length
from labelflow.llm.language_id import LanguageModel, identify_languages
from labelflow.llm.licences import LicenceModel, scan_licences
from labelflow.llm.pii import replace_pii
from labelflow.llm.sharding import shard_documents
from labelflow.llm.simhash import find_near_duplicates
from labelflow.llm.substring_dedup import remove_repeats
from labelflow.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules

# Spark redacts settings with "secret" in their name from its logs. The default key is for testing only.
SURROGATE_KEY_SETTING = "spark.labelflow.surrogate.secret"
TRIAL_SURROGATE_KEY = "labelflow-trial"
N_SHARDS = 40
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the key from the session config."""
    return replace_pii(
        _read_documents(spark, data_dir),
        spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component (Hamming distance <= 4)."""
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences with a classifier that samples negative examples from the corpus."""
    docs = _read_documents(spark, data_dir)
    return scan_licences(docs, LicenceModel.fit(spark, background=docs))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings, returning each document's removal counts and a digest of the remaining text."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir),
        Tokenizer.from_file(),
        packed=True,
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document is kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("normalized", 256).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard."""
    return shard_documents(_read_documents(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = create_literal_table(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(pages.select("page_id", "url"), rules).drop("url")
