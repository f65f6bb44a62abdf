"""Compute term statistics and fit vocabularies.

A document is any row with a ``tokens`` array, regardless of which tokeniser produced it.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.functions.columns import array_literal
from labelflow.operators.skew import top_per_group
from labelflow.sources.storage import checkpoint
from labelflow.sources.tables import create_local_dataframe

# The vocabulary is broadcast to every task, so its size is capped.
MAX_VOCABULARY_TERMS = 250_000
# Bytes of tokens a task buffers before counting. A larger buffer emits fewer partial counts.
BYTES_PER_COUNT = 8 << 20
VOCABULARY_SCHEMA = (
    "term string, term_index int, term_count bigint, doc_freq bigint, n_documents bigint, "
    "idf double"
)


@dataclass(frozen=True)
class VocabularyParams:
    """Parameters for selecting the most frequent terms found in at most ``max_df_pct`` percent of documents.

    Ties are broken by code-point order.
    """

    max_ngram: int = 2
    max_df_pct: int = 25
    max_terms: int = 5000

    def __post_init__(self):
        if self.max_ngram < 1 or not 0 < self.max_df_pct <= 100:
            raise ValueError(
                "max_ngram must be at least 1, and max_df_pct from 1 to 100"
            )
        if not 0 < self.max_terms <= MAX_VOCABULARY_TERMS:
            raise ValueError(f"max_terms must be from 1 to {MAX_VOCABULARY_TERMS}")

    def max_doc_freq(self, n_documents: int) -> int:
        return self.max_df_pct * n_documents // 100


DEFAULT_VOCABULARY_PARAMS = VocabularyParams()


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms in code-point order, with their statistics from the training corpus."""

    terms: tuple[str, ...]
    term_counts: tuple[int, ...]
    doc_freqs: tuple[int, ...]
    n_documents: int

    @classmethod
    def of(cls, statistics: Iterable[Sequence], n_documents: int) -> "Vocabulary":
        """Build a vocabulary from ``(term, term_count, doc_freq)`` rows in any order."""
        terms, term_counts, doc_freqs = list(zip(*sorted(statistics))) or ((), (), ())
        return cls(terms, term_counts, doc_freqs, n_documents)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Vocabulary":
        rows = table.select("term", "term_count", "doc_freq", "n_documents").collect()
        return cls.of([row[:3] for row in rows], rows[0].n_documents if rows else 0)

    def to_table(self, spark: SparkSession) -> DataFrame:
        statistics = zip(self.terms, self.term_counts, self.doc_freqs, self.idf)
        rows = [
            (term, index, term_count, doc_freq, self.n_documents, idf)
            for index, (term, term_count, doc_freq, idf) in enumerate(statistics)
        ]
        return create_local_dataframe(spark, rows, VOCABULARY_SCHEMA)

    @property
    def idf(self) -> list[float]:
        """The smoothed inverse document frequency of each term, never below 1."""
        return [
            math.log((1 + self.n_documents) / (1 + doc_freq)) + 1
            for doc_freq in self.doc_freqs
        ]

    def factors(self, use_idf: bool) -> list[float]:
        """Return the weight for each term's count: its IDF if ``use_idf`` is set, otherwise 1."""
        return self.idf if use_idf else [1.0] * len(self)

    @property
    def max_ngram(self) -> int:
        return 1 + max((term.count(" ") for term in self.terms), default=0)

    def __len__(self) -> int:
        return len(self.terms)


def term_occurrences(
    documents: DataFrame, max_ngram: int, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``term`` occurrence, plus one flagged ``is_document`` per document containing it."""
    return (
        documents.select(*keep_columns, text.terms("tokens", max_ngram).alias("terms"))
        .selectExpr(
            *keep_columns,
            "size(terms) AS n",
            "posexplode(terms || array_distinct(terms))",
        )
        .selectExpr(*keep_columns, "col AS term", "pos >= n AS is_document")
    )


def count_occurrences(
    occurrences: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    return occurrences.groupBy(*group_columns, "term").agg(
        F.expr("count_if(NOT is_document) AS term_count"),
        F.expr("count_if(is_document) AS doc_freq"),
    )


def extract_batch_terms(
    documents: pa.ListArray, max_ngram: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and text of every n-gram. This is the Arrow equivalent of ``text.terms``."""
    tokens = documents.flatten()
    row_ids = np.arange(len(documents)).repeat(
        documents.value_lengths().fill_null(0).to_numpy()
    )
    term_row_ids = [row_ids]
    terms = [tokens]
    sep = pa.scalar(" ", tokens.type)
    for offset in range(1, max_ngram):
        starts = np.flatnonzero(row_ids[offset:] == row_ids[:-offset])
        term_row_ids.append(row_ids[starts])
        terms.append(
            pc.binary_join_element_wise(
                *(tokens.take(starts + i) for i in range(offset + 1)), sep
            )
        )
    return np.concatenate(term_row_ids), pa.concat_arrays(terms)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their combined size reaches ``BYTES_PER_COUNT``."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_COUNT:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _partial_statistics(
    documents: DataFrame, max_ngram: int, group_columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate ``term_statistics`` per batch, so Spark sums partial counts instead of single occurrences."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            row_ids, terms = extract_batch_terms(batch["tokens"], max_ngram)
            terms = terms.dictionary_encode("encode")
            group_ids = np.zeros(len(batch), np.int64)
            for name in group_columns:
                codes = batch[name].dictionary_encode("encode").indices.to_numpy()
                group_ids = np.unique(
                    group_ids * len(batch) + codes, return_inverse=True
                )[1]
            occurrences = np.sort(
                (group_ids[row_ids] * len(terms.dictionary) + terms.indices.to_numpy())
                * len(batch)
                + row_ids
            )
            keys, row_ids = np.divmod(occurrences, len(batch))
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            columns = {
                name: batch[name].take(row_ids[starts]) for name in group_columns
            }
            columns["term"] = terms.dictionary.take(
                keys[starts] % len(terms.dictionary)
            )
            columns["term_count"] = np.diff(starts, append=len(keys))
            columns["doc_freq"] = np.add.reduceat(
                np.diff(occurrences, prepend=-1) > 0, starts, dtype=np.int64
            )
            yield pa.record_batch(columns)

    schema = documents.selectExpr(
        *group_columns, "string(NULL) AS term", "0L AS term_count", "0L AS doc_freq"
    ).schema
    return documents.select(*group_columns, "tokens").mapInArrow(count_terms, schema)


def term_statistics(
    documents: DataFrame, max_ngram: int = 2, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's count and document frequency with a single shuffle of pre-aggregated counts."""
    sum_exprs = [
        F.expr(f"nvl(sum({name}), 0) AS {name}") for name in ("term_count", "doc_freq")
    ]
    return (
        _partial_statistics(documents, max_ngram, group_columns)
        .groupBy(*group_columns, "term")
        .agg(*sum_exprs)
    )


def select_top_terms(
    statistics: DataFrame, params: VocabularyParams, n_documents: int
) -> Vocabulary:
    candidates = statistics.filter(f"doc_freq <= {params.max_doc_freq(n_documents)}")
    top_terms = candidates.orderBy(F.desc("term_count"), "term").take(params.max_terms)
    return Vocabulary.of(top_terms, n_documents)


def fit_vocabulary(
    documents: DataFrame, params: VocabularyParams = DEFAULT_VOCABULARY_PARAMS
) -> Vocabulary:
    return select_top_terms(
        term_statistics(documents, params.max_ngram), params, documents.count()
    )


def find_terms_above_max_df(
    documents: DataFrame, max_df_pcts: Sequence[int], max_ngram: int = 2
) -> DataFrame:
    """Return the terms above each document frequency threshold (in percent), with the number of terms kept.

    Terms that exceed no threshold are aggregated into one row, so the window covers only the few common terms.
    """
    n_documents = documents.count()
    is_common = f"100 * doc_freq > {min(max_df_pcts) * n_documents}"
    return (
        term_statistics(documents, max_ngram)
        .groupBy(F.expr(f"if({is_common}, term, NULL) AS term"))
        .agg(F.expr("max(doc_freq) AS doc_freq"), F.expr("count(*) AS n_terms"))
        .withColumn("max_df_pct", F.explode(array_literal(max_df_pcts, "int")))
        .selectExpr("*", f"100 * doc_freq > max_df_pct * {n_documents}L AS is_dropped")
        .selectExpr(
            "*",
            "sum(if(is_dropped, 0, n_terms)) OVER (PARTITION BY max_df_pct) AS n_kept",
        )
        .filter("is_dropped")
        .selectExpr(
            "max_df_pct", "term", "doc_freq", f"{n_documents}L AS n_documents", "n_kept"
        )
    )


def fold_sizes(documents: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty fold."""
    return dict(sorted(documents.groupBy("fold").count().collect()))


def fold_vocabulary_table(
    documents: DataFrame,
    param_grid: Sequence[VocabularyParams],
    fold_counts: Mapping[int, int],
) -> DataFrame:
    """Build the out-of-fold vocabulary for each parameter set (``rule_no``) and each fold in ``fold_counts``.

    The documents are scanned once: each fold's statistics are the totals excluding its own counts.
    """
    n_documents = {
        fold: sum(fold_counts.values()) - size for fold, size in fold_counts.items()
    }
    statistics = checkpoint(
        _partial_statistics(
            documents, max(params.max_ngram for params in param_grid), ["fold"]
        )
        .groupBy("term")
        .agg(
            F.expr("regexp_count(term, ' ') + 1 AS ngram"),
            F.expr(
                f"{_out_of_fold_counts_sql(fold_counts, 'term_count')} AS term_counts"
            ),
            F.expr(f"{_out_of_fold_counts_sql(fold_counts, 'doc_freq')} AS doc_freqs"),
        )
    )
    fit_configs = [
        {
            "rule_no": params_index,
            "fold": fold,
            "at": fold_index,
            "n_documents": n_documents[fold],
            "max_doc_freq": params.max_doc_freq(n_documents[fold]),
            "max_ngram": params.max_ngram,
            "max_terms": params.max_terms,
            "min_count": min_count,
        }
        for params_index, params in enumerate(param_grid)
        for min_count in [
            _compute_pruning_threshold(statistics, params, min(n_documents.values()))
        ]
        for fold_index, fold in enumerate(fold_counts)
    ]
    config_schema = (
        "struct<rule_no: int, fold: int, at: int, n_documents: bigint, max_doc_freq: bigint, "
        "max_ngram: int, max_terms: int, min_count: bigint>"
    )
    candidates = (
        statistics.filter(
            f"array_max(term_counts) >= {min(config['min_count'] for config in fit_configs)}"
        )
        .select("*", F.inline(array_literal(fit_configs, config_schema)))
        .selectExpr("*", "term_counts[at] AS term_count", "doc_freqs[at] AS doc_freq")
        .filter(
            "term_count >= min_count AND doc_freq <= max_doc_freq AND ngram <= max_ngram"
        )
        .select(
            "rule_no",
            "fold",
            "term",
            "term_count",
            "doc_freq",
            "n_documents",
            "max_terms",
        )
    )
    order = [F.desc("term_count"), "term"]
    return top_per_group(
        candidates, ["rule_no", "fold"], order, "max_terms"
    ).selectExpr(
        "* EXCEPT (max_terms)", "ln((1 + n_documents) / (1 + doc_freq)) + 1 AS idf"
    )


def _out_of_fold_counts_sql(folds: Iterable[int], count_column: str) -> str:
    return f"array({', '.join(f'sum(if(fold <> {fold}, {count_column}, 0))' for fold in folds)})"


def _compute_pruning_threshold(
    statistics: DataFrame, params: VocabularyParams, min_documents: int
) -> int:
    """Return a lower bound on the counts of terms selected in any fold, so rarer terms can skip ranking."""
    always_eligible = statistics.filter(
        f"ngram <= {params.max_ngram} AND array_max(doc_freqs) <= {params.max_doc_freq(min_documents)}"
    )
    sorted_counts = always_eligible.selectExpr("array_min(term_counts) AS n").orderBy(
        F.desc("n")
    )
    n_terms, min_count = (
        sorted_counts.limit(params.max_terms).selectExpr("count(*)", "min(n)").first()
    )
    return max(min_count, 1) if n_terms == params.max_terms else 1


def fit_fold_vocabularies(
    documents: DataFrame,
    param_grid: Sequence[VocabularyParams],
    fold_counts: Mapping[int, int],
) -> dict[tuple[VocabularyParams, int], Vocabulary]:
    """Collect ``fold_vocabulary_table`` into vocabularies keyed by parameter set and held-out fold."""
    table = (
        fold_vocabulary_table(documents, param_grid, fold_counts)
        .drop("n_documents", "idf")
        .toArrow()
    )
    statistics = defaultdict(list)
    for params_index, fold, *entry in zip(*table.to_pydict().values()):
        statistics[params_index, fold].append(entry)
    return {
        (params, fold): Vocabulary.of(
            statistics[params_index, fold], sum(fold_counts.values()) - size
        )
        for params_index, params in enumerate(param_grid)
        for fold, size in fold_counts.items()
    }
