"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training uses all labelled text, and each task emits sparse counts per language and feature. The
model is a matrix of log-probabilities whose size is fixed by its parameters, so it is safe to broadcast.
Scoring multiplies each batch's sparse counts by that matrix, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.buffers import (
    block_slices,
    byte_view,
    decode_code_points,
    lengths_to_offsets,
)
from labelflow.models.arrays import find_runs
from labelflow.session import broadcast

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.5
BLOCK_BYTES = 1 << 20
CHARACTERS_PER_BATCH = 1 << 15
# The 32-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = 0x9E3779B1


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and everything else to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(code_points.view("U1")))
    table = np.zeros_like(code_points)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


class NgramHasher:
    """Counts n-grams of 1 to ``max_n`` characters, hashed into ``2 ** bits`` features.

    Letters are lower-cased and other characters become blanks. All-blank n-grams hash to 0 and are dropped.
    """

    def __init__(self, max_n: int, bits: int):
        self.max_n = max_n
        self.bits = bits
        self._letters = _build_letter_table()

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded-size ``(row, feature, count)`` chunks that sum to the count matrix, each sorted by row."""
        # Pad the texts so that any n-gram spanning two of them is all blanks.
        padding = pa.scalar(" " * (self.max_n - 1), texts.type)
        for block in block_slices(texts, BLOCK_BYTES):
            padded = pc.binary_join_element_wise(
                padding, padding, texts[block].fill_null("")
            )
            code_points = decode_code_points(byte_view(padded)[0])
            offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
            for start in range(0, len(code_points), CHARACTERS_PER_BATCH):
                letters = self._letters[
                    code_points[start : start + CHARACTERS_PER_BATCH + self.max_n - 1]
                ]
                lengths = np.diff(offsets.clip(start, start + CHARACTERS_PER_BATCH))
                batch_rows = np.flatnonzero(lengths)
                row, feature, count = self._count_sweep(letters, lengths[batch_rows])
                yield batch_rows[row] + block.start, feature, count

    def _count_sweep(self, letters: np.ndarray, lengths: np.ndarray):
        row_keys = np.arange(
            len(lengths),
            dtype=np.uint32 if len(lengths) << self.bits < 1 << 32 else np.int64,
        )
        row_keys = np.repeat(row_keys << self.bits, lengths)
        keys = []
        rolling_hash = np.zeros(len(row_keys), np.uint32)
        for n in range(self.max_n):
            next_letters = letters[n : n + len(row_keys)]
            rolling_hash = (
                rolling_hash[: len(next_letters)] + next_letters
            ) * np.uint32(_HASH_MULTIPLIER)
            rolling_hash ^= rolling_hash >> 15
            features = rolling_hash * np.uint32(
                pow(_HASH_MULTIPLIER, n + 2, 1 << 32)
            ) >> (32 - self.bits)
            keys.append(row_keys[: len(next_letters)] | features)
        keys = np.sort(np.concatenate(keys))
        run_starts, counts = find_runs(keys)
        rows, features = np.divmod(keys[run_starts].astype(np.int64), 1 << self.bits)
        return rows[features > 0], features[features > 0], counts[features > 0]


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row per feature and a column per language; rows of unseen features are zero."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher

    @classmethod
    def fit(
        cls, docs: DataFrame, max_n: int = 3, bits: int = 18, smoothing: float = 0.1
    ) -> "LanguageModel":
        """Train on every row where ``text`` and ``lang`` are non-null and ``lang`` is not ``und``."""
        labelled = docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        labelled = labelled.filter(F.col("lang") != UNDETERMINED)
        languages = sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        hasher = NgramHasher(max_n, bits)
        counts = _count_features(labelled, languages, hasher)
        has_examples = counts[:, 0] > 0
        languages = np.array(languages, object)[has_examples].tolist()
        counts = counts[has_examples]
        n_texts = counts[:, 0].copy()
        counts[:, 0] = 0
        is_seen = counts.any(0)
        smoothed = counts[:, is_seen] + smoothing
        log_probabilities = np.zeros((1 << bits, len(languages)), np.float32)
        log_probabilities[is_seen] = np.log(smoothed / smoothed.sum(1, keepdims=True)).T
        return cls(
            languages,
            np.log(n_texts / max(n_texts.sum(), 1)),
            log_probabilities,
            hasher,
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of each text's most likely language.

        The score is the posterior times the fraction of n-grams seen in training. Every character appears
        in n-grams of each length, so the log-likelihood is divided by ``max_n``.
        """
        log_likelihood = np.zeros((len(texts), len(self.languages)))
        n_seen, n_total = np.zeros((2, len(texts)))
        for rows, features, counts in self.hasher.counts(texts):
            row_starts, _ = find_runs(rows)
            weights = self.log_probabilities.take(features, axis=0)
            log_likelihood[rows[row_starts]] += np.add.reduceat(
                weights.T * counts, row_starts, axis=1
            ).T
            n_seen[rows[row_starts]] += np.add.reduceat(
                counts * (weights[:, 0] < 0), row_starts
            )
            n_total[rows[row_starts]] += np.add.reduceat(counts, row_starts)
        logits = log_likelihood / self.hasher.max_n + self.log_priors
        posterior = 1 / np.exp(logits - logits.max(1, keepdims=True)).sum(1)
        return logits.argmax(1), np.round(
            posterior * n_seen / np.maximum(n_total, 1), 9
        )

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column of the predicted ``lang`` and its ``score``; see ``identify_languages``."""
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        model_bc = broadcast(spark, self)

        @F.arrow_udf("struct<lang: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            lang_idx, scores = model_bc.value.score(texts)
            return pa.StructArray.from_arrays(
                [pa.array(model_bc.value.languages).take(lang_idx), scores],
                ["lang", "score"],
            )

        return F.when(
            has_letter(text), predict_language(F.make_valid_utf8(text))
        ).otherwise(undetermined)


def _count_features(
    labelled: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Return the language-by-feature count matrix. The unused feature 0 holds each language's text count."""
    hasher_bc = broadcast(labelled.sparkSession, hasher)
    n_cells = len(languages) << hasher.bits

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in batches:
            batch = batch.drop_null()
            lang_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            lang_offsets = lang_idx.astype(np.int64) << hasher_bc.value.bits
            np.add.at(totals, lang_offsets, 1)
            for rows, features, counts in hasher_bc.value.counts(batch["text"]):
                np.add.at(totals, lang_offsets[rows] + features, counts)
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    cell_totals = (
        labelled.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_cells)
    counts[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return counts.reshape(len(languages), 1 << hasher.bits)


def has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text`` only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. All rows and columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = model.predict(docs.sparkSession)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows with a language score of at least ``min_score``, unchanged.

    Null texts and texts without letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(has_letter("text"))
    return docs.filter(
        has_letter("text") & (model.predict(docs.sparkSession)["score"] >= min_score)
    )
