"""A context-aware part-of-speech tagger, trained on annotated sentences.

It is a second-order hidden Markov model based on Brants, "TnT" (2000). Training only needs counts, which Spark
aggregates over all sentences: state trigrams, tags per word, and tags per suffix for out-of-vocabulary words.
The counts are stored in tables without pruning. The most frequent words get their own lexicalised states,
because words such as "of" and "before" share a tag but follow different words.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions import english
from labelflow.functions.columns import (
    array_literal,
    with_pushdown_barrier,
    build_hash_lookup,
)
from labelflow.operators.lexicon import VERB_TAGS
from labelflow.operators.lookup import HEAD_ENTRIES, Lookup
from labelflow.session import broadcast
from labelflow.sources.storage import checkpoint
from labelflow.sources.versions import VersionStore

MAX_SUFFIX_LENGTH = 4
# State trigrams are stored in a dense array; these two limits keep it below 64 MB.
MAX_TAGS = 200
WORD_STATES = 50
# Smoothing weights (pseudo-counts) of the backoff distribution for tags, suffixes and words.
TAG_PRIOR, ENDING_PRIOR, WORD_PRIOR = 8, 5, 0.5
# Viterbi decoding considers only this many of the most likely tags per word.
TAGS_PER_WORD = 5
# Padding tag that marks the start and end of each sentence.
SENTENCE_BOUNDARY = ""


def filter_valid_sentences(annotated: DataFrame) -> DataFrame:
    """Keep the rows whose ``tokens`` and ``tags`` are non-empty, equal in length and free of nulls."""
    return annotated.filter(
        "size(tokens) > 0 AND size(tokens) = size(tags) AND forall(tokens || tags, x -> x IS NOT NULL)"
    )


def _suffix_features(word: Column) -> Column:
    return F.array_distinct(
        F.array(
            *(
                F.concat(F.lit("-"), F.right(word, F.lit(n)))
                for n in range(MAX_SUFFIX_LENGTH + 1)
            )
        )
    )


def _word_feature(word: Column) -> Column:
    return F.concat(F.lit("="), word)


def _smooth_counts(
    counts: np.ndarray, prior: np.ndarray | float, prior_weight: float
) -> np.ndarray:
    return (counts + prior_weight * prior) / (
        counts.sum(-1, keepdims=True) + prior_weight
    )


def _merge_tag_counts(tails: pa.MapArray) -> dict[str, list]:
    """Merge a map column into one dict of tag counts per feature, reading its flat Arrow arrays directly."""
    non_null = tails.drop_null()
    if not len(non_null.keys):
        return {}
    counts = list(
        zip(non_null.items.keys.to_pylist(), non_null.items.items.to_numpy().tolist())
    )
    spans = pairwise(non_null.items.offsets.to_numpy().tolist())
    return {
        feature: counts[start:stop]
        for feature, (start, stop) in zip(non_null.keys.to_pylist(), spans)
    }


class _Decoder:
    """Decodes the most likely tag sequence for each sentence, inside a task."""

    def __init__(self, tags: list[str], trigram_counts: list, head: Mapping[str, list]):
        self.tags = tags
        self._number = {tag: i for i, tag in enumerate(tags)}
        self._head = head
        word_states = {
            state for trigram, _ in trigram_counts for state in trigram if state.word
        }
        states = [(tag, None) for tag in tags] + sorted(word_states)
        self._state = {tuple(state): i for i, state in enumerate(states)}
        self._tag_of = np.array([self._number[tag] for tag, _ in states])
        counts = np.zeros((len(states),) * 3, np.float32)
        for trigram, n in trigram_counts:
            counts[tuple(map(self._state.get, trigram))] = n
        unigram_probs = _smooth_counts(counts.sum((0, 1)), 1 / len(states), 1)
        self._prior = np.bincount(self._tag_of, unigram_probs)
        self._steps = np.log(
            _smooth_counts(
                counts,
                _smooth_counts(counts.sum(0), unigram_probs, TAG_PRIOR),
                TAG_PRIOR,
            )
            / unigram_probs
        )

    def _chances(
        self, feature: str, tail: Mapping[str, list], cache: dict
    ) -> np.ndarray:
        """Return the tag probabilities for a word or suffix feature, smoothed with the next shorter suffix."""
        if feature not in cache:
            is_word, text = feature[0] == "=", feature[1:]
            backoff = f"-{text[-MAX_SUFFIX_LENGTH:] if is_word else text[1:]}"
            probs = (
                self._prior if feature == "-" else self._chances(backoff, tail, cache)
            )
            if observed := self._head.get(feature) or tail.get(feature):
                counts = np.bincount(
                    [self._number[tag] for tag, _ in observed],
                    [n for _, n in observed],
                    len(self.tags),
                )
                probs = _smooth_counts(
                    counts, probs, WORD_PRIOR if is_word else ENDING_PRIOR
                )
            cache[feature] = probs
        return cache[feature]

    def tag(self, sentences: pa.ListArray, tail: Mapping[str, list]) -> pa.ListArray:
        """Tag a batch with the Viterbi algorithm, vectorised across sentences."""
        words = sentences.flatten().dictionary_encode()
        cache = {}
        probs = np.array(
            [
                self._prior,
                *(
                    self._chances(f"={word}", tail, cache)
                    for word in words.dictionary.to_pylist()
                ),
            ]
        )
        candidates = (
            1 + np.argsort(-probs[:, 1:], axis=1, kind="stable")[:, :TAGS_PER_WORD]
        )
        candidates[0] = 0
        emissions = np.log(
            np.take_along_axis(probs / self._prior, candidates, axis=1)
        ).astype(np.float32)
        for (tag, word), state in self._state.items():
            if word and (row := words.dictionary.index(word).as_py() + 1):
                candidates[row, candidates[row] == self._number[tag]] = state

        # Pad each sentence with the boundary token (word 0): two before it and one after it.
        lengths = sentences.value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        padded = np.insert(words.indices.to_numpy() + 1, np.repeat(offsets, 3)[1:-2], 0)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first] + 3 * longest_first + 2
        lengths = lengths[longest_first]
        # Sentences are the last axis, so that every operation is vectorised across them.
        scores = np.zeros((*candidates.shape[1:] * 2, len(starts)), np.float32)
        backtrace = []
        states = candidates.T.copy()
        emissions = emissions.T.copy()
        n_states = len(self._steps)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1), "right")
        ):
            pos = starts[:n_active] + step
            first, second, third = (
                states.take(padded[pos - lag], axis=1) for lag in (2, 1, 0)
            )
            path_scores = self._steps.take(
                first[:, None, None] * n_states**2
                + (second[:, None] * n_states + third)
            )
            path_scores += scores[:, :, None, :n_active]
            best_scores = path_scores.max(0)
            precedence = np.arange(len(path_scores), 0, -1, np.int8)[
                :, None, None, None
            ]
            backpointers = len(path_scores) - (
                (path_scores == best_scores) * precedence
            ).max(0)
            scores = best_scores + emissions.take(padded[pos], axis=1)
            backtrace.append((pos, backpointers, scores[:, 0].argmax(0)))

        best_path = np.zeros(len(padded), np.intp)
        for pos, backpointers, best_last in reversed(backtrace):
            best_path[pos - 1] = np.where(
                padded[pos] == 0, best_last, best_path[pos - 1]
            )
            best_path[pos - 2] = backpointers[
                best_path[pos - 1], best_path[pos], np.arange(len(pos))
            ]
        tags = pa.array(self.tags).take(
            self._tag_of[candidates[padded, best_path][padded > 0]]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tags)


@dataclass(frozen=True)
class Tagger:
    """A trained tagger. ``triples`` holds state trigram counts; ``evidence`` holds tag counts per word and suffix."""

    triples: DataFrame
    evidence: DataFrame
    head_entries: int = HEAD_ENTRIES

    @classmethod
    def fit(cls, annotated: DataFrame, word_tags: DataFrame) -> "Tagger":
        """Train on the valid sentences, lower-cased. Each ``(token, tag)`` in ``word_tags`` adds one observation."""
        pairs = "zip_with(tags, tokens, (tag, token) -> (tag AS tag, lower(token) AS word)) AS pairs"
        sentences = filter_valid_sentences(annotated).selectExpr(pairs)
        lexicon_pairs = word_tags.selectExpr("tag", "lower(token) AS word")
        counts = checkpoint(
            sentences.selectExpr("inline(pairs)")
            .union(lexicon_pairs)
            .groupBy("word", "tag")
            .count()
        )
        top_pairs = (
            counts.orderBy(F.desc("count"), "word", "tag")
            .select("tag", "word")
            .take(WORD_STATES)
        )
        word_states = array_literal(
            [pair.asDict() for pair in top_pairs], "struct<tag: string, word: string>"
        )
        null_word = F.lit(None).cast("string")
        boundary = F.array(
            F.struct(F.lit(SENTENCE_BOUNDARY).alias("tag"), null_word.alias("word"))
        )
        states = F.transform(
            "pairs",
            lambda pair: F.when(F.array_contains(word_states, pair), pair).otherwise(
                pair.withField("word", null_word)
            ),
        )
        trigrams = sentences.select(
            F.concat(boundary, boundary, states, boundary).alias("padded")
        ).selectExpr(
            "explode(transform(sequence(1, size(padded) - 2), at -> slice(padded, at, 3))) AS triple"
        )
        # Count each distinct word once per suffix, because unseen words resemble rare words more than frequent ones.
        top_tags = counts.groupBy("word").agg(
            F.expr("min_by(tag, (-count, tag)) AS tag")
        )
        feature_counts = (
            top_tags.select(
                F.explode(_suffix_features(F.col("word"))).alias("cue"), "tag"
            )
            .groupBy("cue", "tag")
            .count()
            .union(counts.select(_word_feature(F.col("word")), "tag", "count"))
            .groupBy("cue")
            .agg(
                F.expr("map_from_entries(collect_list((tag, count))) AS counts"),
                F.sum("count").alias("n"),
            )
        )
        return cls(
            checkpoint(trigrams.groupBy("triple").count()), checkpoint(feature_counts)
        )

    def tables(self) -> dict[str, DataFrame]:
        return {"tag_triples": self.triples, "tag_evidence": self.evidence}

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Tagger":
        return cls(tables["tag_triples"], tables["tag_evidence"])

    def save(self, path: str) -> None:
        """Save the tagger. The previous version is replaced only after the write completes."""
        VersionStore(self.triples.sparkSession, path).write_tables(self.tables())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        return cls.from_tables(VersionStore(spark, path).read_tables())

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.evidence, self.head_entries)

    @cached_property
    def _is_settled(self) -> Callable[[Column], Column]:
        """True for words that are in the lookup head along with all their suffixes. This covers most tokens."""
        head = self._lookup.head
        words = (
            feature[1:]
            for feature in head
            if feature and feature[0] == "=" and "-" in head
        )
        covered = (
            word
            for word in words
            if all(f"-{word[-n:]}" in head for n in range(1, MAX_SUFFIX_LENGTH + 1))
        )
        return build_hash_lookup(dict.fromkeys(covered, True), "boolean")

    @cached_property
    def _decoder(self) -> Broadcast:
        distinct_tags = (
            self.evidence.selectExpr("explode(map_keys(counts))")
            .distinct()
            .take(MAX_TAGS + 1)
        )
        if len(distinct_tags) > MAX_TAGS:
            raise ValueError(f"A tagger can have at most {MAX_TAGS} different tags")
        tags = [
            SENTENCE_BOUNDARY,
            *(
                sorted({tag for tag, in distinct_tags} - {SENTENCE_BOUNDARY})
                or [english.UNKNOWN_TAG]
            ),
        ]
        return broadcast(
            self.triples.sparkSession,
            _Decoder(tags, self.triples.collect(), self._lookup.head),
        )

    def with_tags(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the tags for ``input_col``, which holds a lower-case token array per sentence."""
        decoder = self._decoder

        @F.arrow_udf("array<array<string>>")
        def predict_tags(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, tails in batches:
                offsets = np.append(0, np.cumsum(texts.value_lengths())).astype(
                    np.int32
                )
                yield pa.ListArray.from_arrays(
                    offsets,
                    decoder.value.tag(texts.flatten(), _merge_tag_counts(tails)),
                )

        tail_words = F.filter(
            F.flatten(input_col), lambda word: self._is_settled(word).isNull()
        )
        features = F.transform(
            tail_words,
            lambda word: F.array_append(_suffix_features(word), _word_feature(word)),
        )
        df = self._lookup.with_tail(df, F.flatten(features))
        return df.withColumn(
            output_col, with_pushdown_barrier(predict_tags(input_col, "_tail"))
        ).drop("_tail")

    def with_starting_verb(self, df: DataFrame) -> DataFrame:
        """Add the tokenised ``sentences`` of ``message``, their ``leading_tags``, and ``starting_verb``."""
        df = df.withColumn(
            "sentences", with_pushdown_barrier(english.tokenise_sentences("message"))
        )
        leading_tags = "array_compact(transform(_tags, tags -> get(tags, 0)))"
        return self.with_tags(df, "sentences", "_tags").selectExpr(
            "* EXCEPT (_tags)",
            f"{leading_tags} AS leading_tags",
            f"arrays_overlap({leading_tags}, array{VERB_TAGS}) AS starting_verb",
        )

    def judge(self, annotated: DataFrame) -> DataFrame:
        """Tag the valid sentences and return ``token_no``, ``token``, ``truth`` and ``prediction`` for each token."""
        lowercased = filter_valid_sentences(annotated).selectExpr(
            "*", "array(transform(tokens, t -> lower(t))) AS _lowered"
        )
        per_token = (
            "transform(tokens, (token, at) -> (at, token, tags[at], _tags[0][at]))"
        )
        return (
            self.with_tags(lowercased, "_lowered", "_tags")
            .selectExpr(
                "*", f"inline({per_token}) AS (token_no, token, truth, prediction)"
            )
            .drop("tokens", "tags", "_lowered", "_tags")
        )
