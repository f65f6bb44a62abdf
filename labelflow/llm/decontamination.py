"""Benchmark decontamination of a training corpus, using one FM-index per training shard.

Documents are never shuffled. Each task splits its input into shards, indexes each shard's words, runs a
backward search for all benchmark phrases, locates the matches and merges them into removal spans.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm.buffers import (
    binary_array,
    byte_view,
    group_values_by_row,
    lengths_to_offsets,
    split_batches_by_bytes,
    mask_to_runs,
)
from labelflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    ROW_BYTES,
    select_keyed_text,
    materialise,
    join_doc_attributes,
    exclude_documents,
)
from labelflow.llm.expressions import (
    SPANS_TYPE,
    ascii_lower,
    total_span_length,
    remove_spans,
    let,
    merge_spans,
    utf8_bytes,
)
from labelflow.llm.fm_index import FMIndex
from labelflow.models.arrays import concat_ranges
from labelflow.session import broadcast
from labelflow.sources.storage import checkpoint

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
PHRASE_BLOCK_BYTES = 128 << 20

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Byte-level equivalent of WORD: a translation table that lower-cases word bytes and maps all others to 0.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2

_FINDINGS_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, item_ids array<string>, "
    f"word_spans {SPANS_TYPE}, byte_spans {SPANS_TYPE}"
)


def extract_benchmark_phrases(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(item_id, phrase)`` for each n-gram of ``window`` words. A shorter item is a single phrase."""
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(WORD), 0)
    phrases = let(
        words,
        lambda words: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1))),
            lambda start: F.array_join(F.slice(words, start, window), " "),
        ),
    )
    item_id = F.col("item_id").cast("string").alias("item_id")
    return benchmark.select(item_id, F.explode(phrases).alias("phrase")).filter(
        "phrase != ''"
    )


class _PhraseBlock:
    """Distinct phrases as dictionary-encoded words, with the ids of the items that contain each phrase."""

    def __init__(self, table: pa.Table):
        grouped = table.group_by("phrase", use_threads=False).aggregate(
            [("item_id", "distinct")]
        )
        words = pc.split_pattern(
            grouped["phrase"].combine_chunks().cast(pa.binary()), " "
        )
        encoded = words.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        self.items = grouped["item_id_distinct"].combine_chunks()


class _Shard:
    """A batch of documents indexed as one sequence of word symbols, with a separator after each document."""

    def __init__(self, texts: pa.Array):
        data, self._byte_offsets = byte_view(
            pc.binary_join_element_wise(texts, b"", b"\0")
        )
        normalised = data.tobytes().translate(_NORMALISATION_TABLE)
        self._word_starts, word_stops = mask_to_runs(
            np.frombuffer(normalised, np.uint8) != 0
        )
        words = binary_array(
            normalised.translate(None, b"\0"),
            lengths_to_offsets(word_stops - self._word_starts),
        )
        encoded = words.dictionary_encode()
        self.word_offsets = np.searchsorted(self._word_starts, self._byte_offsets)
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        self._index = FMIndex(
            np.insert(symbols, self.word_offsets[1:], _END_OF_DOCUMENT)
        )

    def occurrences(
        self, phrases: _PhraseBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, document index and starting word index of every match, in text order."""
        symbols = pc.add(
            pc.index_in(phrases.vocabulary, self._vocabulary), _FIRST_WORD
        ).fill_null(-1)
        low, high = self._index.search(
            symbols.to_numpy()[phrases.words], phrases.offsets
        )
        positions = self._index.locate(concat_ranges(low, high))
        order = np.argsort(positions)
        separator_positions = self.word_offsets[1:] + np.arange(
            len(self.word_offsets) - 1
        )
        doc_idx = np.searchsorted(separator_positions, positions[order])
        return (
            np.repeat(np.arange(len(low)), high - low)[order],
            doc_idx,
            positions[order] - doc_idx,
        )

    def spans(
        self, doc_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> list[pa.ListArray]:
        """Merge sorted word ranges into per-document word spans and byte spans.

        A byte span extends to the start of the next word, so adjacent word spans are also adjacent in bytes.
        """
        stops = np.maximum.accumulate(stops)
        is_boundary = np.ones(len(doc_idx) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        doc_idx, word_bounds = doc_idx[is_boundary[:-1]], np.stack(
            [starts[is_boundary[:-1]], stops[is_boundary[1:]]]
        )
        word_starts = np.append(self._word_starts, self._byte_offsets[-1])
        byte_bounds = np.minimum(
            word_starts[word_bounds], self._byte_offsets[doc_idx + 1] - 1
        )
        return [
            group_values_by_row(
                pa.StructArray.from_arrays(
                    list(bounds - offsets[doc_idx]), ["start", "stop"]
                ),
                doc_idx,
                len(offsets) - 1,
            )
            for bounds, offsets in (
                (word_bounds, self.word_offsets),
                (byte_bounds, self._byte_offsets),
            )
        ]


def _group_items_by_document(
    items: pa.ListArray, doc_idx: np.ndarray, n_docs: int
) -> pa.ListArray:
    pairs = pa.table(
        {
            "doc": np.repeat(doc_idx, items.value_lengths().to_numpy()),
            "item": items.flatten(),
        }
    )
    pairs = pairs.group_by(["doc", "item"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("doc", "ascending"), ("item", "ascending")])
    return group_values_by_row(
        pairs["item"].combine_chunks(), pairs["doc"].to_numpy(), n_docs
    )


def _search(texts: DataFrame, phrases_df: DataFrame, shard_bytes: int) -> DataFrame:
    phrases_bc = broadcast(texts.sparkSession, _PhraseBlock(phrases_df.toArrow()))

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = phrases_bc.value
        lengths = np.diff(phrases.offsets)
        for block in split_batches_by_bytes(batches, shard_bytes):
            shard = _Shard(block["text"])
            phrase_idx, doc_idx, starts = shard.occurrences(phrases)
            word_spans, byte_spans = shard.spans(
                doc_idx, starts, starts + lengths[phrase_idx]
            )
            doc_idx, phrase_idx = np.unique(np.stack([doc_idx, phrase_idx]), axis=1)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "text_hash": block["text_hash"],
                    "n_words": np.diff(shard.word_offsets),
                    "item_ids": _group_items_by_document(
                        phrases.items.take(phrase_idx), doc_idx, len(block)
                    ),
                    "word_spans": word_spans,
                    "byte_spans": byte_spans,
                }
            )

    return texts.mapInArrow(search_shards, _FINDINGS_SCHEMA)


def _merge_pass_results(docs: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Merge the per-document results of several search passes, one for each phrase block."""

    def collect_flattened(col_name: str) -> Column:
        return F.flatten(F.collect_set(col_name))

    findings = (
        reduce(DataFrame.union, passes)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.array_distinct(collect_flattened("item_ids"))).alias(
                "item_ids"
            ),
            merge_spans(collect_flattened("word_spans")).alias("word_spans"),
            merge_spans(collect_flattened("byte_spans")).alias("byte_spans"),
        )
    )
    payload_bytes = (
        F.octet_length(F.to_json(F.struct("item_ids", "word_spans", "byte_spans"))) * 2
    )
    return join_doc_attributes(select_keyed_text(docs), findings, payload_bytes).drop(
        "text"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    phrase_block_bytes: int = PHRASE_BLOCK_BYTES,
) -> DataFrame:
    """Find the spans that match a benchmark phrase in each row of ``docs``.

    Words are compared with A-Z lower-cased. The output columns are ``doc_id``, ``text_hash``, ``n_words``,
    the sorted ``item_ids`` of the matched phrases, the merged ``word_spans`` and ``byte_spans`` to remove,
    ``n_hit`` (the number of words in those spans) and ``contaminated``.

    Null and empty texts have no words, in either input. Duplicate documents each get a row, while duplicate
    items count once. An item with a null id still matches but is omitted from ``item_ids``. Other columns
    are ignored. Phrases are broadcast in blocks of about ``phrase_block_bytes``, with one corpus scan per block.
    """
    texts = select_keyed_text(docs).withColumn("text", utf8_bytes("text"))
    phrases = checkpoint(extract_benchmark_phrases(benchmark, window))
    total_bytes = phrases.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "phrase")) + ROW_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / phrase_block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "phrase"), F.lit(n_blocks))
    passes = (
        _search(texts, phrases.filter(block_id == block), shard_bytes)
        for block in range(n_blocks)
    )
    findings = (
        next(passes)
        if n_blocks == 1
        else _merge_pass_results(docs, [materialise(df, "findings") for df in passes])
    )
    return findings.withColumn(
        "n_hit", total_span_length(F.col("word_spans"))
    ).withColumn("contaminated", F.expr("n_hit > 0"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark phrase. Preserves all columns, null texts and duplicate rows."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window).filter("contaminated")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(doc_id, text)`` for every row, with contaminated spans removed. Null texts stay null."""
    contaminated = find_contamination(docs, benchmark, window).filter("contaminated")
    spans = contaminated.select(*DOC_KEY_COLUMNS, "byte_spans").distinct()
    docs_with_spans = join_doc_attributes(
        select_keyed_text(docs), spans, F.size("byte_spans") * ROW_BYTES
    )
    cleaned_text = remove_spans(utf8_bytes("text"), F.col("byte_spans")).cast("string")
    return docs_with_spans.select(
        "doc_id", F.nvl2("byte_spans", cleaned_text, "text").alias("text")
    )
