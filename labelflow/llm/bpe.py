"""Byte-level BPE encoding and decoding of a corpus, using a compiled tokenisation automaton.

Neither operation shuffles. The automaton is compiled once and broadcast; its size depends only on the
vocabulary. Tasks split blocks of text into words and run the automaton on each distinct word.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.bpe_automaton import N_BYTES, TokenAutomaton
from labelflow.llm.buffers import (
    binary_array,
    byte_view,
    decode_code_points,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from labelflow.models.arrays import find_runs
from labelflow.session import broadcast

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_VOCABULARY = 1 << 20
BLOCK_BYTES = 2 << 20
TOKENS_PER_BLOCK = 1 << 19

# Byte-level pre-tokenisation matches these contractions, and runs of one character class after an optional space.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Arrow treats these four separators as whitespace, but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def _build_byte_alphabet() -> dict[int, int]:
    """Map a vocabulary file's escape characters (U+0100 onwards) back to the space and non-printable bytes."""
    escaped_bytes = [
        byte
        for byte in range(N_BYTES)
        if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(escaped_bytes, N_BYTES))


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    unique_codes = np.append(np.arange(128), np.unique(code_points[code_points > 127]))
    characters = pa.array(list(map(chr, unique_codes.tolist())))
    lookup = np.full(unique_codes[-1] + 1, _OTHER, np.uint8)
    for kind, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        lookup[unique_codes[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            kind
        )
    lookup[_SEPARATORS] = _OTHER
    return lookup[code_points]


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries as byte offsets, including both ends, for UTF-8 texts delimited by ``text_offsets``."""
    code_points = decode_code_points(data)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True
    classes = _classify_code_points(code_points)
    # Split the last whitespace character before a word from its run, and attach it to the word if it is a space.
    precedes_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_start[:-2] |= precedes_word

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(contraction[offset])]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return char_offsets[is_start]


class TokenDecoder:
    """Decode token ids by looking up and concatenating their bytes."""

    def __init__(self, labels: Mapping[int, bytes]):
        self._labels = pa.array(
            [labels.get(token, b"") for token in range(max(labels) + 2)],
            pa.large_binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to text. Null lists give empty text, unknown ids are skipped, invalid UTF-8 gives U+FFFD."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        texts = [pa.array([], pa.string())]
        for start, n_rows in zip(
            *find_runs(lengths_to_offsets(lengths)[:-1] // TOKENS_PER_BLOCK),
            strict=True,
        ):
            rows = slice(start, start + n_rows)
            tokens = ids[rows].flatten().fill_null(-1).to_numpy().astype(np.uint64)
            data, offsets = byte_view(
                self._labels.take(np.minimum(tokens, len(self._labels) - 1))
            )
            text_bytes = binary_array(data, offsets[lengths_to_offsets(lengths[rows])])
            try:
                texts.append(text_bytes.cast(pa.string()))
            except pa.ArrowInvalid:
                texts.append(
                    pa.array(
                        [
                            text.decode(errors="replace")
                            for text in text_bytes.to_pylist()
                        ]
                    )
                )
        return pa.concat_arrays(texts)


class Tokenizer:
    """A byte-level BPE tokenizer. Strings in ``special`` are encoded as single tokens wherever they occur."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special: Mapping[bytes, int],
    ):
        if max([*vocabulary.values(), *special.values()]) >= MAX_VOCABULARY:
            raise ValueError(f"Token ids must be below {MAX_VOCABULARY}")
        self._automaton = TokenAutomaton(merges)
        self._special = dict(special)
        self._ids = np.array(
            [vocabulary[label] for label in self._automaton.labels], "<i4"
        )
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        )
        self.arc_labels = TokenDecoder(
            {token: label for label, token in (*vocabulary.items(), *special.items())}
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizer.json`` file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                )
            ),
            *(
                token[key]
                for token in added_tokens
                for key in ("single_word", "lstrip", "rstrip")
            ),
        ]
        tokenizer_type = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        alphabet = _build_byte_alphabet()

        def token_to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        special = {token["content"]: token["id"] for token in added_tokens}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if token not in special
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
            {token.encode(): token_id for token, token_id in special.items()},
        )

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = (
            zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
            if self._special
            else ()
        )
        ends = [
            end
            for span in spans
            for match in self._special_pattern.finditer(data, *span)
            for end in match.span()
        ]
        bounds = word_offsets(data, np.append(offsets, np.array(ends, np.int64)))
        is_inside_special = (
            np.searchsorted(ends, bounds, "left")
            & np.searchsorted(ends, bounds, "right")
            & 1
            == 1
        )
        return bounds[~is_inside_special | np.isin(bounds, ends)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of valid UTF-8 texts as lists of token ids."""
        data, offsets = byte_view(texts)
        bounds = self._split(data, offsets)
        words = binary_array(data, bounds).dictionary_encode()
        tokens, token_offsets = self._automaton.encode(*byte_view(words.dictionary))
        special_ids = pa.array(
            [token_id.to_bytes(4, "little") for token_id in self._special.values()],
            pa.binary(),
        )
        special_matches = special_ids.take(
            pc.index_in(words.dictionary, pa.array(list(self._special), pa.binary()))
        )
        encoded = pc.coalesce(
            special_matches, binary_array(self._ids[tokens], 4 * token_offsets)
        )
        ids, id_offsets = byte_view(encoded.take(words.indices))
        row_offsets = id_offsets[np.searchsorted(bounds, offsets)] // 4
        return pa.ListArray.from_arrays(row_offsets.astype(np.int32), ids.view("<i4"))


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's full text as ``(doc_id, n_tokens, token_ids)``, without adding special tokens.

    Token ids are an array or, if ``packed``, the little-endian 32-bit integers that training data loaders read.
    ``round_trip`` adds the decoded ``text``, computed in the same task to avoid a second Python worker.

    Null text is treated as empty and has no tokens. Invalid UTF-8 is replaced with U+FFFD. Document ids
    may be null or duplicated, and other columns are ignored.
    """
    broadcast_tokenizer = broadcast(docs.sparkSession, tokenizer)

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, BLOCK_BYTES):
            ids = broadcast_tokenizer.value.encode(block["text"])
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": (
                    binary_array(ids.values.to_numpy(), 4 * ids.offsets.to_numpy())
                    if packed
                    else ids
                ),
            }
            if round_trip:
                columns["text"] = broadcast_tokenizer.value.arc_labels.decode(ids)
            yield pa.record_batch(columns)

    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_blocks, f"{schema}, text string" if round_trip else schema
    )


def decode_tokens(
    spark: SparkSession, tokenizer: Tokenizer, token_ids: Column | str = "token_ids"
) -> Column:
    """Decode an array of token ids to text, including special tokens; see ``TokenDecoder.decode``."""
    broadcast_decoder = broadcast(spark, tokenizer.arc_labels)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_decoder.value.decode(ids)

    return decode_ids(token_ids)
