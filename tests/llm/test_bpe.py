import hashlib
import os
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from labelflow.llm import queries
from labelflow.llm.bpe import (
    DEFAULT_TOKENIZER,
    Tokenizer,
    decode_tokens,
    encode_documents,
)
from labelflow.llm.bpe_automaton import START_STATE, TokenAutomaton
from labelflow.llm.buffers import byte_view
from tests.llm.corpora import edge_case_rows
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "'S",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2028",
    "e",
    "l",
    "7",
]
EDGE_CASE_FRAGMENTS += [
    "½",
    "!",
    "é",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "🙂",
    "\u0301",
    "\U00016d40",
    "\u088f",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def apply_merges_sequentially(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        for i in range(len(word)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    labels = [b"a", b"b"]
    merges = []
    while len(merges) < 9:
        pair = tuple(
            rng.choices(labels, [1 / len(label) ** 2 for label in labels], k=2)
        )
        if b"".join(pair) not in labels:
            merges.append(pair)
            labels.append(b"".join(pair))
    automaton = TokenAutomaton(merges)
    words = [bytes(letters) for n in range(9) for letters in product(b"ab", repeat=n)]
    words.append(bytes(rng.choices(b"ab", k=300)))
    tokens, offsets = automaton.encode(*byte_view(pa.array(words)))
    for word, word_tokens in zip(words, np.split(tokens, offsets[1:-1]), strict=True):
        assert [
            automaton.labels[token] for token in word_tokens
        ] == apply_merges_sequentially(word, merges)
    for sequence in product(labels, repeat=3):
        tokens = np.array(list(map(automaton.labels.index, sequence)))
        is_accepted = automaton.has_arc(
            np.append(START_STATE, tokens[:-1] + 1), tokens
        ).all()
        assert is_accepted == (
            apply_merges_sequentially(b"".join(sequence), merges) == list(sequence)
        )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    tokenizer, library, texts
):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library, texts))
    assert tokenizer.arc_labels.decode(ids).to_pylist() == texts


def test_edge_case_rows_round_trip(spark, documents, tokenizer, library):
    rows = [
        *edge_case_rows(),
        (1, "=" * 50_001),
        *enumerate(map("".join, product(EDGE_CASE_FRAGMENTS, repeat=3))),
    ]
    result = encode_documents(documents(rows), tokenizer, round_trip=True).withColumn(
        "again", decode_tokens(spark, tokenizer)
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, len(library(text)), library(text), text or "", text or "")
        for doc_id, text in rows
    )
    assert encode_documents(documents([]), tokenizer).collect() == []


def test_decode_handles_null_and_invalid_token_ids(spark, table, tokenizer, library):
    rows = [(None,), ([],), ([-5, *library("hi"), None, 10**6],), (library("🙂")[:1],)]
    texts = (
        table("token_ids array<int>", rows)
        .select(decode_tokens(spark, tokenizer))
        .collect()
    )
    assert [text for text, in texts] == ["", "", "hi", "\ufffd"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts, library):
    expected = []
    for doc_id, text in sample_texts:
        ids = library(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )
