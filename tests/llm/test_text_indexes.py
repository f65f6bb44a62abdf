import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from labelflow.llm.buffers import lengths_to_offsets
from labelflow.llm.fm_index import FMIndex
from labelflow.llm.run_index import RunLengthIndex
from labelflow.llm.succinct import WaveletTree, suffix_array

symbols = st.lists(st.integers(1, 3), max_size=200)
byte_chunks = st.lists(
    st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=4
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(symbols)
def test_suffixes_are_sorted(text):
    text = [*text, *text, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@no_deadline
@given(st.lists(st.integers(0, 40), min_size=1, max_size=150))
def test_wavelet_tree_sorted_rank_matches_stable_sort(values):
    ranks = WaveletTree(np.array(values)).sorted_rank(np.arange(len(values)))
    assert ranks.tolist() == np.argsort(np.argsort(values, kind="stable")).tolist()


@no_deadline
@given(
    symbols,
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1, max_size=6
    ),
)
def test_backward_search_locates_every_occurrence(text, phrases):
    index = FMIndex(np.array(text, np.int64))
    flat_symbols = np.array(
        [symbol if symbol in text else -1 for phrase in phrases for symbol in phrase]
    )
    for phrase, low, high in zip(
        phrases,
        *index.search(flat_symbols, lengths_to_offsets(list(map(len, phrases)))),
        strict=True
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@no_deadline
@given(
    st.lists(st.tuples(byte_chunks, byte_chunks), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_matching_statistics_return_longest_matches_within_partition(
    partitions, max_length
):
    def build_buffers(field_index):
        chunks = [
            (chunk, partition_id)
            for partition_id, partition in enumerate(partitions)
            for chunk in partition[field_index]
        ]
        offsets = lengths_to_offsets([len(chunk) for chunk, _ in chunks])
        data = np.frombuffer(b"".join(chunk for chunk, _ in chunks), np.uint8)
        return (
            data,
            offsets[:-1],
            offsets[1:],
            np.array([partition_id for _, partition_id in chunks]),
        )

    expected = [
        max(
            n
            for n in range(min(max_length, len(pattern) - start) + 1)
            if any(pattern[start : start + n] in text for text in texts)
        )
        for texts, patterns in partitions
        for pattern in patterns
        for start in range(len(pattern))
    ]
    actual = np.full(len(expected), -1)
    for positions, lengths in RunLengthIndex(
        *build_buffers(0), max_length
    ).matching_statistics(*build_buffers(1)):
        actual[positions] = lengths
    assert actual.tolist() == expected
