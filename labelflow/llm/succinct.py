"""Succinct data structures for indexing the text of one shard within a task. Queries are vectorised."""

import numpy as np

from labelflow.models.arrays import find_runs


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    Packing the indices into spare low bits is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def suffix_array(symbols: np.ndarray, part_ids: np.ndarray | None = None) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The text must end with a unique 0 sentinel. To sort several concatenated texts at once, pass
    ``part_ids`` with the non-decreasing id of the text at each position.
    """
    n = len(symbols)
    keys = np.zeros(n, np.int64) if part_ids is None else part_ids.astype(np.int64)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = max(
        (63 - n.bit_length() - int(keys[-1]).bit_length()) // symbol_bits, 1
    )
    for offset in range(min(prefix_length, n)):
        keys <<= symbol_bits
        keys[: n - offset] |= symbols[offset:]

    order = np.empty(n, np.int32)
    rank = np.empty(n, np.int32)
    rows = suffixes = np.arange(n, dtype=np.int32)
    while len(rows):
        keys, sort_indices = _sort_with_indices(keys)
        order[rows] = suffixes = suffixes[sort_indices]
        starts, lengths = find_runs(keys)
        rank[suffixes] = np.repeat(rows[starts], lengths)
        is_tied = np.repeat(lengths > 1, lengths)
        tie_sizes = lengths[lengths > 1]
        rows = rows.compress(is_tied)
        suffixes = suffixes.compress(is_tied)
        keys = (
            np.repeat(np.arange(len(tie_sizes)) * n, tie_sizes)
            + rank[suffixes + prefix_length]
        )
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.n_zeros = len(bits) - int(counts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """A level-wise wavelet tree with one bit vector per symbol bit, least significant first.

    Leaves are in symbol order, so a traversal ends at the symbol's rank plus the number of smaller
    symbols. This is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total number of smaller symbols plus the number of equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions) if symbols is None else symbols >> bit & 1
            n_ones = level.rank(positions)
            positions = np.where(is_set, level.n_zeros + n_ones, positions - n_ones)
        return positions
