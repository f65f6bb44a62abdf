"""Vectorised traversal of many decision trees for a batch of rows, inside a task.

Row sets are stored as bitsets, so one machine word applies a split to 64 rows at once.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from labelflow.models.arrays import SparseRows, feature_sort_keys, concat_ranges
from labelflow.models.trees import TreeGroup

BITSET_DTYPE = np.dtype("<u8")


class Router:
    """Routes rows through ``tree_groups``, whose splits are sorted once by feature and descending threshold."""

    def __init__(self, tree_groups: Sequence[TreeGroup], n_features: int):
        self._groves = tree_groups
        self._n_features = n_features
        split_keys = [
            feature_sort_keys(group.feature, group.threshold) for group in tree_groups
        ]
        self._tests, split_ids = np.unique(
            np.concatenate([np.empty(0, np.int64), *split_keys]), return_inverse=True
        )
        self._test_of = np.split(
            split_ids.astype(np.int32),
            np.cumsum([len(keys) for keys in split_keys], dtype=int),
        )[:-1]
        self._labels = [group.labels() for group in tree_groups]
        self._firsts = [
            group.level.searchsorted(np.arange(1, group.level[-1] + 2)).tolist()
            for group in tree_groups
        ]

    def locate(self, block: SparseRows) -> Iterator[np.ndarray]:
        """For each tree group, yield each row's terminal node per label, matching ``TreeGroup.locate``."""
        row, feature, weight = SparseRows(
            block.n_rows, *(part[block.weight > 0] for part in block[1:])
        ).by_feature()
        prefix_bitsets = _build_prefix_bitsets(
            block.n_rows, self._n_features, row, feature
        )
        first_passed = self._tests.searchsorted(feature_sort_keys(feature, weight))
        prefix_lengths = np.arange(len(row) + 1, dtype=np.int32).repeat(
            np.diff(first_passed, prepend=0, append=len(self._tests))
        )
        for group, split_ids, labels, level_offsets in zip(
            self._groves, self._test_of, self._labels, self._firsts, strict=True
        ):
            bitsets = prefix_bitsets.take(
                prefix_lengths.take(split_ids) + group.feature, axis=0, mode="clip"
            )
            bitsets[: level_offsets[0]] = np.iinfo(BITSET_DTYPE).max
            bitset_view = bitsets.view(f"V{bitsets.strides[0]}").ravel()
            parent = group.parent.astype(np.intp)
            for start, stop in pairwise(level_offsets):
                parent_bits = bitsets.take(parent[start:stop], axis=0)
                child_bits = bitsets[start:stop]
                child_bits &= parent_bits
                parent_bits ^= child_bits
                bitset_view.put(parent[start:stop], parent_bits.view(bitset_view.dtype))
            yield _decode_node_indices(labels, bitsets, level_offsets[0], block.n_rows)


class QuantizedRouter:
    """Routes rows through one small tree group, using a bitset per split where ``Router`` uses one per weight.

    ``bin_edges`` are sorted keys that include the group's splits and weight 0 for each feature. A weight's bin ID
    is the index of the first edge whose threshold it meets.
    """

    def __init__(self, group: TreeGroup, bin_edges: np.ndarray):
        splits, split_ids = np.unique(
            feature_sort_keys(group.feature, group.threshold), return_inverse=True
        )
        spans = np.diff(
            bin_edges.searchsorted(splits, "right"), prepend=0, append=len(bin_edges)
        )
        self._n_tests = len(splits)
        self._first = np.arange(
            len(spans), dtype=np.min_scalar_type(len(spans))
        ).repeat(spans)
        feature_ends = np.flatnonzero(bin_edges.astype(np.int32) == 0)
        self._stop = self._first[feature_ends].repeat(np.diff(feature_ends, prepend=-1))
        root = group.labels()
        tree_sizes = np.bincount(root)
        slot = np.empty(len(root), np.intp)
        slot[np.argsort(root, kind="stable")] = concat_ranges(
            0 * tree_sizes, tree_sizes
        )
        self._shape = (tree_sizes.max(), len(tree_sizes))
        cell = slot * len(tree_sizes) + root
        self._node_in = np.zeros(tree_sizes.max() * len(tree_sizes), np.int32)
        self._node_in[cell] = np.arange(len(cell))
        level_offsets = group.level.searchsorted(
            np.arange(1, group.level[-1] + 2)
        ).tolist()
        self._levels = [
            (split_ids[a:b], cell.take(group.parent[a:b]), cell[a:b])
            for a, b in pairwise(level_offsets)
            if a < b
        ]

    def locate(self, row_lengths: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
        """Return each row's terminal node per root.

        ``row_lengths`` is the number of weights in each row, and ``bin_ids`` lists their bins in row order.
        """
        split_bitsets = self._passing(row_lengths, bin_ids)
        bitsets = np.zeros((len(self._node_in), split_bitsets.shape[1]), BITSET_DTYPE)
        bitsets[: self._shape[1]] = np.iinfo(BITSET_DTYPE).max
        bitset_view = bitsets.view(f"V{bitsets.strides[0]}").ravel()
        for split, parent, child in self._levels:
            parent_bits = bitsets.take(parent, axis=0, mode="clip")
            child_bits = split_bitsets.take(split, axis=0, mode="clip")
            child_bits &= parent_bits
            parent_bits ^= child_bits
            bitset_view.put(parent, parent_bits.view(bitset_view.dtype))
            bitset_view.put(child, child_bits.view(bitset_view.dtype))
        slot = _decode_slot_indices(bitsets.reshape(*self._shape, -1))[
            :, : len(row_lengths)
        ].astype(np.intp)
        return self._node_in.take(
            slot * len(slot) + np.arange(len(slot))[:, None], mode="clip"
        )

    def _passing(self, row_lengths: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
        """Return the bitset of rows that satisfy each split condition.

        A row's bit is set from the first split that its weight satisfies through the feature's last split.
        """
        # Avoid ``BITSET_DTYPE``: workers receive a copy of it, and ``add.at`` is many times slower on a copied dtype.
        row = np.arange(len(row_lengths))
        deltas = np.zeros(((len(row_lengths) + 63) // 64, self._n_tests + 1), np.uint64)
        word_offset = ((row >> 6) * deltas.shape[1]).repeat(row_lengths)
        bit = (np.uint64(1) << (row & 63).astype(np.uint64)).repeat(row_lengths)
        np.add.at(
            deltas.ravel(), word_offset + self._first.take(bin_ids, mode="clip"), bit
        )
        np.subtract.at(
            deltas.ravel(), word_offset + self._stop.take(bin_ids, mode="clip"), bit
        )
        return np.cumsum(deltas, axis=1, out=deltas).T.copy()


def _decode_slot_indices(bitsets: np.ndarray) -> np.ndarray:
    """Decode disjoint bitsets (slots x roots x words) into a slot index per root and row.

    Each pass halves the slot axis and produces one bit of the index.
    """
    slot = np.zeros(
        (bitsets.shape[1], 64 * bitsets.shape[2]), np.min_scalar_type(len(bitsets))
    )
    for bit_index in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper_half = bitsets[: 1 << bit_index], bitsets[1 << bit_index :]
        slot += slot
        slot += np.unpackbits(
            np.bitwise_or.reduce(upper_half).view(np.uint8), axis=1, bitorder="little"
        )
        bitsets[: len(upper_half)] |= upper_half
    return slot


def _build_prefix_bitsets(
    n_rows: int, n_features: int, row: np.ndarray, feature: np.ndarray
) -> np.ndarray:
    """For each feature, build the bitsets of its top 0, 1, 2, ... rows by descending weight."""
    bitsets = np.zeros((len(row) + n_features + 1, (n_rows + 63) // 64), BITSET_DTYPE)
    word = row >> 6
    bit = np.uint64(1) << (row & 63).astype(BITSET_DTYPE)
    bitsets[np.arange(len(row)) + feature + 1, word] = bit
    next_feature_offset = np.cumsum(np.bincount(feature) + 1)[feature]
    np.add.at(bitsets.ravel(), next_feature_offset * bitsets.shape[1] + word, bit)
    # Process small chunks so that they fit in the CPU cache.
    for start in range(0, len(bitsets), 512):
        chunk = bitsets[start : start + 513]
        np.bitwise_xor.accumulate(chunk, out=chunk)
    return bitsets


def _decode_node_indices(
    labels: np.ndarray, bitsets: np.ndarray, n_labels: int, n_rows: int
) -> np.ndarray:
    """Decode node bitsets into a node index per label and row.

    Most rows stay at the root, so it is the default and root bitsets are not scanned.
    """
    words = bitsets[n_labels:].ravel()
    nonzero = np.flatnonzero(words != 0)
    node = nonzero // bitsets.shape[1]
    row_offset = (nonzero - node * bitsets.shape[1]) << 6
    node += n_labels
    output_offset = labels.take(node) * n_rows + row_offset
    node_indices = np.arange(n_labels).repeat(n_rows)
    words = words.take(nonzero)
    while len(words):
        mask = words - 1
        node_indices[output_offset + np.bitwise_count(mask & ~words)] = node
        words &= mask
        remaining = np.flatnonzero(words != 0)
        words = words.take(remaining)
        output_offset = output_offset.take(remaining)
        node = node.take(remaining)
    return node_indices.reshape(n_labels, n_rows)
