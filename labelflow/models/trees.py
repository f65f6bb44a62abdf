"""Per-task kernels for ``growth`` and ``forests``: Gini splits on one bootstrap sample, and row routing.

Text features are sparse, so a split leaves most rows in place: rows that fail the split condition stay in the node,
and rows that pass move to a new child. Cost is proportional to the non-zero weights of the candidate features.
"""

import math
from typing import NamedTuple

import numpy as np

from labelflow.models.arrays import SparseRows, concat_ranges, find_runs

# Knuth's 64-bit linear congruential generator. Each node has its own RNG state.
_FACTOR = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather from a flattened array. Clipping is several times faster than bounds checking."""
    return values.take(indices, mode="clip")


class TreeGroup(NamedTuple):
    """One tree from each label's forest. The first nodes are the roots, one per label.

    Every other node was created at ``level`` from the rows of ``parent`` whose ``feature`` weight is at
    least ``threshold``. ``counts`` (nodes x classes) holds each node's final class counts.
    """

    parent: np.ndarray
    level: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    counts: np.ndarray

    def locate(self, dense: np.ndarray) -> np.ndarray:
        """Return the terminal node of each row, per label. ``dense`` has shape features x rows."""
        n_rows = dense.shape[1]
        level_starts = self.level.searchsorted(np.arange(1, self.level[-1] + 2))
        node, row = np.divmod(np.arange(level_starts[0] * n_rows), n_rows)
        for start, stop in zip(level_starts[:-1], level_starts[1:], strict=True):
            child_by_node, feature_offsets = np.zeros((2, start), np.intp)
            child_by_node[self.parent[start:stop]] = np.arange(start, stop)
            feature_offsets[self.parent[start:stop]] = (
                self.feature[start:stop].astype(np.intp) * n_rows
            )
            weight = _gather(dense, _gather(feature_offsets, node) + row)
            positive_idx = np.flatnonzero(weight > 0)
            child = child_by_node[node[positive_idx]]
            meets_threshold = weight[positive_idx] >= self.threshold[child]
            node[positive_idx[meets_threshold]] = child[meets_threshold]
        return node.reshape(-1, n_rows)

    def labels(self) -> np.ndarray:
        """Return the label index of each node's tree."""
        return _find_roots(self.parent)

    def splits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per node, the class counts that its split moved to it and those left in the parent."""
        child_counts = self.counts.astype(float)
        remaining_counts = np.zeros(self.counts.shape)
        for level in range(self.level[-1], 0, -1):
            children = slice(*self.level.searchsorted([level, level + 1]))
            remaining_counts[children] = child_counts[self.parent[children]]
            child_counts[self.parent[children]] += child_counts[children]
        return child_counts, remaining_counts

    def class_shares(self, min_split: int) -> np.ndarray:
        """Return each node's class probabilities, pruning splits of nodes with fewer than ``min_split`` rows."""
        counts = self.counts
        if min_split > 2:
            leaves = _find_roots(
                np.where(
                    sum(self.splits()).sum(1) < min_split,
                    self.parent,
                    np.arange(len(counts)),
                )
            )
            counts = np.stack(
                [
                    np.bincount(leaves, class_counts)[leaves]
                    for class_counts in counts.T
                ],
                axis=1,
            )
        return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)

    def gains(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the label, feature and row-weighted Gini impurity decrease of each split."""
        child, remaining = (counts.T for counts in self.splits())
        gain = np.maximum(
            gini_purity(child)
            + gini_purity(remaining)
            - gini_purity(child + remaining),
            0,
        )
        return (
            self.labels()[self.level > 0],
            self.feature[self.level > 0],
            gain[self.level > 0],
        )


def _find_roots(parent: np.ndarray) -> np.ndarray:
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return parent


def gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return row count times (1 - Gini impurity) per node. ``counts`` has shape classes x nodes."""
    return np.einsum("ij,ij->j", counts, counts) / np.maximum(counts.sum(axis=0), 1)


def _find_best_splits(totals, node, feature, weight, target, sample_counts):
    """Return the first and last entry to move, and the moved class counts, for each splittable node.

    Entries must be sorted by node, feature and descending weight. The best split never separates two weights that
    occur only in the same class (Fayyad and Irani, 1992), so few cut points are evaluated and no binning is needed.
    """
    is_feature_end = np.append(
        (node[1:] != node[:-1]) | (feature[1:] != feature[:-1]), True
    )
    is_tie = np.append(weight[1:] == weight[:-1], False) & ~is_feature_end
    is_run_end = is_feature_end.copy()
    is_run_end[:-1] |= (target[1:] != target[:-1]) | (is_tie[1:] & ~is_tie[:-1])
    is_run_end[1:] |= is_tie[:-1] & ~is_tie[1:]
    cuts = np.flatnonzero(is_run_end)
    run_starts = np.append(0, cuts[:-1] + 1)
    prefix_counts = np.zeros((len(totals), len(cuts) + 1))
    prefix_counts[target[cuts], np.arange(1, len(cuts) + 1)] = np.diff(
        sample_counts.cumsum()[cuts], prepend=0
    )
    prefix_counts = prefix_counts.cumsum(axis=1)

    feature_starts = np.append(0, np.flatnonzero(is_feature_end[cuts]) + 1)
    first_run = np.repeat(feature_starts[:-1], np.diff(feature_starts))
    child_counts = prefix_counts[:, 1:] - prefix_counts.take(first_run, axis=1)
    node = node[cuts]
    purity = gini_purity(totals.take(node, axis=1) - child_counts) * ~is_tie[cuts]
    purity += gini_purity(child_counts) * (purity > 0)
    starts, lengths = find_runs(node)
    best = np.flatnonzero(
        (purity == np.repeat(np.maximum.reduceat(purity, starts), lengths))
        & (purity > 0)
    )
    best = best[find_runs(node[best])[0]]
    return run_starts[first_run[best]], cuts[best], child_counts[:, best]


def partition_features(rng: np.random.Generator, n_features: int) -> np.ndarray:
    """Assign each feature to a random subset of about sqrt(``n_features``) features."""
    return rng.permutation(n_features) % (n_features // math.isqrt(n_features))


def derive_child_states(state: np.ndarray, level: int) -> np.ndarray:
    """Derive child RNG states from parent states. Mixing the high bits into the low bits decorrelates siblings."""
    state = state + np.uint64(level)
    for _ in range(3):
        state = (state ^ state >> 32) * _FACTOR + _INCREMENT
    return state


def _select_feature_subsets(
    state: np.ndarray, level: int, n_subsets: int
) -> np.ndarray:
    """Select a feature subset per node. Each node cycles with its own offset and stride, avoiding early repeats."""
    strides = np.flatnonzero(np.gcd(np.arange(n_subsets), n_subsets) == 1)
    offset = (state >> 33).astype(np.intp)
    return (offset + level * strides[offset // n_subsets % len(strides)]) % n_subsets


def _sort_and_unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys`` and return their upper and lower 32 bits."""
    keys = np.sort(keys)
    return keys >> 32, keys & (1 << 32) - 1


class _BootstrapSample:
    """A bootstrap sample's non-zero weights, sorted by feature, with a linked list per row and feature subset."""

    def __init__(self, vectors: SparseRows, subset_ids: np.ndarray):
        self.row, self.feature, self.weight = vectors.by_feature()
        self._n_rows, self._bounds = vectors.n_rows, self.feature.searchsorted(
            np.arange(len(subset_ids) + 1)
        )
        bucket = subset_ids[self.feature] * vectors.n_rows + self.row
        bucket, order = _sort_and_unpack_keys(bucket << 32 | np.arange(len(bucket)))
        heads, _ = find_runs(bucket)
        self._first = np.full((subset_ids.max() + 1) * vectors.n_rows, -1, np.int32)
        self._next = np.empty(len(order), np.int32)
        self._first[bucket[heads]] = order[heads]
        self._next[order[:-1]], self._next[order[heads - 1]] = order[1:], -1

    def of_features(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (index into ``features``, entry) pairs for all entries of the given features."""
        starts = self._bounds[features]
        stops = self._bounds[features + 1]
        return np.repeat(np.arange(len(features)), stops - starts), concat_ranges(
            starts, stops
        )

    def of_rows(
        self, node: np.ndarray, row: np.ndarray, subset: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (``node``, entry) pairs for the entries of each ``row`` in its feature ``subset``."""
        entry = _gather(self._first, subset * self._n_rows + row)
        keys = [np.empty(0, np.intp)]
        while len(valid_idx := np.flatnonzero(entry >= 0)):
            node = _gather(node, valid_idx)
            entry = _gather(entry, valid_idx)
            keys.append(node << 32 | entry)
            entry = _gather(self._next, entry)
        return _sort_and_unpack_keys(np.concatenate(keys))


class _RootSamples:
    """Bootstrap counts of the rows still in each label's root, with one column per label and observed class.

    Roots retain most rows and all evaluate the same features, so one cumulative sum covers every label.
    """

    def __init__(self, classes: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        self._class, self._label = totals.nonzero()
        self._column = np.cumsum(totals > 0).reshape(totals.shape) - 1
        self._sum_by_label = (
            np.arange(classes.shape[1])[:, None] == self._label
        ).astype(np.float32)
        # No sum can overflow this dtype, so adjacent columns can be added as one 64-bit word.
        self._draws = np.zeros(
            (len(counts), math.ceil(len(self._label) / 8) * 8),
            np.min_scalar_type(counts.sum()),
        )
        self._draws[:, : len(self._label)] = (
            classes[:, self._label] == self._class
        ) * counts[:, None]

    def remove(self, label: np.ndarray, row: np.ndarray, target: np.ndarray) -> None:
        self._draws[row, self._column[target, label]] = 0

    def best_features(
        self, sample: _BootstrapSample, features: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return each root's best split feature, or an empty array if the sample has none of ``features``."""
        index, entry = sample.of_features(features)
        if not len(entry):
            return features[:0]
        weight, (starts, lengths) = sample.weight[entry], find_runs(index)
        packed_counts = self._draws.view(np.uint64).take(sample.row[entry], axis=0)
        prefix_sums = packed_counts.cumsum(0)
        prefix_sums -= (prefix_sums[starts] - packed_counts[starts]).repeat(
            lengths, axis=0
        )
        child_counts = (
            prefix_sums.view(self._draws.dtype)
            .T[: len(self._label)]
            .astype(np.float32, order="C")
        )
        root_counts = totals[self._class, self._label, None].astype(np.float32)
        child_sizes = self._sum_by_label @ child_counts
        root_sizes = self._sum_by_label @ root_counts
        # The Gini impurity decrease is proportional to each class's squared deviation from its expected count.
        child_counts -= child_sizes.take(self._label, axis=0) * (
            root_counts / root_sizes[self._label]
        )
        size_product = (root_sizes - child_sizes) * child_sizes
        gain = (
            self._sum_by_label
            @ np.square(child_counts, out=child_counts)
            / np.maximum(size_product, 1)
        )
        gain[size_product == 0] = gain[
            :, np.flatnonzero((weight[1:] == weight[:-1]) & (index[1:] == index[:-1]))
        ] = -1
        return features[index[gain.argmax(1)]]


def grow(
    vectors: SparseRows,
    classes: np.ndarray,
    sample_counts: np.ndarray,
    subset_ids: np.ndarray,
    seed: int,
    max_depth: int,
    min_split: int,
) -> TreeGroup:
    """Grow one tree per column of ``classes``, weighting rows by their bootstrap ``sample_counts``.

    ``subset_ids`` maps features to subsets, and every node selects its own subset at each level. The selection
    depends only on ``seed`` and the node's path, so each label gets the same tree as if it were trained alone.
    """
    sample, (n_rows, n_labels) = _BootstrapSample(vectors, subset_ids), classes.shape
    totals = np.stack(
        [
            sample_counts.astype(float) @ (classes == value)
            for value in range(classes.max(initial=0) + 1)
        ]
    )
    roots, classes, label = (
        _RootSamples(classes, sample_counts, totals),
        classes.T.copy(),
        np.arange(n_labels),
    )
    state = (
        np.random.default_rng(seed).integers(0, 2**64, 1, np.uint64).repeat(n_labels)
    )
    # A cell is a (label, row) pair. ``active_cells`` are those in non-root nodes that may still split.
    node_by_cell = label.repeat(n_rows)
    active_cells = label[:0]
    levels = [(label, label * 0, label * 0, np.full(n_labels, np.inf, np.float32))]
    for level in range(1, max_depth + 1):
        sizes = totals.sum(0)
        subset = _select_feature_subsets(state, level, subset_ids.max() + 1)
        can_split = (totals.max(0) < sizes) & (sizes >= min_split)
        root, root_entry = sample.of_features(
            roots.best_features(sample, np.flatnonzero(subset_ids == subset[0]), totals)
        )
        is_eligible = can_split[root] & (
            _gather(node_by_cell, root * n_rows + _gather(sample.row, root_entry))
            == root
        )
        active_cells = active_cells[
            _gather(can_split, _gather(node_by_cell, active_cells))
        ]
        node = _gather(node_by_cell, active_cells)
        node, entry = sample.of_rows(
            node, active_cells - _gather(label * n_rows, node), _gather(subset, node)
        )
        node = np.append(root[is_eligible], node)
        entry = np.append(root_entry[is_eligible], entry)
        if not len(node):
            continue
        row = _gather(sample.row, entry)
        feature = _gather(sample.feature, entry)
        weight = _gather(sample.weight, entry)
        cell = _gather(label * n_rows, node) + row
        first, last, child_counts = _find_best_splits(
            totals,
            node,
            feature,
            weight,
            _gather(classes, cell),
            _gather(sample_counts, row),
        )

        # Set the threshold halfway to the feature's next lower weight in the node, or to zero if there is none.
        parent = node[last]
        next_idx = np.minimum(last + 1, len(node) - 1)
        lower = weight[next_idx] * (
            (next_idx > last)
            & (node[next_idx] == parent)
            & (feature[next_idx] == feature[last])
        )
        threshold = np.maximum(
            (weight[last] + lower) / 2, np.nextafter(lower, np.float32(np.inf))
        )
        levels.append((parent, np.full(len(parent), level), feature[last], threshold))

        moved_idx = concat_ranges(first, last + 1)
        node_by_cell.put(
            cell[moved_idx],
            np.repeat(len(label) + np.arange(len(parent)), last + 1 - first),
        )
        from_root_idx = moved_idx[node[moved_idx] < n_labels]
        roots.remove(
            node[from_root_idx],
            row[from_root_idx],
            _gather(classes, cell[from_root_idx]),
        )
        totals[:, parent] -= child_counts
        totals = np.hstack([totals, child_counts])
        active_cells = np.append(active_cells, cell[from_root_idx])
        label = np.append(label, label[parent])
        state = np.append(state, derive_child_states(state[parent], level))
    return TreeGroup(*map(np.concatenate, zip(*levels, strict=True)), totals.T)
