"""Per-task majority-vote prediction with early stopping, skipping votes that cannot change a label's result.

A row that passes none of a root's split conditions stays in the root and gets its vote. Most texts contain so few
of a label's informative terms that the roots' majority class wins regardless of the other trees. The remaining rows
are evaluated one batch of trees at a time, until the remaining trees can no longer change the prediction.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np

from labelflow.models.arrays import (
    SparseRows,
    feature_sort_keys,
    concat_ranges,
    find_runs,
)
from labelflow.models.routing import QuantizedRouter
from labelflow.models.trees import TreeGroup

# The working set for this many trees and rows fits in the CPU cache.
PANEL_TREES, PANEL_ROWS = 15, 512
RANKED_ROWS, RANKED_ENTRIES = 1 << 14, 1 << 19


def _regroup_by_label(
    groups: Sequence[TreeGroup], n_classes: int
) -> Iterator[TreeGroup]:
    """Yield one group per label containing its trees, so that roots are indexed by tree instead of label."""
    offsets = np.cumsum([0, *(len(group.parent) for group in groups)])
    parent = np.concatenate(
        [group.parent + offset for group, offset in zip(groups, offsets)]
    )
    level, feature, threshold = (
        np.concatenate(arrays) for arrays in zip(*(group[1:4] for group in groups))
    )
    counts = np.concatenate(
        [
            np.pad(group.counts, [(0, 0), (0, n_classes - group.counts.shape[1])])
            for group in groups
        ]
    )
    label = np.concatenate([group.labels() for group in groups])
    new_index = np.empty(len(parent), np.int32)
    for label_no in range(label.max() + 1):
        nodes = np.flatnonzero(label == label_no)
        nodes = nodes[np.argsort(level[nodes], kind="stable")]
        new_index[nodes] = np.arange(len(nodes))
        yield TreeGroup(
            new_index[parent[nodes]],
            level[nodes],
            feature[nodes],
            threshold[nodes],
            counts[nodes],
        )


def _vote_margin(votes: np.ndarray, class_idx: int) -> np.ndarray:
    """Return a class's margin over the highest-scoring other class, for each row of ``votes``."""
    other_votes = [
        votes[:, other_idx]
        for other_idx in range(votes.shape[1])
        if other_idx != class_idx
    ]
    return votes[:, class_idx].astype(float) - np.maximum.reduce(other_votes)


class _SortedWeights:
    """The positive weights of a block of vectors, sorted once and reused for all labels."""

    def __init__(self, vectors: SparseRows):
        row, feature, weight = (values[vectors.weight > 0] for values in vectors[1:])
        keys = feature_sort_keys(feature, weight.astype(np.float32))
        order = np.argsort(keys)
        self.n_rows = vectors.n_rows
        self.bounds = row.searchsorted(np.arange(vectors.n_rows + 1))
        self.keys = keys[order]
        self.row = row[order]
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))


class _TreeBatch:
    """A batch of trees for one label.

    ``lead`` is the majority class's margin at the roots. ``costs`` bounds how much a weight in each bin can reduce it.
    """

    def __init__(
        self,
        group: TreeGroup,
        probs: np.ndarray,
        majority_class: int,
        bin_edges: np.ndarray,
    ):
        parent, level, feature, threshold, _ = group
        self._router = QuantizedRouter(group, bin_edges)
        self._shares = probs
        self.n_trees = level.searchsorted(1)
        margin = _vote_margin(probs, majority_class)
        min_margin = margin.copy()
        level_starts = level.searchsorted(np.arange(level[-1] + 2))
        for depth in range(level[-1], 0, -1):
            children = slice(level_starts[depth], level_starts[depth + 1])
            min_margin[parent[children]] = np.minimum(
                min_margin[parent[children]], min_margin[children]
            )
        root_children = np.flatnonzero((parent < self.n_trees) & (level > 0))
        bins = bin_edges.searchsorted(
            feature_sort_keys(feature[root_children], threshold[root_children])
        )
        losses = np.bincount(
            bins + 1,
            np.maximum(margin[parent[root_children]] - min_margin[root_children], 0),
            len(bin_edges),
        )
        cum_losses = losses.cumsum()
        ends = np.flatnonzero(bin_edges.astype(np.int32) == 0)
        self.costs = (
            cum_losses[ends].repeat(np.diff(ends, prepend=-1)) - cum_losses
        ).astype(np.float32)
        self.lead = margin[: self.n_trees].sum()

    def add_votes(self, votes: np.ndarray, sizes: np.ndarray, bins: np.ndarray) -> None:
        """Add to ``votes`` in place, one tree at a time, so that rounding matches a full evaluation."""
        offsets = np.append(0, sizes.cumsum())
        for start in range(0, len(sizes), PANEL_ROWS):
            stop = min(start + PANEL_ROWS, len(sizes))
            nodes = self._router.locate(
                sizes[start:stop], bins[offsets[start] : offsets[stop]]
            )
            for tree_votes in self._shares.take(nodes, axis=0, mode="clip"):
                votes[start:stop] += tree_votes


class _LabelForest:
    """All tree batches for one label."""

    def __init__(self, groups: Sequence[TreeGroup], min_split: int, n_features: int):
        keys = [feature_sort_keys(group.feature, group.threshold) for group in groups]
        keys = np.sort(np.concatenate([np.arange(n_features) << 32, *keys]))
        self._limits = keys[find_runs(keys)[0]]
        self._n_classes = 1 + max(
            np.flatnonzero(group.counts.any(0)).max(initial=1) for group in groups
        )
        group_probs = [
            group.class_shares(min_split)[:, : self._n_classes].copy()
            for group in groups
        ]
        self._usual = sum(
            probs[group.level == 0].sum(0) for group, probs in zip(groups, group_probs)
        ).argmax()
        self._panels = [
            _TreeBatch(group, probs, self._usual, self._limits)
            for group, probs in zip(groups, group_probs)
        ]
        self._costs = sum(batch.costs.astype(float) for batch in self._panels)

    def winners(self, sorted_weights: _SortedWeights) -> np.ndarray:
        remaining_trees = sum(batch.n_trees for batch in self._panels)
        # Votes are summed in single precision, so a margin within the rounding error is inconclusive.
        tolerance = 64 * float(np.finfo(np.float32).eps) * remaining_trees**2
        bin_counts = np.diff(
            sorted_weights.keys.searchsorted(self._limits, "right"), prepend=0
        )
        max_loss = np.bincount(
            sorted_weights.row, self._costs.repeat(bin_counts), sorted_weights.n_rows
        )
        # Lower bound on the margin that the remaining trees will add for the majority class.
        min_margin = sum(batch.lead for batch in self._panels) - max_loss
        predictions, rows = np.full(sorted_weights.n_rows, self._usual), np.flatnonzero(
            min_margin <= tolerance
        )
        starts = sorted_weights.bounds[rows]
        stops = sorted_weights.bounds[rows + 1]
        sorted_bins = np.arange(
            len(bin_counts), dtype=np.min_scalar_type(len(bin_counts))
        ).repeat(bin_counts)
        bins = sorted_bins.take(
            sorted_weights.rank.take(concat_ranges(starts, stops))
        ).astype(np.intp)
        sizes, min_margin, votes = (
            stops - starts,
            min_margin[rows],
            np.zeros((len(rows), self._n_classes), np.float32),
        )
        for batch in self._panels:
            batch.add_votes(votes, sizes, bins)
            remaining_trees -= batch.n_trees
            min_margin -= batch.lead - np.bincount(
                np.arange(len(rows)).repeat(sizes), batch.costs.take(bins), len(rows)
            )
            margins = [
                _vote_margin(votes, class_idx) for class_idx in range(self._n_classes)
            ]
            majority_wins = margins[self._usual] + min_margin > tolerance
            predictions[rows] = np.where(majority_wins, self._usual, votes.argmax(1))
            is_undecided = ~majority_wins & (
                np.maximum.reduce(margins) <= remaining_trees + tolerance
            )
            bins = bins[is_undecided.repeat(sizes)]
            rows, sizes, min_margin, votes = (
                values[is_undecided] for values in (rows, sizes, min_margin, votes)
            )
        return predictions


class MajorityVotePredictor:
    """Predict the same classes as a full vote of ``groups``, pruning splits of nodes below ``min_split`` rows."""

    def __init__(self, groups: Sequence[TreeGroup], min_split: int, n_features: int):
        n_classes = max([2, *(group.counts.shape[1] for group in groups)])
        batches = [
            _regroup_by_label(batch, n_classes)
            for batch in batched(groups, PANEL_TREES)
        ]
        self._forests = [
            _LabelForest(label_groups, min_split, n_features)
            for label_groups in zip(*batches)
        ]

    def of(self, vectors: SparseRows, n_labels: int) -> np.ndarray:
        """Return the predicted classes as a rows x labels array."""
        predictions = np.zeros((vectors.n_rows, n_labels), np.uint8)
        for rows, block in vectors.blocks(RANKED_ROWS, RANKED_ENTRIES):
            sorted_weights = _SortedWeights(block)
            for label_no, forest in enumerate(self._forests):
                predictions[rows, label_no] = forest.winners(sorted_weights)
        return predictions
