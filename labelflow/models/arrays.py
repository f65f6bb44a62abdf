"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
KEYS_PER_COUNT_CHUNK = 1 << 22


def flatten(lists: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_parent_indices(lists: ArrowColumn) -> np.ndarray:
    """For each element of ``flatten(lists)``, the row that holds it."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def to_equal_length_lists(values: np.ndarray | pa.Array, n_rows: int) -> pa.ListArray:
    """Cut flat ``values`` into ``n_rows`` lists of one length."""
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (len(values) // max(n_rows, 1))
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, stop)`` for each pair."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def find_runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length."""
    is_edge = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_edge[1:-1])
    edges = is_edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def count_keys_in_chunks(
    batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted distinct keys and their counts, for one bounded stretch of ``batches`` after another."""
    held, n_held = [], 0
    for keys in batches:
        held.append(keys)
        n_held += len(keys)
        if n_held >= KEYS_PER_COUNT_CHUNK:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, n_held = [], 0
    if n_held:
        yield np.unique(np.concatenate(held), return_counts=True)


def to_digit_matrix(strings: ArrowColumn, width: int) -> np.ndarray:
    """Strings of ``width`` digits as a matrix with a row per string."""
    joined = "".join(strings.to_numpy(zero_copy_only=False)).encode()
    return (np.frombuffer(joined, np.uint8) - ord("0")).reshape(len(strings), width)


def from_digit_matrix(digits: np.ndarray) -> pa.Array:
    """One string for each run of digits along the last axis."""
    characters = np.ascontiguousarray(digits + ord("0"), np.uint8)
    return pa.array(characters.view(f"S{digits.shape[-1]}").ravel()).cast(pa.string())


def feature_sort_keys(feature: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Integers in the order of feature and then falling weight, which is positive and of single precision."""
    return (feature.astype(np.int64) << 32) - weight.view(np.int32)


class SparseRows(NamedTuple):
    """The non-zero weights of some vectors, in the order of their rows."""

    n_rows: int
    row: np.ndarray
    feature: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, feature_nos: ArrowColumn, weights: ArrowColumn) -> "SparseRows":
        return cls(
            len(weights),
            list_parent_indices(weights),
            flatten(feature_nos),
            flatten(weights),
        )

    def reweighted(self, feature_nos: np.ndarray, factors: np.ndarray) -> "SparseRows":
        """Drop the features numbered -1, and give the others ``scaled`` and renumbered."""
        is_kept = feature_nos[self.feature] >= 0
        kept = SparseRows(self.n_rows, *(values[is_kept] for values in self[1:]))
        return kept.scaled(factors)._replace(feature=feature_nos[kept.feature])

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Multiply each feature by its factor, and scale all but the last to length 1."""
        weight = self.weight * factors[self.feature]
        is_scaled = self.feature < len(factors) - 1
        lengths = np.sqrt(np.bincount(self.row, weight * weight * is_scaled))
        return self._replace(weight=weight / np.where(is_scaled, lengths[self.row], 1))

    def to_lists(self) -> list[pa.ListArray]:
        """The columns that ``of`` takes."""
        offsets = self.row.searchsorted(np.arange(self.n_rows + 1)).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.feature, self.weight)
        ]

    def by_feature(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, features and single-precision weights, in the order of feature and then falling weight."""
        weight = self.weight.astype(np.float32)
        order = np.argsort(feature_sort_keys(self.feature, weight))
        return self.row[order], self.feature[order], weight[order]

    def blocks(
        self, max_rows: int, max_entries: int
    ) -> Iterator[tuple[slice, "SparseRows"]]:
        """Runs of rows within both limits. A row with more entries than that is a block of its own."""
        bounds, first = self.row.searchsorted(np.arange(self.n_rows + 1)), 0
        while first < self.n_rows:
            fitting = int(bounds.searchsorted(bounds[first] + max_entries, "right")) - 1
            stop = min(max(fitting, first + 1), first + max_rows)
            row, feature, weight = (
                values[bounds[first] : bounds[stop]] for values in self[1:]
            )
            yield slice(first, stop), SparseRows(
                stop - first, row - first, feature, weight
            )
            first = stop
