"""Per-task computation for ``neighbours``: exact distances within one size-bounded tile of rows."""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelflow.models.arrays import (
    SparseRows,
    flatten,
    list_parent_indices,
    concat_ranges,
    find_runs,
)

# Distances are rounded to nine decimal places so identical texts tie regardless of summation order.
SCALE = 10**9
ROWS_PER_PRODUCT = 1024
# A term gets a dense column if it is shared by more than one in this many pairs of rows.
PAIRS_PER_DENSE_TERM = 300
PRODUCTS_PER_BATCH = 1 << 16
NOT_FOUND = np.iinfo(np.int64).max


class _Vectors:
    """Sparse unit vectors, verb flags and buckets for the query or candidate side of a tile."""

    def __init__(self, rows: pa.Table):
        self.terms = flatten(rows["feature_nos"])
        self.weights = flatten(rows["weights"])
        self.sizes = pc.list_value_length(rows["feature_nos"]).to_numpy()
        self.stops = np.cumsum(self.sizes)
        self.flags = rows["starting_verb"].to_numpy()
        # A kind encodes (has terms, verb flag). Within a kind, cosine alone ranks candidates under any weighting.
        self.kinds = 2 * (self.sizes > 0) + self.flags
        buckets = flatten(rows["buckets"])
        row_idx = list_parent_indices(rows["buckets"])
        order = np.lexsort((self.kinds[row_idx], buckets))
        starts, _ = find_runs(buckets[order])
        bucket_rows = np.split(row_idx[order], starts[1:])
        self.buckets = dict(zip(buckets[order[starts]].tolist(), bucket_rows))

    def pieces(self, bucket: int) -> Iterator[tuple[np.ndarray, SparseRows]]:
        """Yield a bucket's row indices and vectors in chunks of bounded size."""
        bucket_rows = self.buckets[bucket]
        for rows in np.array_split(
            bucket_rows, math.ceil(len(bucket_rows) / ROWS_PER_PRODUCT)
        ):
            sizes = self.sizes[rows]
            entry_idx = concat_ranges(self.stops[rows] - sizes, self.stops[rows])
            terms = self.terms.take(entry_idx).astype(np.intp)
            yield rows, SparseRows(
                len(rows),
                np.arange(len(rows)).repeat(sizes),
                terms,
                self.weights.take(entry_idx),
            )


def _cosine_similarities(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute pairwise dot products, using dense multiplication for common terms and sparse sums for rare ones."""
    n_terms = 1 + max(side.feature.max(initial=0) for side in (left, right))
    n_left, n_right = (
        np.bincount(side.feature, minlength=n_terms) for side in (left, right)
    )
    n_pairs = n_left * n_right
    is_common = n_pairs * PAIRS_PER_DENSE_TERM > left.n_rows * right.n_rows
    column = np.cumsum(is_common) * is_common
    width = np.count_nonzero(is_common) + 1
    dense = [np.zeros((side.n_rows, width)) for side in (left, right)]
    for matrix, side in zip(dense, (left, right)):
        matrix.ravel()[side.row * width + column.take(side.feature)] = side.weight
    products = dense[0][:, 1:] @ dense[1][:, 1:].T

    is_rare = (n_pairs > 0) & ~is_common
    if not is_rare.any():
        return products
    left_rare, right_rare = (
        np.flatnonzero(is_rare.take(side.feature)) for side in (left, right)
    )
    right_rare = (
        np.sort(right.feature.take(right_rare) << 32 | right_rare) & (1 << 32) - 1
    )
    right_row = right.row.take(right_rare)
    right_weight = right.weight.take(right_rare)
    stops = np.cumsum(n_right * is_rare)
    for entries in np.array_split(
        left_rare, n_pairs @ is_rare // PRODUCTS_PER_BATCH + 1
    ):
        terms = left.feature.take(entries)
        n_matches = n_right.take(terms)
        left_idx = np.arange(len(entries)).repeat(n_matches)
        right_idx = (stops.take(terms) - n_matches.cumsum()).take(left_idx) + np.arange(
            len(left_idx)
        )
        flat_idx = (left.row.take(entries) * right.n_rows).take(
            left_idx
        ) + right_row.take(right_idx)
        np.add.at(
            products.ravel(),
            flat_idx,
            left.weight.take(entries).take(left_idx) * right_weight.take(right_idx),
        )
    return products


def _select_top_k_candidates(
    cosines: np.ndarray, kinds: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Return flat indices into candidates x queries that may be in a query's top ``k`` per kind, including ties."""
    flat_indices = []
    n_groups = 4 * k
    n_queries = cosines.shape[1]
    for start, length in zip(*find_runs(kinds)):
        kind_cosines = cosines[start : start + length]
        threshold = -np.inf
        if length > k:
            group_maxima = kind_cosines
            if length > n_groups:
                group_maxima = (
                    kind_cosines[: length - length % n_groups]
                    .reshape(-1, n_groups, n_queries)
                    .max(0)
                )
            threshold = np.sort(group_maxima, axis=0)[-k] - tolerance
        flat_indices.append(
            np.flatnonzero(kind_cosines >= threshold) + start * n_queries
        )
    return np.concatenate(flat_indices)


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Merge ``matches``, sorted by ``query_idx``, into ``top_k``, which has shape weightings x queries x k."""
    k, (starts, lengths) = top_k.shape[2], find_runs(query_idx)
    merged = np.concatenate([top_k, np.full_like(top_k, NOT_FOUND)], axis=2)
    for slot in range(k, 2 * k):
        merged[:, query_idx[starts], slot] = minima = np.minimum.reduceat(
            matches, starts, axis=1
        )
        matches = np.where(
            matches == minima.repeat(lengths, axis=1), NOT_FOUND, matches
        )
    return np.sort(merged, axis=2)[:, :, :k]


def _iter_bucket_similarities(
    queries: _Vectors, candidates: _Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate indices and cosines (candidates x queries) for each shared bucket, in chunks."""
    for bucket in queries.buckets.keys() & candidates.buckets.keys():
        for (query_chunk, query_vecs), (candidate_chunk, candidate_vecs) in product(
            queries.pieces(bucket), candidates.pieces(bucket)
        ):
            yield query_chunk, candidate_chunk, _cosine_similarities(
                candidate_vecs, query_vecs
            )


def _argsort_by_key(candidates: pa.Table) -> pa.Array:
    fields = candidates.select(["candidate"]).flatten()
    sort_keys = [(idx, "ascending") for idx in range(fields.num_columns)]
    return pc.sort_indices(fields, sort_keys, null_placement="at_start")


def nearest_in_tile(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    k: int,
    weightings: Sequence[Sequence[float]],
) -> pa.Table:
    """For each query and weighting, return the ``k`` nearest candidates that share a bucket with the query."""
    candidate_order = _argsort_by_key(candidate_rows).to_numpy()
    candidate_ranks = np.argsort(candidate_order)
    queries = _Vectors(query_rows)
    candidates = _Vectors(candidate_rows)
    text_scale, verb_scale = (
        SCALE * np.square(np.array(weightings, float)).T[:, :, None]
    )
    # Cosines that differ by less than this may round to the same distance.
    tolerance = 1 / text_scale.min() if text_scale.min() else np.inf
    # Pack each match into one integer: scaled distance in the high bits, tie-breaking candidate rank in the low bits.
    rank_bits = len(candidate_rows).bit_length()
    rank_mask = (1 << rank_bits) - 1
    top_k = np.full((len(weightings), len(query_rows), k), NOT_FOUND)

    for query_chunk, candidate_chunk, cosines in _iter_bucket_similarities(
        queries, candidates
    ):
        row, col = np.divmod(
            _select_top_k_candidates(
                cosines, candidates.kinds[candidate_chunk], k, tolerance
            ),
            len(query_chunk),
        )
        col, row = np.divmod(
            np.sort(col * len(candidate_chunk) + row), len(candidate_chunk)
        )
        query = query_chunk[col]
        candidate = candidate_chunk[row]
        sq_distance = (
            -2 * cosines[row, col]
            + (candidates.sizes[candidate] > 0)
            + (queries.sizes[query] > 0)
        )
        flags_differ = queries.flags[query] != candidates.flags[candidate]
        rank = candidate_ranks[candidate]
        matches = (
            np.rint(text_scale * sq_distance + verb_scale * flags_differ).astype(
                np.int64
            )
            << rank_bits
            | rank
        )
        chunk_top_k = top_k[:, query_chunk]
        for existing_rank in np.moveaxis(chunk_top_k & rank_mask, 2, 0):
            matches[existing_rank.take(col, axis=1) == rank] = NOT_FOUND
        top_k[:, query_chunk] = _merge_top_k(chunk_top_k, col, matches)

    weighting, query, _ = found = np.nonzero(top_k != NOT_FOUND)
    return pa.table(
        {
            "query": query_rows["query"].take(query),
            "weighting": weighting.astype(np.int32),
            "candidate": candidate_rows["candidate"].take(
                candidate_order[top_k[found] & rank_mask]
            ),
            "sq_distance": (top_k[found] >> rank_bits) / SCALE,
        }
    )
