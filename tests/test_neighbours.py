import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from labelflow.models import neighbours
from labelflow.models.buckets import BucketingScheme
from labelflow.models.neighbours import NeighbourSearch
from labelflow.models.packing import pack_weights
from labelflow.operators.features import with_tfidf
from labelflow.operators.splits import with_fold
from tests.support import to_multiset, collect_column

VECTOR_SCHEMA = "feature_nos array<int>, weights array<double>, starting_verb boolean"


def sq_distances(queries, candidates, block_weights=(1, 0.5)):
    """Compute pairwise squared Euclidean distances between collected vector rows using dense matrices."""

    def to_dense(rows):
        matrix = np.zeros((len(rows), 5001))
        for i, row in enumerate(rows):
            matrix[i, row.feature_nos] = np.multiply(row.weights, block_weights[0])
            matrix[i, -1] = row.starting_verb * block_weights[1]
        return matrix

    left = to_dense(queries)
    right = to_dense(candidates)
    return ((left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T).round(9)


def brute_force_predictions(queries, candidates, k=5, block_weights=(1, 0.5)):
    order = np.argsort(sq_distances(queries, candidates, block_weights), kind="stable")
    label_votes = [
        zip(*(candidates[i].label_values for i in nearest)) for nearest in order[:, :k]
    ]
    return [
        "".join(Counter(sorted(votes)).most_common(1)[0][0] for votes in row)
        for row in label_votes
    ]


def random_vectors(n_rows, seed):
    """Generate random sparse vectors, including empty ones and one duplicated across a third of the rows."""
    rng, rows = np.random.default_rng(seed), []
    for key in rng.permutation(n_rows).tolist():
        terms = np.sort(rng.choice(40, rng.integers(0, 6), replace=False))
        weights = rng.uniform(0.1, 1, len(terms))
        vector = (
            terms.tolist(),
            (weights / np.linalg.norm(weights)).tolist(),
            bool(rng.random() < 0.3),
        )
        rows.append((key, *(vector if key % 3 else ([1, 2], [0.6, 0.8], True))))
    return rows


@pytest.fixture(scope="module")
def sides(table):
    return (
        table(f"query int, {VECTOR_SCHEMA}", random_vectors(90, 1)),
        table(f"candidate int, {VECTOR_SCHEMA}", random_vectors(300, 2)),
    )


def test_search_widening_is_bounded_and_limited_to_uncertain_queries(
    sides, monkeypatch, caplog
):
    monkeypatch.setattr(neighbours, "MAX_WIDENINGS", 1)
    query_counts = []
    original_fn = neighbours._both_sides
    monkeypatch.setattr(
        neighbours,
        "_both_sides",
        lambda *args: query_counts.append(args[0].count()) or original_fn(*args),
    )
    assert (
        NeighbourSearch(sides[1], 4)
        .approximate(sides[0], 0.999, n_keys=1, bucket_rows=2)
        .count()
        == 4 * 90
    )
    n_audited, n_initial, n_widened = query_counts
    assert n_widened < n_initial == n_audited and "recall of only" in caplog.text


def test_near_duplicates_keep_high_recall_with_bounded_buckets(table):
    def generate_near_duplicates(keys):
        """Yield vectors that share twelve terms, each with one extra randomly weighted term."""
        rng = np.random.default_rng(len(keys))
        for key in keys:
            weights = np.array([1] * 12 + [rng.uniform(1.1, 3)])
            terms = [*range(12), int(rng.integers(12, 2000))]
            yield key, terms, (weights / np.linalg.norm(weights)).tolist(), False

    queries = table(f"query int, {VECTOR_SCHEMA}", generate_near_duplicates(range(100)))
    candidates = table(
        f"candidate int, {VECTOR_SCHEMA}", generate_near_duplicates(range(2000))
    )
    bucketed_df = BucketingScheme(candidates, 8, bucket_rows=25, k=5).file(candidates)
    assert max(Counter(sum(collect_column(bucketed_df, "buckets"), [])).values()) <= 100
    assert to_multiset(
        BucketingScheme(candidates, 8, bucket_rows=25, k=5, head_entries=2).file(
            candidates
        )
    ) == to_multiset(bucketed_df)

    search = NeighbourSearch(candidates, 5)
    neighbours_df = search.approximate(queries, min_recall=0, bucket_rows=25)
    assert (
        to_multiset(neighbours_df) & to_multiset(search.exact(queries))
    ).total() >= 0.95 * 500


def test_recall_is_weighted_by_query_frequency(table):
    # The duplicated query shares only its lower-weight term with its nearest candidate, so one bucket key misses it.
    duplicate_rows = [(key, [0, 1], [0.8, 0.6], False) for key in range(1000, 1200)]
    exact_match_rows = [(key, [key], [1.0], False) for key in range(2, 400)]
    candidates = table(
        f"candidate int, {VECTOR_SCHEMA}", [*exact_match_rows, (999, [1], [1.0], False)]
    )
    queries = table(f"query int, {VECTOR_SCHEMA}", exact_match_rows + duplicate_rows)
    neighbours_df = NeighbourSearch(candidates, 1).approximate(queries, n_keys=1)
    assert (
        collect_column(neighbours_df.filter("query >= 1000"), "candidate")
        == [999] * 200
    )


def test_returns_all_candidates_when_fewer_than_k(sides):
    queries, candidates = sides
    assert (
        NeighbourSearch(candidates.limit(3), 5).approximate(queries).count() == 3 * 90
    )
    assert NeighbourSearch(candidates.limit(0), 5).approximate(queries).isEmpty()
    assert NeighbourSearch(candidates, 5).approximate(queries.limit(0)).isEmpty()


def test_packing_weights_as_term_counts_preserves_neighbours(table):
    rng = np.random.default_rng(0)
    rows = random_vectors(30, 3)
    idf = rng.uniform(1, 9, 40)
    for key in range(30, 130):
        terms = np.sort(rng.choice(40, 4, replace=False))
        weights = idf[terms] * [1, *rng.integers(1, 4, 2), 300 if key < 40 else 1]
        rows.append(
            (key, terms.tolist(), (weights / np.linalg.norm(weights)).tolist(), False)
        )
    queries, candidates = (
        table(f"{key_col} int, {VECTOR_SCHEMA}", rows)
        for key_col in ("query", "candidate")
    )
    assert (
        collect_column(
            pack_weights(candidates, idf.tolist()).filter("candidate >= 40"), "weights"
        )
        == [None] * 90
    )
    neighbours_df = NeighbourSearch(candidates, 3, idf=idf.tolist()).approximate(
        queries
    )
    assert to_multiset(neighbours_df) == to_multiset(
        NeighbourSearch(candidates, 3).exact(queries)
    )


def test_bucket_size_grows_to_avoid_splitting_most_terms(table):
    candidates = table(
        f"candidate int, {VECTOR_SCHEMA}",
        [(key, [key % 4], [1.0], False) for key in range(120)],
    )
    scheme = BucketingScheme(candidates, 8, bucket_rows=10, k=5, max_bucket_rows=80)
    assert scheme.bucket_rows == 40
    assert (
        list(
            Counter(
                sum(collect_column(scheme.file(candidates), "buckets"), [])
            ).values()
        )
        == [30] * 4
    )


@pytest.mark.parametrize("n_candidates", [50_000, 150_000])
def test_tile_size_for_few_queries_stays_bounded_as_candidates_grow(
    spark, sides, n_candidates
):
    df = spark.range(-100, n_candidates).selectExpr(
        "if(id < 0, id, NULL) AS query",
        "if(id < 0, NULL, id) AS candidate",
        "0 AS shard",
    )
    tiled_df = NeighbourSearch(sides[1], 4, n_tasks=1)._tiled(df)
    assert max(collect_column(tiled_df.groupBy("tile").count(), "count")) < 21_000
