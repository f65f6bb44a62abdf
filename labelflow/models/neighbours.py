"""k-nearest-neighbour search over messages, by Euclidean distance between their feature vectors.

Queries and candidates both have an L2-normalised TF-IDF vector (``feature_nos``, ``weights``), ``starting_verb``
and a unique, non-null key of any orderable type: ``query`` or ``candidate``. Distance ties are broken by the
candidate key. Result rows are ``(query, weighting, candidate, sq_distance, neighbour_no)``, where
``weighting`` is an index into the list of block weights and ``neighbour_no`` is a 1-based rank.
"""

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.models.buckets import BucketingScheme
from labelflow.models.distances import nearest_in_tile
from labelflow.models.packing import pack_weights, unpack_weights
from labelflow.operators.features import DEFAULT_WEIGHTS, BlockWeights
from labelflow.operators.skew import attach, salted_join
from labelflow.session import task_slots
from labelflow.sources.storage import checkpoint
from labelflow.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

VECTOR_COLUMNS = ["feature_nos", "weights", "starting_verb"]
# A 96-bit hash makes key collisions unlikely even among trillions of vectors.
VECTOR_KEY = "(xxhash64({0}) AS high, hash({0}) AS low)".format(
    ", ".join(VECTOR_COLUMNS)
)
# Maximum rows per side (queries or candidates) that a task holds in memory at once.
MAX_TILE_ROWS = 200_000
# Small query sets are cheap to replicate, so their candidates are split into smaller tiles.
FEW_QUERIES, SMALL_TILE_ROWS = 1000, 20_000
AUDIT_SAMPLE_SIZE = 250
# Each widening doubles the bucket size and the keys per query; the keys per candidate lag by one round.
# A fixed limit keeps the work per query bounded.
MAX_WIDENINGS = 3
FALLBACK_BUCKET = -1


class NeighbourSearch:
    """Finds the ``k`` nearest ``candidates`` under each of ``weightings``.

    If the ``idf`` used to weight the vectors is provided, term counts are shuffled instead of weights.
    """

    def __init__(
        self,
        candidates: DataFrame,
        k: int,
        weightings: Sequence[BlockWeights] = (DEFAULT_WEIGHTS,),
        n_tasks: int | None = None,
        max_tile_rows: int = MAX_TILE_ROWS,
        idf: Sequence[float] | None = None,
    ):
        self._k, self._idf = k, idf
        self._weightings = list(weightings)
        self._n_tasks = n_tasks or task_slots(candidates.sparkSession)
        self._max_tile_rows = max_tile_rows
        # Among candidates with identical vectors, only the first k can ever rank in the top k.
        pruned = self._first(
            candidates.select("candidate", *VECTOR_COLUMNS),
            ["hash(weights)", *VECTOR_COLUMNS],
        )
        self._candidates = checkpoint(
            pruned.withColumn("row", F.monotonically_increasing_id())
        )

    def exact(self, queries: DataFrame) -> DataFrame:
        """Return the exact neighbours by brute force. All pairs are compared, so this suits small query sets."""
        combined = _both_sides(queries, self._candidates).withColumn(
            "buckets", F.expr("array(0L)")
        )
        return self._nearest(self._search(combined, n_shards=1))

    def approximate(
        self,
        queries: DataFrame,
        min_recall: float = 0.95,
        n_keys: int = 8,
        bucket_rows: int = 4000,
    ) -> DataFrame:
        """Return approximate neighbours with exact distances, without comparing all pairs.

        A query is compared only with the candidates in its buckets; see ``BucketingScheme``. Recall is estimated
        against an exact search on a sample. While it is below ``min_recall``, low-confidence queries are retried
        with wider buckets, keeping the best matches across rounds. If it is still too low after ``MAX_WIDENINGS``
        retries, a warning is logged. Queries are deduplicated by vector for the search.
        """
        keyed = checkpoint(
            queries.selectExpr(
                "query AS asker", f"{VECTOR_KEY} AS query", *VECTOR_COLUMNS
            )
        )
        distinct = checkpoint(
            keyed.groupBy("query", *VECTOR_COLUMNS).agg(F.expr("count(*) AS copies"))
        )
        neighbours = self._widen_until(distinct, min_recall, n_keys, bucket_rows)
        joined = salted_join(
            keyed.select("query", "asker"), neighbours, "query", has_repeats=False
        )
        return joined.drop("query").withColumnRenamed("asker", "query")

    def _widen_until(
        self, queries: DataFrame, min_recall: float, n_keys: int, bucket_rows: int
    ) -> DataFrame:
        ground_truth = self._audit(queries)
        # If a candidate shares no term with a query, its distance depends only on its verb flag and whether it
        # is empty. The first k of each such group therefore represent the rest and are compared with every query.
        fallbacks = self._first(
            self._candidates, ["starting_verb", "size(weights) = 0"]
        )
        fallbacks = fallbacks.selectExpr(
            "*", f"array({FALLBACK_BUCKET}L) AS buckets"
        ).toArrow()
        others = self._candidates.filter(
            ~F.col("row").isin(fallbacks["row"].to_pylist())
        )
        n_rows = queries.count() + others.count()
        pending = queries
        top_k = None
        max_bucket_rows = bucket_rows << MAX_WIDENINGS
        for attempt in range(MAX_WIDENINGS + 1):
            n_candidate_keys = n_keys << max(attempt - 1, 0)
            scheme = BucketingScheme(
                others,
                n_candidate_keys,
                bucket_rows,
                self._k,
                max_bucket_rows=max_bucket_rows,
            )
            bucket_rows = 2 * scheme.bucket_rows
            max_bucket_rows = 0
            n_shards = max(
                self._n_tasks, (n_keys << attempt) * (n_rows // self._max_tile_rows)
            )
            bucketed = scheme.file(
                _both_sides(pending, others),
                f"if(query IS NULL, {n_candidate_keys}, {n_keys << attempt})",
            )
            matches = self._search(bucketed, n_shards, fallbacks)
            top_k = checkpoint(
                self._nearest(
                    matches
                    if top_k is None
                    else matches.union(top_k.drop("neighbour_no"))
                )
            )
            recall, retry_cutoff = _estimate_recall_and_cutoff(
                top_k, ground_truth, min_recall
            )
            log.info(
                "Recall is %.3f with %d keys per message", recall, n_keys << attempt
            )
            if recall >= min_recall:
                return top_k
            pending = queries.join(
                top_k.filter(F.col("sq_distance") >= retry_cutoff), "query", "left_semi"
            )
        log.warning("The neighbour search reached a recall of only %.3f", recall)
        return top_k

    def _audit(self, queries: DataFrame) -> DataFrame:
        """Sample queries and return the squared distance to the ``farthest`` exact neighbour and a sample ``weight``.

        Uses priority sampling (Duffield, Lund and Thorup, 2007): a very frequent query is always
        sampled, and is weighted by its frequency.
        """
        ranked = queries.selectExpr(
            "*", f"copies / (query.low / {2**32}D + 0.5000001D) AS priority"
        )
        sampled = checkpoint(
            ranked.orderBy(F.desc("priority"), "query").limit(AUDIT_SAMPLE_SIZE)
        )
        threshold = sampled.selectExpr("min(priority)").scalar()
        weights = sampled.select(
            "query", F.greatest("copies", threshold).alias("weight")
        )
        max_distances = (
            self.exact(sampled)
            .groupBy("query", "weighting")
            .agg(F.expr("max(sq_distance) AS farthest"))
        )
        return checkpoint(max_distances.join(F.broadcast(weights), "query"))

    def _first(self, candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Return the first ``k`` candidates per group. Spark also applies the limit before the shuffle."""
        rank = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY candidate) AS rank"
        return (
            candidates.selectExpr("*", rank).filter(f"rank <= {self._k}").drop("rank")
        )

    def _nearest(self, matches: DataFrame) -> DataFrame:
        """Deduplicate and rank the matches, keeping the ``k`` nearest per query and weighting."""
        window_spec = "PARTITION BY query, weighting ORDER BY sq_distance, candidate"
        return (
            matches.repartition("query", "weighting")
            .groupBy("query", "weighting", "candidate")
            .agg(F.expr("min(sq_distance) AS sq_distance"))
            .selectExpr("*", f"row_number() OVER ({window_spec}) AS neighbour_no")
            .filter(f"neighbour_no <= {self._k}")
        )

    def _search(
        self, combined: DataFrame, n_shards: int, fallbacks: pa.Table | None = None
    ) -> DataFrame:
        """Replicate each row to the shards of its ``buckets`` and find the best matches in each tile."""
        k = self._k
        weightings = self._weightings
        idf = self._idf if n_shards > 1 else None

        def search_tile(tile: pa.Table) -> pa.Table:
            if idf:
                tile = unpack_weights(tile, idf)
            candidates = tile.filter(tile["query"].is_null()).select(
                ["candidate", *VECTOR_COLUMNS, "buckets"]
            )
            if fallbacks is not None:
                candidates = pa.concat_tables(
                    [candidates, fallbacks], promote_options="permissive"
                )
            return nearest_in_tile(
                tile.filter(tile["query"].is_valid()), candidates, k, weightings
            )

        schema = combined.selectExpr(
            "query", "0 AS weighting", "candidate", "0D AS sq_distance"
        ).schema
        if idf:
            # The rows are read twice (counted, then repartitioned) and are small enough to checkpoint once packed.
            combined = checkpoint(pack_weights(combined, idf))
        return (
            self._tiled(_replicate_to_shards(combined, n_shards))
            .groupBy("task", "shard", "tile")
            .applyInArrow(search_tile, schema)
        )

    def _tiled(self, sharded: DataFrame) -> DataFrame:
        """Partition the shards across tasks, splitting oversized shards into a grid of bounded-size tiles."""
        shard_counts = sharded.groupBy("shard").agg(
            F.count("query"), F.count("candidate")
        )
        # Safe to collect: there are about as many shards as tasks.
        sizes = shard_counts.collect()
        n_rows = sum(n_queries + n_candidates for _, n_queries, n_candidates in sizes)
        n_tasks = max(self._n_tasks, math.ceil(n_rows / self._max_tile_rows))
        shapes = [
            (shard, *_plan_tile_grid(*counts, n_rows / n_tasks))
            for shard, *counts in sizes
        ]
        oversized = [
            (shard, width, height)
            for shard, width, height in shapes
            if width * height > 1
        ]
        grids = create_local_dataframe(
            sharded.sparkSession, oversized, "shard int, across bigint, down bigint"
        )
        query_salt = "pmod(hash(query), across)"
        candidate_salt = "pmod(hash(candidate), down)"
        tiles = f"""CASE WHEN across IS NULL THEN array(0L)
            WHEN query IS NOT NULL THEN sequence({query_salt}, across * down - 1, across)
            ELSE sequence({candidate_salt} * across, ({candidate_salt} + 1) * across - 1) END"""
        return (
            attach(sharded, grids, "shard")
            .selectExpr("* EXCEPT (across, down)", f"explode({tiles}) AS tile")
            .selectExpr("*", f"int((shard + tile) % {n_tasks}) AS task")
            .repartitionById(n_tasks, "task")
        )


def _plan_tile_grid(
    n_queries: int, n_candidates: int, rows_per_task: float
) -> tuple[int, int]:
    """Return the number of query splits and candidate splits for a shard."""
    candidates_per_tile = (
        min(rows_per_task, SMALL_TILE_ROWS)
        if n_queries <= FEW_QUERIES
        else rows_per_task
    )
    return max(math.ceil(n_queries / rows_per_task), 1), max(
        math.ceil(n_candidates / candidates_per_tile), 1
    )


def _both_sides(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    return queries.select("query", *VECTOR_COLUMNS).unionByName(
        candidates.drop("row"), allowMissingColumns=True
    )


def _replicate_to_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Replicate each row to every ``shard`` that holds at least one of its ``buckets``."""
    shard_expr = f"pmod(hash(bucket), {n_shards})"
    shards = f"""if(size(buckets) = 0, array(pmod(hash(query), {n_shards})),
                    array_distinct(transform(buckets, bucket -> {shard_expr})))"""
    return df.selectExpr("*", f"explode({shards}) AS shard").selectExpr(
        "* EXCEPT (buckets)",
        f"filter(buckets, bucket -> {shard_expr} = shard)"
        f" || if(query IS NULL, array(), array({FALLBACK_BUCKET}L)) AS buckets",
    )


def _estimate_recall_and_cutoff(
    top_k: DataFrame, ground_truth: DataFrame, min_recall: float
) -> tuple[float, float]:
    """Return the estimated recall and the squared distance cutoff for retrying a query.

    A query is retried if its farthest neighbour is at or beyond the cutoff. Sampled queries below the cutoff
    account for at most half the misses that ``min_recall`` allows.
    """
    query_stats = (
        top_k.join(F.broadcast(ground_truth), ["query", "weighting"])
        .groupBy("query")
        .agg(
            F.max("sq_distance"),
            F.sum("weight"),
            F.expr("sum(if(sq_distance > farthest + 1e-8, weight, 0))"),
        )
        .drop("query")
        .collect()
    )
    if not query_stats:
        return 1.0, math.inf
    max_distances, weights, misses = np.array(sorted(query_stats)).T
    misses = np.cumsum(misses) / weights.sum()
    return 1 - misses[-1], float(
        max_distances[np.argmax(misses > (1 - min_recall) / 2)]
    )
