"""Assign sparse vectors to small buckets so that similar vectors are likely to share a bucket."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import array_literal, with_pushdown_barrier
from labelflow.operators.lookup import HEAD_ENTRIES, Lookup
from labelflow.sources.storage import checkpoint

# A bucket that exceeds its target size by this factor holds near-duplicates, which term hashing cannot separate.
OVERFULL_FACTOR = 4
# Splitting a term lowers recall, so buckets grow while split terms have more than this fraction of assignments.
MAX_SPLIT_FRACTION = 0.2


class BucketingScheme:
    """A bucketing scheme that targets about ``bucket_rows`` rows of ``candidates`` per bucket.

    Each row is keyed by its ``n_keys`` highest-weighted terms. A hot term is partitioned by weighted
    MinHash, which tends to keep similar rows together. A partition that is still oversized is salted,
    and the ``k`` rows with the highest weight for its term (the most generic duplicates) are replicated
    to every sub-bucket. The number of hot terms is bounded by the vocabulary size; the number of
    oversized partitions is not, so those are kept in a table.

    The bucket size doubles, up to ``max_bucket_rows``, while too many assignments fall in hot terms.
    Unlike adding keys, enlarging buckets does not increase row replication.
    """

    def __init__(
        self,
        candidates: DataFrame,
        n_keys: int,
        bucket_rows: int,
        k: int,
        head_entries: int = HEAD_ENTRIES,
        max_bucket_rows: int = 0,
    ):
        self._n_keys = n_keys
        term_counts = (
            candidates.select(F.explode(_top_weighted_terms(n_keys)["feature_nos"]))
            .groupBy("col")
            .count()
        )
        sizes = dict(term_counts.collect())
        split_limit = MAX_SPLIT_FRACTION * sum(sizes.values())
        while (
            2 * bucket_rows <= max_bucket_rows
            and sum(n for n in sizes.values() if n > bucket_rows) > split_limit
        ):
            bucket_rows *= 2
        self.bucket_rows = bucket_rows
        skewed = {term: n for term, n in sizes.items() if n > bucket_rows}
        self._n_parts = [
            math.ceil(skewed.get(term, 1) / bucket_rows)
            for term in range(max(skewed, default=0) + 1)
        ]

        if max(self._n_parts) <= OVERFULL_FACTOR:
            candidates = candidates.limit(0)
        assigned = candidates.select(F.inline(self._filings(n_keys))).filter(
            f"n_parts > {OVERFULL_FACTOR}"
        )
        oversized = (
            assigned.groupBy("bucket")
            .count()
            .filter(f"count > {OVERFULL_FACTOR * bucket_rows}")
        )
        ranked = assigned.selectExpr(
            "*", "row_number() OVER (PARTITION BY bucket ORDER BY weight DESC) AS rank"
        )
        splits = oversized.join(ranked.filter(f"rank = {k}"), "bucket").selectExpr(
            "string(bucket)",
            f"(ceil(count / {bucket_rows}) AS n_pieces, weight AS plain)",
        )
        self._division_of = Lookup(checkpoint(splits), head_entries)

    def _filings(self, n_keys: int | str) -> Column:
        def assign_bucket(entry: Column) -> Column:
            term = entry["feature_nos"]
            n_parts = F.get(array_literal(self._n_parts, "int"), term)
            part_id = F.when(
                n_parts > 1, F.pmod(F.hash(_weighted_minhash(term)), n_parts)
            )
            bucket = F.shiftrightunsigned(F.xxhash64(term, part_id), 2)
            return F.struct(
                bucket.alias("bucket"),
                entry["weights"].alias("weight"),
                n_parts.alias("n_parts"),
            )

        return F.transform(_top_weighted_terms(n_keys), assign_bucket)

    def file(self, df: DataFrame, n_keys: str | None = None) -> DataFrame:
        """Add a ``buckets`` array column. The SQL expression ``n_keys`` can override the number of keys per row."""

        def salt_bucket(assignment: Column, split: Column) -> Column:
            bucket = assignment["bucket"]
            n_salts = split["n_pieces"]
            salt = F.coalesce(
                F.pmod(F.hash(bucket, "feature_nos", "weights"), n_salts), F.lit(0)
            )
            sub_buckets = F.sequence(bucket, bucket + n_salts - 1)
            return F.when(
                assignment["weight"] >= split["plain"], sub_buckets
            ).otherwise(F.array(bucket + salt))

        assigned = df.withColumn(
            "_filings", with_pushdown_barrier(self._filings(n_keys or self._n_keys))
        )
        with_splits = self._division_of.apply(
            assigned, F.col("_filings.bucket").cast("array<string>"), "_divisions"
        )
        buckets = F.flatten(F.zip_with("_filings", "_divisions", salt_bucket))
        return with_splits.withColumn("buckets", buckets).drop("_filings", "_divisions")


def _top_weighted_terms(n_keys: int | str) -> Column:
    return F.expr(
        f"slice(sort_array(arrays_zip(weights, feature_nos), false), 1, {n_keys})"
    )


def _weighted_minhash(term: Column) -> Column:
    """Sample one of the row's other terms in proportion to squared weight, using a hash seeded by ``term``."""

    def sampling_key(other_term: Column, weight: Column) -> Column:
        uniform = (F.hash(term, other_term).cast("double") + 2**31 + 0.5) / 2**32
        return F.struct(
            other_term == term,
            -F.log(uniform) / (weight * weight),
            other_term.alias("winner"),
        )

    return F.array_min(F.zip_with("feature_nos", "weights", sampling_key))["winner"]
