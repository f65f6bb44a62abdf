"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if their bytes are equal after lower-casing A-Z. The leading bits of a text's hash
select a directory slot, which points to a bucket: a key range processed by one task and stored as one
file. Hash collisions are resolved by chaining and byte comparison, so results never depend on the hash.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.buffers import lengths_to_offsets, split_batches_by_bytes
from labelflow.llm.corpus import select_keyed_text, keep_representatives
from labelflow.models.arrays import find_runs
from labelflow.session import broadcast, shuffle_partitions
from labelflow.sources.storage import checkpoint, create_scratch_folder

BUCKET_BYTES = 32 << 20
MIN_BUCKET_BYTES = 64 << 10
BLOCK_BYTES = 8 << 20
# The directory has at most 2 ** MAX_DEPTH slots. Beyond that, buckets use overflow pages.
MAX_DEPTH = 24
# Extra levels of bucket splits allowed beyond what uniformly distributed keys would need.
EXTRA_DEPTH = 3
MEMBER_BYTES = 256

HashFunction = Callable[[bytes], int]

# An entry is a distinct text with its members, each of which represents ``n_rows`` rows.
_ENTRY_SCHEMA = (
    "key bigint, text binary, members array<struct<doc_id: bigint, text_hash: bigint, n_rows: bigint>>, "
    "bucket int, overflows boolean"
)
_MEMBERS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("doc_id", "text_hash", "n_rows")])
)


class Directory:
    """Maps the leading ``depth`` bits of a key to a bucket. Buckets are numbered in key order."""

    def __init__(self, local_depths: np.ndarray, n_pages: np.ndarray):
        self.local_depths = local_depths.astype(np.int32)
        self.n_pages = n_pages.astype(np.int32)
        self.depth = int(local_depths.max())
        self._slots = np.repeat(
            np.arange(len(n_pages), dtype=np.int32),
            1 << (self.depth - self.local_depths),
        )
        self.first_pages = lengths_to_offsets(n_pages).astype(np.int32)

    @classmethod
    def grow(cls, range_sizes: np.ndarray, capacity: int) -> "Directory":
        """Build a directory by splitting buckets over ``capacity``, doubling the slots when a split needs more.

        ``range_sizes`` is the size in bytes of each equal-width key range; its length is a power of two. A bucket
        that covers one range and is still too large, e.g. due to a heavily duplicated text, gets overflow pages.
        """
        max_depth = len(range_sizes).bit_length() - 1
        offsets = lengths_to_offsets(range_sizes)
        depth, local_depths = 0, np.zeros(1, np.int64)
        while True:
            prefixes = np.arange(1 << depth) >> (depth - local_depths)
            shift = max_depth - local_depths
            bucket_sizes = offsets[(prefixes + 1) << shift] - offsets[prefixes << shift]
            needs_split = (bucket_sizes > capacity) & (local_depths < max_depth)
            if not needs_split.any():
                first_slots, _ = find_runs(prefixes << shift)
                return cls(
                    local_depths[first_slots],
                    np.maximum(-(-bucket_sizes[first_slots] // capacity), 1),
                )
            local_depths = local_depths + needs_split
            if local_depths.max() > depth:
                depth = depth + 1
                local_depths = np.repeat(local_depths, 2)

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        return self._slots[keys.view(np.uint64) >> 1 >> (63 - self.depth)]


def _merge_duplicate_entries(
    entries: Iterable[tuple[int, bytes, list]],
) -> pa.RecordBatch:
    """Merge entries with identical bytes, resolving hash collisions by chaining."""
    chains: dict[int, list[tuple[bytes, list]]] = {}
    for key, text, members in entries:
        chain = chains.setdefault(key, [])
        for existing_text, existing_members in chain:
            if existing_text == text:
                existing_members.extend(members)
                break
        else:
            chain.append((text, members))
    rows = [(key, *entry) for key in sorted(chains) for entry in chains[key]]
    schema = {"key": pa.int64(), "text": pa.binary(), "members": _MEMBERS_TYPE}
    return pa.record_batch(
        {
            name: pa.array([row[i] for row in rows], schema[name])
            for i, name in enumerate(schema)
        }
    )


def _iter_entries(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, list]]:
    return zip(
        *(batch[name].to_pylist() for name in ("key", "text", "members")), strict=True
    )


def _assign_pages(entries: pa.RecordBatch, directory: Directory) -> pa.RecordBatch:
    """Add each entry's ``bucket``, that bucket's ``overflows`` flag and the target ``page``.

    Input partitions are assigned to a bucket's pages round-robin, which is deterministic across task retries.
    """
    buckets = directory.buckets(entries["key"].to_numpy())
    n_pages = directory.n_pages[buckets]
    pages = directory.first_pages[buckets] + TaskContext.get().partitionId() % n_pages
    names = [*entries.column_names, "bucket", "overflows", "page"]
    return pa.record_batch([*entries.columns, buckets, n_pages > 1, pages], names)


def _preaggregate_entries(
    docs: DataFrame, hash_function: HashFunction, directory: Directory
) -> DataFrame:
    """Return entries with pages assigned, merging duplicates within each input block before any shuffle."""
    directory_bc = broadcast(docs.sparkSession, directory)

    def merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, BLOCK_BYTES):
            texts = [
                (text or b"").lower()
                for text in block["text"].cast(pa.binary()).to_pylist()
            ]
            keys = np.array([hash_function(text) for text in texts], np.uint64).view(
                np.int64
            )
            rows = zip(
                block["doc_id"].to_pylist(), block["text_hash"].to_pylist(), strict=True
            )
            entries = _merge_duplicate_entries(
                zip(keys.tolist(), texts, ([(*row, 1)] for row in rows), strict=True)
            )
            yield _assign_pages(entries, directory_bc.value)

    return select_keyed_text(docs).mapInArrow(
        merge_blocks, f"{_ENTRY_SCHEMA}, page int"
    )


def _plan_directory(entries: DataFrame, bucket_bytes: int) -> Directory:
    """Measure the size of fine-grained key ranges and build a directory with enough buckets for all tasks."""
    entry_bytes = F.length("text") + F.size("members") * MEMBER_BYTES
    entry_sizes = checkpoint(entries.select("key", entry_bytes.alias("load")))
    total_bytes = entry_sizes.agg(F.sum("load")).first()[0] or 1
    target_bytes = 2 * total_bytes // shuffle_partitions(entries.sparkSession)
    capacity = min(bucket_bytes, max(target_bytes, MIN_BUCKET_BYTES))
    max_depth = min(
        math.ceil(total_bytes / capacity).bit_length() + EXTRA_DEPTH, MAX_DEPTH
    )
    histogram = (
        entry_sizes.groupBy(F.shiftrightunsigned("key", 64 - max_depth))
        .agg(F.sum("load"))
        .toArrow()
    )
    range_sizes = np.zeros(1 << max_depth, np.int64)
    range_sizes[histogram[0].to_numpy()] = histogram[1].to_numpy()
    return Directory.grow(range_sizes, capacity)


def _merge_page(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one page's entries in a single task, streaming the input and holding each distinct text once."""
    bucket_metadata = {}

    def stream_entries() -> Iterator[tuple[int, bytes, list]]:
        for batch in filter(len, batches):
            bucket_metadata.update(
                bucket=batch["bucket"][0], overflows=batch["overflows"][0]
            )
            yield from _iter_entries(batch)

    page = _merge_duplicate_entries(stream_entries())
    for name, value in bucket_metadata.items():
        page = page.append_column(name, pa.repeat(value, len(page)))
    yield from split_batches_by_bytes([page], BLOCK_BYTES)


def _repartition_and_merge(
    entries: DataFrame, partition_col: str, n_pages: int
) -> DataFrame:
    return entries.repartitionById(n_pages, partition_col).mapInArrow(
        _merge_page, _ENTRY_SCHEMA
    )


def _head() -> Column:
    """Return an entry's representative: the member with the largest id, with ``n_rows`` summed over all members."""
    n_rows = F.aggregate(
        "members.n_rows", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return F.array_max("members").withField("n_rows", n_rows)


@dataclass(frozen=True)
class ExactIndex:
    """An index from each distinct text in a corpus to its rows, stored under ``path``.

    ``hash_function`` maps bytes to an unsigned 64-bit integer. It affects performance but not results.
    """

    spark: SparkSession
    path: str
    directory: Directory
    hash_function: HashFunction = xxhash.xxh3_64_intdigest

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_function: HashFunction = xxhash.xxh3_64_intdigest,
    ) -> "ExactIndex":
        """Index ``docs`` at a new shared ``path``. The directory is written last, as the completion marker."""
        spark = docs.sparkSession
        single_bucket = Directory(np.zeros(1), np.ones(1))
        directory = _plan_directory(
            _preaggregate_entries(docs, hash_function, single_bucket), bucket_bytes
        )
        entries = _preaggregate_entries(docs, hash_function, directory)
        _repartition_and_merge(
            entries, "page", int(directory.first_pages[-1])
        ).write.parquet(f"{path}/pages")
        buckets = {
            "bucket": np.arange(len(directory.n_pages)),
            "local_depth": directory.local_depths,
            "n_pages": directory.n_pages,
        }
        spark.createDataFrame(pa.table(buckets)).coalesce(1).write.parquet(
            f"{path}/directory"
        )
        return cls(spark, path, directory, hash_function)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        hash_function: HashFunction = xxhash.xxh3_64_intdigest,
    ) -> "ExactIndex":
        buckets = spark.read.parquet(f"{path}/directory").toArrow().sort_by("bucket")
        directory = Directory(
            buckets["local_depth"].to_numpy(), buckets["n_pages"].to_numpy()
        )
        return cls(spark, path, directory, hash_function)

    def _entries(self) -> DataFrame:
        """Read the stored entries and add ``head``, the representative of each entry's duplicate group.

        A group in an overflowing bucket may span several pages. One task per bucket then merges only the
        per-page representatives, so the members of a heavily duplicated text are never collected in one task.
        """
        entries = self.spark.read.parquet(f"{self.path}/pages").withColumn(
            "head", _head()
        )
        overflowing = np.flatnonzero(self.directory.n_pages > 1)
        if not len(overflowing):
            return entries
        bucket_partitions = self.spark.createDataFrame(
            pa.table(
                {
                    "bucket": overflowing.astype(np.int32),
                    "owner": np.arange(len(overflowing), dtype=np.int32),
                }
            )
        )
        overflow_entries = entries.filter("overflows")
        page_heads = overflow_entries.withColumn("members", F.array("head")).join(
            bucket_partitions, "bucket"
        )
        group_heads = (
            _repartition_and_merge(page_heads, "owner", len(overflowing))
            .select(F.explode(F.array(_head())).alias("total"), "members")
            .select("total", F.explode(F.array_distinct("members")).alias("head"))
        )
        resolved_entries = (
            overflow_entries.join(group_heads, "head")
            .drop("head")
            .withColumnRenamed("total", "head")
        )
        return entries.filter("NOT overflows").unionByName(resolved_entries)

    def groups(self) -> DataFrame:
        """Return the duplicate groups of the indexed documents; see ``find_exact_duplicates``."""
        members = self._entries().select("text", "head", F.inline("members"))
        return members.selectExpr(
            "doc_id",
            "text_hash",
            "head.doc_id AS keep_id",
            "head.n_rows AS group_size",
            "doc_id <=> head.doc_id AND text_hash = head.text_hash AS kept",
            "string(text) AS normalized",
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id)`` for the rows of ``docs`` whose text is already in the index."""
        probes = _preaggregate_entries(docs, self.hash_function, self.directory)
        contains_head = F.expr(
            "array_max(members).text_hash = head.text_hash AND array_max(members).doc_id <=> head.doc_id"
        )
        indexed = (
            self._entries()
            .filter(contains_head)
            .selectExpr("bucket", "key", "text", "head.doc_id AS keep_id")
        )
        matches = probes.join(indexed.distinct(), ["bucket", "key", "text"])
        return matches.select(F.explode("members.doc_id").alias("doc_id"), "keep_id")


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row to a group of exact duplicates, marking the row with the largest ``doc_id`` as kept.

    The output columns are ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and the
    ``normalized`` text. Null text is treated as empty, and null ids sort first. Identical rows all count
    towards ``group_size`` and get the same ``kept`` value. Other columns are ignored. The index is written
    to a scratch folder; use ``ExactIndex`` to persist it.
    """
    return ExactIndex.build(
        docs, create_scratch_folder(docs.sparkSession, "exact-index"), bucket_bytes
    ).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per group of exact duplicates, preserving all columns."""
    return keep_representatives(docs, find_exact_duplicates(docs))
