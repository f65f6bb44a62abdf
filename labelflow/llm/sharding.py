"""Partition a corpus into contiguous shards that minimise the maximum shard size, using only Spark SQL.

A distributed prefix sum gives each row a global byte offset, keeping the rows of a group adjacent.
A binary search then finds the smallest capacity at which greedy packing fits in the available shards.
Packing only looks up the groups at a few offsets, so it reads only small ranges of the group table.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.functions.columns import array_literal
from labelflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    materialise,
    join_doc_attributes,
)
from labelflow.llm.expressions import utf8_bytes
from labelflow.session import shuffle_partitions

RECORD_OVERHEAD_BYTES = 16
# Each read prefetches CUTS_PER_READ expected shard boundaries, with about GROUPS_PER_CUT groups before each.
CUTS_PER_READ = 48
GROUPS_PER_CUT = 768
MAX_GROUPS_PER_READ = 50_000
MAX_GROUPS_HELD = 200_000


class GroupExtent(NamedTuple):
    """A group's global byte range ``[start, stop)`` and its exclusive end row number, ``next_row``."""

    start: int
    stop: int
    next_row: int


class GroupIndex:
    """Random access to a materialised table of groups, backed by a bounded cache."""

    def __init__(self, groups: DataFrame):
        self._groups = groups.select(*GroupExtent._fields)
        self._held = []
        stats = groups.selectExpr(
            "count(*)", "nvl(max(stop), 0)", "nvl(max(stop - start), 0)"
        ).first()
        n_groups, self.length, self.largest = stats
        self.mean_size = self.length // max(n_groups, 1) + 1

    def larger_than(self, size: int) -> list[GroupExtent]:
        """Collect the groups larger than ``size``. There are fewer than ``length / size`` of them."""
        return [
            GroupExtent(*row)
            for row in self._groups.filter(F.expr("stop - start") > size).collect()
        ]

    def at(self, offset: int, stride: int) -> GroupExtent:
        """Return the group containing ``offset``. A cache miss also prefetches groups at intervals of ``stride``."""
        index = bisect_right(self._held, offset, key=lambda group: group.start) - 1
        if index >= 0 and offset < self._held[index].stop:
            return self._held[index]
        # Each greedy step undershoots its stride, so prefetch mostly on the near side of each expected offset.
        undershoot = GROUPS_PER_CUT * self.mean_size
        overshoot = GROUPS_PER_CUT * self.mean_size // 4
        before, after = (
            (undershoot, overshoot) if stride > 0 else (overshoot, undershoot)
        )
        expected_offsets = [offset + step * stride for step in range(CUTS_PER_READ)]
        predicates = [
            f"(stop > {target - before} AND start <= {target + after})"
            for target in expected_offsets
        ]
        distance = F.expr(f"greatest(start - {offset}, {offset} - stop + 1)")
        nearest = self._groups.filter(" OR ".join(predicates)).orderBy(distance)
        cached = self._held if len(self._held) < MAX_GROUPS_HELD else []
        self._held = sorted(
            {*cached, *(GroupExtent(*row) for row in nearest.take(MAX_GROUPS_PER_READ))}
        )
        return self.at(offset, stride)

    def floor(self, offset: int, stride: int) -> int:
        """Return the last group boundary at or before ``offset``."""
        return self.length if offset >= self.length else self.at(offset, stride).start

    def ceiling(self, offset: int, stride: int) -> int:
        return 0 if offset <= 0 else self.at(min(offset, self.length) - 1, stride).stop


def _fits_in_shards(index: GroupIndex, n_shards: int, capacity: int) -> bool:
    """Return whether greedy packing fits all groups into ``n_shards`` shards of ``capacity`` bytes."""
    offset = 0
    for n_remaining in range(n_shards, 0, -1):
        if index.length - offset > n_remaining * capacity:
            return False
        offset = index.floor(offset + capacity, capacity)
    return offset == index.length


def find_min_capacity(index: GroupIndex, n_shards: int) -> int:
    """Find the minimum feasible capacity by exponential then binary search, as it is close to its lower bound."""
    low = max(-(-index.length // n_shards), index.largest) - 1
    step = index.mean_size
    while not _fits_in_shards(index, n_shards, low + step):
        low, step = low + step, 2 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if _fits_in_shards(index, n_shards, mid) else (mid, high)
    return high


def find_shard_boundaries(index: GroupIndex, n_shards: int) -> list[GroupExtent]:
    """Return the last group of each non-empty shard, such that no shard exceeds the minimum feasible capacity.

    Greedy packing would leave all the spare capacity in the last shards. Instead, each boundary is placed
    as close to an even split of the remaining bytes as the capacity allows: no later than the forward
    greedy boundary and no earlier than the backward greedy boundary.
    """
    capacity = find_min_capacity(index, n_shards)
    lower_bounds = [index.length]
    while len(lower_bounds) < n_shards:
        lower_bounds.append(index.ceiling(lower_bounds[-1] - capacity, -capacity))
    oversized = index.larger_than(index.length // n_shards)
    last_groups, offset = [], 0
    while offset < index.length:
        large_sizes = [
            group.stop - group.start for group in oversized if group.start >= offset
        ]
        target_size = (index.length - offset - sum(large_sizes)) // max(
            len(lower_bounds) - len(large_sizes), 1
        ) + 1
        target_offset = min(offset + target_size, index.length)
        nearest = min(
            index.at(target_offset - 1, target_size)[:2],
            key=lambda boundary: abs(boundary - target_offset),
        )
        split_point = max(
            nearest, lower_bounds.pop(), index.ceiling(offset + 1, target_size)
        )
        offset = (
            split_point
            if split_point - offset <= capacity
            else index.floor(offset + capacity, capacity)
        )
        last_groups.append(index.at(offset - 1, target_size))
    return last_groups


def _assign_row_offsets(df: DataFrame) -> DataFrame:
    """Assign a global ``start`` offset and ``row_no`` to ``(row, group, order, size)`` rows.

    Prefix sums are computed per range partition and shifted by the totals of the preceding partitions.
    A large group can span many partitions.
    """
    n_parts = shuffle_partitions(df.sparkSession)
    order = ["group", "order", F.xxhash64(F.to_json("row"))]
    ranged = materialise(
        df.repartitionByRange(n_parts, *order).withColumn(
            "part", F.spark_partition_id()
        ),
        "ranges",
    )
    totals = {
        part: sums
        for part, *sums in ranged.groupBy("part")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    }
    bytes_before, rows_before = (
        array_literal(
            [0, *accumulate(totals.get(part, (0, 0))[i] for part in range(n_parts))],
            "bigint",
        )[F.col("part")]
        for i in range(2)
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranged.repartitionById(n_parts, "part").select(
        "row",
        "group",
        "size",
        (bytes_before + F.sum("size").over(window) - F.col("size")).alias("start"),
        (rows_before + F.row_number().over(window) - 1).alias("row_no"),
    )


def _lookup_shard(
    row_no: Column, first_rows: Sequence[int], low: int, high: int
) -> Column:
    """Build a balanced CASE expression that binary searches shards ``[low, high)`` for ``row_no``."""
    if high - low <= 1:
        return F.lit(low)
    mid = (low + high) // 2
    left = _lookup_shard(row_no, first_rows, low, mid)
    right = _lookup_shard(row_no, first_rows, mid, high)
    return F.when(row_no < first_rows[mid], left).otherwise(right)


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it, replacing any columns with those names.

    Shards are contiguous when sorted by ``group`` and then ``order``, and never split a group. Null group
    keys form one group, and a size that is null or below 1 counts as 1. Trailing shards stay empty if there
    are too few groups. All columns are shuffled twice, so pass narrow rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.greatest(size.cast("long"), F.lit(1))
    keyed = df.select(
        F.struct("*").alias("row"),
        group.alias("group"),
        order.alias("order"),
        size.alias("size"),
    )
    layout = materialise(_assign_row_offsets(materialise(keyed, "sizes")), "line")
    groups = layout.groupBy("group").agg(
        F.min("start").alias("start"),
        F.expr("max(start + size) AS stop"),
        F.expr("max(row_no) + 1 AS next_row"),
    )
    index = GroupIndex(materialise(groups.drop("group").orderBy("start"), "groups"))
    first_rows = [
        0,
        *(extent.next_row for extent in find_shard_boundaries(index, n_shards)[:-1]),
    ]
    shard = _lookup_shard(F.col("row_no"), first_rows, 0, len(first_rows))
    slot = F.col("row_no") - array_literal(first_rows, "bigint")[shard]
    return layout.select(
        F.col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return a ``(doc_id, text_hash, size, text_crc32, shard, slot)`` manifest with one row per document.

    A document's size is its UTF-8 byte length plus the record overhead. Identical texts form a group, and
    groups are sorted by digest, giving a reproducible pseudo-random order. Null text is treated as empty.
    Null ids sort first in their group, duplicate rows each get a slot, and other columns are ignored.
    """
    text_bytes = utf8_bytes("text")
    manifest = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS,
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    return assign_shards(
        manifest, n_shards, F.col("size"), F.col("digest"), F.col("doc_id")
    ).drop("digest")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write full document rows as Parquet to new ``path/shard=N`` directories, sorted by ``slot``.

    Duplicate rows are written consecutively and share the slot of the first.
    """
    slots = (
        shard_documents(docs, n_shards)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(F.min("shard").alias("shard"), F.min("slot").alias("slot"))
    )
    sharded = (
        join_doc_attributes(docs, slots)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sharded.write.partitionBy("shard").parquet(path)
