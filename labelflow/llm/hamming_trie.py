"""Hamming distance self-join of 64-bit fingerprints, by traversing pairs of binary trie nodes.

A node pair is pruned as soon as its prefixes differ in more bits than the error budget allows.
The budget can grow with the depth: if two fingerprints differ in at most d bits, then in
one of d + 1 evenly spaced rotations their first j of d + 1 blocks differ in fewer than j bits, for every
j (the cycle lemma). So there is one trie per rotation, and each is pruned aggressively near its root.

Spark joins expand the top levels of the tries, until both nodes of a pair are small enough for one task.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm.buffers import group_start_mask, rebatch_by_group
from labelflow.llm.corpus import broadcast_if_small
from labelflow.sources.storage import checkpoint

BITS = 64
NODE_CAPACITY = 100_000
# Number of bits to descend in each round of Spark joins.
STRIDE = 4
PAIRS_PER_BATCH = 1 << 16
_NODE_PAIR_COLUMNS = ["rotation", "depth", "left", "right"]


def error_budget(depth, max_distance: int):
    """Return the maximum number of mismatches allowed in the first ``depth`` bits."""
    return (depth * (max_distance + 1) - 1) // BITS


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    suffix_mask = a ^ b
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_mask |= suffix_mask >> shift
    return BITS - np.bitwise_count(suffix_mask).astype(np.int64)


class _Tries:
    """Path-compressed binary tries over ranges of sorted, distinct keys.

    Leaf ``i`` is key ``i``. The internal node that separates keys ``i - 1`` and ``i`` has id ``n + i``.
    """

    def __init__(self, keys: np.ndarray, range_starts: np.ndarray):
        self.keys = keys
        self.first, self.last = np.tile(np.arange(len(keys)), (2, 2))
        self.depth = np.full(2 * len(keys), BITS)
        self.children = np.zeros((2, 2 * len(keys)), np.int64)
        self.roots = self._grow(
            range_starts, np.append(range_starts[1:], len(keys)) - 1
        )

    def _grow(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        nodes, is_internal = first.copy(), first < last
        if is_internal.any():
            low, high = first, last = first[is_internal], last[is_internal]
            depth = _common_prefix_length(self.keys[first], self.keys[last])
            split_bit = 1 << (BITS - 1 - depth).astype(np.uint64)
            while (high - low > 1).any():
                middle = (low + high) // 2
                is_set = self.keys[middle] & split_bit != 0
                low = np.where(is_set, low, middle)
                high = np.where(is_set, middle, high)
            node_ids = nodes[is_internal] = len(self.keys) + high
            self.first[node_ids], self.last[node_ids], self.depth[node_ids] = (
                first,
                last,
                depth,
            )
            self.children[:, node_ids] = self._grow(
                np.append(first, high), np.append(low, last)
            ).reshape(2, -1)
        return nodes

    def link(self, pairs: np.ndarray, max_distance: int) -> np.ndarray:
        """Traverse the given node pairs and return a connected component label for each key.

        Pairs whose keys are all in one component already are also pruned, so a dense cluster of
        near-duplicates costs far less than enumerating its edges.
        """
        labels, run_ids = np.tile(np.arange(len(self.keys)), (2, 1))
        stack = [pairs]
        while stack:
            a, b = pairs = stack.pop()
            if len(a) > PAIRS_PER_BATCH:
                stack.extend(np.array_split(pairs, 2, axis=1))
                continue
            depth = np.minimum(self.depth[a], self.depth[b])
            first = self.first[pairs]
            prefix_diff = (self.keys[first[0]] ^ self.keys[first[1]]) >> (
                BITS - depth
            ).astype(np.uint64)
            is_connected = (labels[first[0]] == labels[first[1]]) & (
                run_ids[first] == run_ids[self.last[pairs]]
            ).all(0)
            is_candidate = (
                np.bitwise_count(prefix_diff) <= error_budget(depth, max_distance)
            ) & ~is_connected
            if (is_edge := is_candidate & (depth == BITS)).any():
                labels = _merge_components(labels, pairs[:, is_edge])
                run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
            if (is_internal := is_candidate & (depth < BITS)).any():
                stack.append(self._descend(*pairs[:, is_internal]))
        return labels

    def _descend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Split the shallower node of each pair. A node paired with itself gives three pairs."""
        a, b = np.where(self.depth[a] <= self.depth[b], [a, b], [b, a])
        (left, right), is_self = self.children[:, a], a == b
        left_partner, right_partner = np.where(is_self, [left, right], b)
        return np.concatenate(
            [
                [left, left_partner],
                [right, right_partner],
                [left[is_self], right[is_self]],
            ],
            axis=1,
        )


def _merge_components(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := labels[edges[:, labels[edges[0]] != labels[edges[1]]]]).size:
        np.minimum.at(labels, edges.max(0), edges.min(0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _traverse_node_pairs(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Traverse complete node pairs and emit edges linking each fingerprint to the smallest in its component."""
    group_starts = np.flatnonzero(group_start_mask(table, _NODE_PAIR_COLUMNS))
    tries = _Tries(table["key"].to_numpy().view(np.uint64), group_starts)
    is_self = (table["left"].to_numpy() == table["right"].to_numpy())[group_starts]
    labels = tries.link(
        np.where(is_self, tries.roots, tries.children[:, tries.roots]), max_distance
    )
    fingerprints = table["fingerprint"].to_numpy()
    component_min = fingerprints.copy()
    np.minimum.at(component_min, labels, fingerprints)
    has_edge = component_min[labels] != fingerprints
    return pa.record_batch(
        {"a": component_min[labels][has_edge], "b": fingerprints[has_edge]}
    )


def _key_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", BITS - depth)


def _explode_rotations(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    shifts = [BITS * block // (max_distance + 1) for block in range(max_distance + 1)]
    keys = [
        F.shiftleft("fingerprint", n).bitwiseOR(
            F.shiftrightunsigned("fingerprint", BITS - n)
        )
        for n in shifts
    ]
    return fingerprints.select(
        "fingerprint", F.posexplode(F.array(keys)).alias("rotation", "key")
    )


def _expand_node_pairs(
    pairs: DataFrame, keys: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Return the descendant pairs at ``next_depth`` that are within the error budget."""
    nodes = keys.groupBy(
        "rotation",
        _key_prefix(depth).alias("parent"),
        _key_prefix(next_depth).alias("prefix"),
    ).count()
    children = nodes.groupBy("rotation", "parent").agg(
        F.collect_list(F.struct("prefix", "count"))
    )
    return (
        pairs.join(children.toDF("rotation", "left", "lefts"), ["rotation", "left"])
        .join(children.toDF("rotation", "right", "rights"), ["rotation", "right"])
        .select("rotation", "rights", F.explode("lefts").alias("a"))
        .select("rotation", "a", F.explode("rights").alias("b"))
        .filter(
            f"a.prefix <= b.prefix AND bit_count(a.prefix ^ b.prefix) <= {error_budget(next_depth, max_distance)}"
        )
        .selectExpr(
            "rotation",
            "a.prefix AS left",
            "b.prefix AS right",
            "greatest(a.count, b.count) AS size",
        )
    )


def _join_descendant_keys(pairs: DataFrame, keys: DataFrame, depth: int) -> DataFrame:
    nodes = pairs.filter("size > 1 OR left != right").select(
        "rotation",
        "left",
        "right",
        F.explode(F.array_distinct(F.array("left", "right"))).alias("prefix"),
    )
    members = keys.withColumn("prefix", _key_prefix(depth)).join(
        broadcast_if_small(nodes), ["rotation", "prefix"]
    )
    return members.withColumn("depth", F.lit(depth)).select(
        *_NODE_PAIR_COLUMNS, "key", "fingerprint"
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, node_capacity: int = NODE_CAPACITY
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialised, with distinct values in its ``fingerprint`` column. No task loads
    a node with more than ``node_capacity`` keys or emits more edges than it has keys.
    """
    if not 0 <= max_distance < BITS or node_capacity < 1:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1}, and the capacity positive"
        )
    keys = _explode_rotations(fingerprints, max_distance)
    depth = BITS // (max_distance + 1)
    nodes = keys.groupBy("rotation", _key_prefix(depth).alias("prefix")).count()
    pairs = checkpoint(
        nodes.selectExpr(
            "rotation", "prefix AS left", "prefix AS right", "count AS size"
        )
    )
    fits_in_task = F.col("size") <= node_capacity
    task_inputs = []
    while True:
        task_inputs.append(
            _join_descendant_keys(pairs.filter(fits_in_task), keys, depth)
        )
        if pairs.filter(~fits_in_task).isEmpty():
            break
        next_depth = min(depth + STRIDE, BITS)
        pairs = checkpoint(
            _expand_node_pairs(
                pairs.filter(~fits_in_task), keys, depth, next_depth, max_distance
            )
        )
        depth = next_depth

    def traverse_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, _NODE_PAIR_COLUMNS, NODE_CAPACITY):
            yield _traverse_node_pairs(table, max_distance)

    partitioned = (
        reduce(DataFrame.union, task_inputs)
        .repartition(*_NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*_NODE_PAIR_COLUMNS, "key")
    )
    return partitioned.mapInArrow(traverse_tries, "a bigint, b bigint")
