import random
import zlib
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from labelflow.llm import queries, sharding
from labelflow.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpora import edge_case_rows
from tests.support import to_multiset


@cache
def best_capacity(sizes, n_shards):
    if n_shards == 1 or not sizes:
        return sum(sizes)
    return min(
        max(sum(sizes[:split]), best_capacity(sizes[split:], n_shards - 1))
        for split in range(1, len(sizes) + 1)
    )


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert list(shards) == list(range(len(shards)))
    return list(shards.values())


@pytest.mark.parametrize(
    ("n_shards", "n_hot_rows", "groups_per_read"),
    [(7, 0, 6), (12, 100, 1000), (1, 0, 1000)],
)
def test_minimizes_max_shard_size(
    table, monkeypatch, n_shards, n_hot_rows, groups_per_read
):
    monkeypatch.setattr(sharding, "MAX_GROUPS_PER_READ", groups_per_read)
    rng = random.Random(n_shards)
    rows = [(i, rng.randrange(70), rng.randint(1, 90)) for i in range(200)]
    rows += [(200 + i, 66, 50) for i in range(n_hot_rows)]
    sharded_df = assign_shards(
        table("id int, key int, size int", rows),
        n_shards,
        F.col("size"),
        F.col("key"),
        F.col("id"),
    )
    shards = group_by_shard(sharded_df.collect())

    assert [tuple(row)[:3] for shard in shards for row in shard] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    assert all(
        left[-1].key != right[0].key
        for left, right in zip(shards, shards[1:], strict=False)
    )
    group_sizes = tuple(
        sum(size for _, row_key, size in rows if row_key == key) for key in range(70)
    )
    assert max(sum(row.size for row in shard) for shard in shards) == best_capacity(
        group_sizes, n_shards
    )
    assert len(shards) == n_shards


def test_edge_case_rows_are_sharded_and_written(spark, documents, tmp_path):
    docs = documents(edge_case_rows())
    shards = group_by_shard(shard_documents(docs, 40).collect())
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    expected = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    assert to_multiset(
        (row.doc_id, row.size, row.text_crc32) for shard in shards for row in shard
    ) == to_multiset(expected)
    assert sum(len({row.text_crc32 for row in shard}) for shard in shards) == len(
        {data for _, data in encoded}
    )

    write_shards(docs, str(tmp_path / "shards"), 3)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns)
    ) == to_multiset(docs)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_input_returns_no_shards(documents):
    assert shard_documents(documents([]), 4).collect() == []


def test_query_balances_all_documents_across_forty_shards(
    spark, sample_dir, sample_texts
):
    shards = group_by_shard(queries.balanced_shards(spark, sample_dir).collect())
    assert len(shards) == 40
    texts = dict(sample_texts)
    group_sizes = defaultdict(int)
    for row in (row for shard in shards for row in shard):
        group_sizes[texts.pop(row.doc_id)] += row.size
    assert not texts
    assert max(sum(row.size for row in shard) for shard in shards) == best_capacity(
        tuple(group_sizes.values()), 40
    )
