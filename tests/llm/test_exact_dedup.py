from collections import defaultdict

import numpy as np
import pytest

from labelflow.llm import queries, queries_sql
from labelflow.llm.exact_dedup import (
    Directory,
    ExactIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_matches_sql, to_multiset

ROWS = [
    *edge_case_rows(),
    *((i, "Forwarded ALERT" if i % 2 else "forwarded alert") for i in range(150)),
    *((200 + i, generate_text(i % 170, 12)) for i in range(200)),
    (500, "Ärger"),
    (501, "ärger"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, text.decode())
            for doc_id in ids
        )


def test_groups_match_brute_force(documents):
    assert to_multiset(
        find_exact_duplicates(documents(ROWS)).drop("text_hash")
    ) == to_multiset(brute_force(ROWS))


def test_index_handles_hash_collisions_and_overflow_pages(spark, documents, tmp_path):
    def weak_hash(text):
        return len(text) % 4 << 62

    index = ExactIndex.build(documents(ROWS), str(tmp_path), 30_000, weak_hash)
    assert index.directory.n_pages.max() > 1
    assert to_multiset(index.groups().drop("text_hash")) == to_multiset(
        brute_force(ROWS)
    )

    new_docs = documents(
        [
            (1, "FORWARDED alert"),
            (2, "forwarded alarm"),
            (3, None),
            (4, generate_text(3, 12)),
        ]
    )
    assert to_multiset(
        ExactIndex.open(spark, str(tmp_path), weak_hash).lookup(new_docs)
    ) == to_multiset([(1, 149), (3, 9002), (4, 373)])


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = Directory.grow(np.array([1, 1, 1, 1, 4, 5, 25, 3]), capacity=10)
    assert (directory.depth, directory.local_depths.tolist()) == (3, [1, 2, 3, 3])
    assert directory.n_pages.tolist() == [1, 1, 3, 1]
    assert directory.buckets(np.arange(8, dtype=np.uint64) << 61).tolist() == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_keeps_one_row_per_group_and_all_columns(
    documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("labelflow.llm.corpus.MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = documents(ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        (doc_id, text.encode())
        for doc_id, _, _, is_kept, text in brute_force(ROWS)
        if is_kept
    }
    assert to_multiset(
        (row.doc_id, (row.text or "").encode().lower())
        for row in deduplicated_df.collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_groups(documents):
    assert find_exact_duplicates(documents([])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries_sql.EXACT_DUPLICATES,
        sample_dir,
    )
