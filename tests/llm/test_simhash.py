import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from labelflow.llm import queries
from labelflow.llm.components import connected_components
from labelflow.llm.hamming_trie import find_hamming_edges
from labelflow.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.corpora import edge_case_rows, apply_random_edits, generate_text
from tests.support import to_multiset

MASK = (1 << 64) - 1


def partition(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(component) for node, component in components.items()}


def brute_force_clusters(fingerprints, max_distance):
    return partition(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) & MASK).bit_count() <= max_distance
        ],
    )


def brute_force(rows):
    doc_fingerprints = [
        (doc_id, simhash((text or "").encode())) for doc_id, text in rows
    ]
    clusters = brute_force_clusters(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in clusters[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        ("A b\tc\x0bd\r\n É", ["a b c d", "b c d É"]),
        ("x x x x x y\u00a0z", ["x x x x", "x x x x", "x x x y\u00a0z"]),
        (" Two  words ", ["two words"]),
        (" \n", []),
    ],
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(spark, text, shingles):
    hashes = (
        spark.range(1)
        .select([F.xxhash64(F.lit(shingle)) for shingle in shingles])
        .first()
    )
    expected = sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
    assert simhash(text.encode()) & MASK == expected


@pytest.mark.parametrize(
    ("distance", "capacity"), [(4, 10_000), (4, 150), (0, 10), (9, 10_000)]
)
def test_trie_join_components_match_brute_force(table, distance, capacity):
    rng = random.Random(distance)
    fingerprints = [0, MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(900):
        base = rng.choice([fingerprints[3], rng.choice(fingerprints)])
        fingerprints.append(
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
        )
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    edges_df = find_hamming_edges(
        table("fingerprint bigint", [(value,) for value in fingerprints]),
        distance,
        capacity,
    )
    assert partition(fingerprints, edges_df.collect()) == brute_force_clusters(
        fingerprints, distance
    )


def test_connected_components_of_chain_and_star_graphs(table):
    edges = (
        [(i, i + 1) for i in range(12)]
        + [(500, 100 + i) for i in range(60)]
        + [(-1, -1)]
    )
    actual = connected_components(table("a bigint, b bigint", edges)).collect()
    nodes = [node for node, _ in actual]
    assert partition(nodes, actual) == partition(nodes, edges)
    assert len(nodes) == 75


def test_deduplication_matches_brute_force_and_keeps_one_document_per_cluster(
    documents,
):
    rows = [
        *edge_case_rows(),
        *(
            (i, apply_random_edits(generate_text(i % 3, 900), i, i % 4))
            for i in range(90)
        ),
    ]
    docs_df = documents(rows)
    expected = list(brute_force(rows))
    assert to_multiset(
        find_near_duplicates(docs_df).select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected
        if doc_id == component_id
    }
    assert to_multiset(
        (row.doc_id, simhash((row.text or "").encode()))
        for row in deduplicated_df.collect()
    ) == to_multiset(representatives)


def test_empty_input_has_no_clusters(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint & MASK:016x}", component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in brute_force(sample_texts)
    ]
    assert to_multiset(queries.simhash_components(spark, sample_dir)) == to_multiset(
        expected
    )
