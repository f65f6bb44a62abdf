"""Near-duplicate detection using SimHash fingerprints, a trie self-join and connected components."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.llm.corpus import select_keyed_text, keep_representatives
from labelflow.llm.expressions import utf8_bytes
from labelflow.llm.hamming_trie import BITS, NODE_CAPACITY, find_hamming_edges
from labelflow.operators.skew import attach
from labelflow.sources.storage import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed integer.

    A bit is set if it is set in the XXH64 hashes of more than half the shingles, counting repeats.
    The text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint)`` for every row."""

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [simhash(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = select_keyed_text(docs).withColumn("text", utf8_bytes("text"))
    return texts.mapInArrow(
        hash_texts, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_capacity: int = NODE_CAPACITY,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the cluster's smallest id) and
    ``kept`` (true for the row with that id). Fingerprints are deduplicated first, so exact duplicates
    add no cost to the self-join.

    Null texts and texts with no words have fingerprint 0, which is matched like any other. Null ids
    sort last. Duplicate rows get the same result. Other columns are ignored.
    """
    hashed = checkpoint(compute_fingerprints(docs, shingle_words))
    rank = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(
            F.min(rank).alias("first"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct, max_distance, node_capacity)
    )
    # Most documents are singleton clusters and can be excluded from the following joins.
    clustered = checkpoint(
        attach(distinct, components.toDF("fingerprint", "component"), "fingerprint")
        .filter("component IS NOT NULL OR n_rows > 1")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = checkpoint(
        clustered.groupBy("component").agg(F.min("first").alias("head"))
    )
    representatives = checkpoint(
        attach(clustered, representatives, "component").select("fingerprint", "head")
    )
    min_rank = F.coalesce("head", rank)
    return attach(hashed, representatives, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        min_rank["doc_id"].alias("component_id"),
        (min_rank == rank).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id and preserving all columns."""
    return keep_representatives(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
