"""Find candidate duplicate passages in a corpus and assign all copies the same group key.

Each byte window selects a substring, its anchor, based only on its content (a mod-minimizer).
Identical windows select identical anchors, and adjacent windows usually share one. A window whose
anchor occurs in only one text chunk therefore appears in no other document. Every other window is
grouped by the first chunk containing its anchor (the ``home`` column). Copies of a long passage get
one group key for all their anchors, so they are shuffled intact. Hash collisions only add candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.buffers import (
    HASH_MULTIPLIER,
    binary_array,
    byte_view,
    extract_byte_ranges,
    hash_strings,
    runs_to_mask,
    lengths_to_offsets,
    sliding_uint64_windows,
)
from labelflow.llm.corpus import DOC_KEY_COLUMNS
from labelflow.models.arrays import find_runs
from labelflow.session import shuffle_partitions

# Longer texts are split into overlapping chunks to bound block and passage sizes.
WINDOWS_PER_CHUNK = 1 << 16
WINDOWS_PER_BATCH = 1 << 15
BLOCKS_PER_TASK = 16
# An anchor reference packs the anchor's hash, a flag set if several chunks in the block contain it, and a chunk index.
_CHUNK_BITS = 15
_ANCHOR_REF_BITS = _CHUNK_BITS + 1
_CHUNK_MASK = (1 << _CHUNK_BITS) - 1


def _find_anchor_positions(
    words: np.ndarray, width: int, n_candidates: int
) -> np.ndarray:
    """Return each window's anchor position, using the offset of its minimum-hash n-gram modulo ``n_candidates``.

    ``words`` holds the eight bytes starting at each position.
    """
    ngram_bytes = width + 1 - 2 * n_candidates
    positions = np.arange(len(words), dtype=np.uint32)
    minima = (
        (words & np.uint64(256**ngram_bytes - 1)) + np.uint64(1)
    ) * HASH_MULTIPLIER >> 32 << 32 | positions
    span = 1
    while span < 2 * n_candidates:
        step = min(span, 2 * n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    min_positions = minima.astype(np.uint32)
    return min_positions - (
        min_positions - positions[: len(min_positions)] >= n_candidates
    ) * np.uint32(n_candidates)


@dataclass
class _Block:
    """Text chunks (``pieces``) split into segments, which are runs of windows with the same anchor."""

    pieces: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, chunks: pa.Table, width: int) -> "_Block":
        # Number chunks deterministically so that a retried task produces the same group keys.
        chunks = chunks.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        data, offsets = byte_view(chunks["bytes"])
        words = sliding_uint64_windows(data)
        is_window = runs_to_mask(offsets[:-1], offsets[1:] - width + 1, offsets[-1])
        n_candidates = max((width - 6) // 2, 1)
        anchor_bytes = width + 1 - n_candidates
        starts, hashes = [], []
        for batch_start in range(0, offsets[-1] - width + 1, WINDOWS_PER_BATCH):
            batch_words = words[
                batch_start : batch_start + WINDOWS_PER_BATCH + 2 * n_candidates - 1
            ]
            anchors = _find_anchor_positions(batch_words, width, n_candidates).view(
                np.int32
            )
            anchors = np.where(
                is_window[batch_start : batch_start + len(anchors)], anchors, -1
            )
            segment_starts = np.flatnonzero(
                (np.diff(anchors, prepend=-1) != 0) & (anchors >= 0)
            )
            starts.append(segment_starts + batch_start)
            hashes.append(
                hash_strings(words, anchors[segment_starts] + batch_start, anchor_bytes)
            )
        return cls(
            chunks.drop_columns("bytes"),
            data,
            offsets,
            np.concatenate(starts),
            np.concatenate(hashes),
        )

    def segment_pieces(self) -> np.ndarray:
        return np.searchsorted(self.offsets, self.starts, "right") - 1


def _emit_anchor_refs(block_id: int, block: _Block, n_buckets: int) -> pa.Table:
    """Return one reference per distinct anchor in a block, packed into one row per hash bucket."""
    order = np.argsort(block.hashes)
    hashes = block.hashes[order]
    chunk_ids = block.segment_pieces()[order]
    run_starts, _ = find_runs(hashes)
    hashes = hashes[run_starts]
    first_chunk = np.minimum.reduceat(chunk_ids, run_starts)
    is_shared = np.maximum.reduceat(chunk_ids, run_starts) > first_chunk
    refs = hashes << _ANCHOR_REF_BITS | (
        is_shared << _CHUNK_BITS | first_chunk & _CHUNK_MASK
    ).astype(np.uint64)
    buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)
    run_starts, run_lengths = find_runs(buckets)
    return pa.table(
        {
            "bucket": buckets[run_starts],
            "block": np.full(len(run_starts), block_id, np.int32),
            "first_anchor": run_starts,
            "claims": binary_array(
                refs, lengths_to_offsets(run_lengths) * refs.itemsize
            ),
        }
    )


def _assign_anchor_groups(rows: pa.Table) -> pa.Table:
    """Return each block's shared anchors in this bucket, along with their group keys."""
    refs, offsets = byte_view(rows["claims"])
    refs, offsets = refs.view(np.uint64), offsets // 8
    row_ids = np.repeat(np.arange(len(rows)), np.diff(offsets))
    order = np.argsort(refs)
    run_starts, run_lengths = find_runs(refs[order] >> _ANCHOR_REF_BITS)
    is_shared = (run_lengths > 1) | (refs[order[run_starts]] >> _CHUNK_BITS & 1 == 1)
    order = order[np.repeat(is_shared, run_lengths)]
    run_lengths = run_lengths[is_shared]
    block_ids = rows["block"].to_numpy()
    chunk_keys = block_ids[row_ids[order]].astype(np.int64) << _CHUNK_BITS | (
        refs[order] & _CHUNK_MASK
    ).astype(np.int64)
    groups = np.full(len(refs), -1)
    groups[order] = np.repeat(
        np.minimum.reduceat(chunk_keys, lengths_to_offsets(run_lengths)[:-1]),
        run_lengths,
    )
    shared_idx = np.flatnonzero(groups >= 0)
    anchors = (
        shared_idx
        + (rows["first_anchor"].to_numpy() - offsets[:-1])[row_ids[shared_idx]]
    ).astype(np.int32)
    run_starts, run_lengths = find_runs(row_ids[shared_idx])
    return pa.table(
        {
            "block": block_ids[row_ids[shared_idx[run_starts]]],
            "anchors": binary_array(
                anchors, lengths_to_offsets(run_lengths) * anchors.itemsize
            ),
            "homes": binary_array(
                groups[shared_idx], lengths_to_offsets(run_lengths) * groups.itemsize
            ),
        }
    )


def _extract_passages(block: _Block, assignments: pa.Table, width: int) -> pa.Table:
    """Merge consecutive segments with the same chunk and group key into passages."""
    unique_hashes, anchors = np.unique(block.hashes, return_inverse=True)
    groups = np.full(len(unique_hashes), -1)
    groups[byte_view(assignments["anchors"])[0].view(np.int32)] = byte_view(
        assignments["homes"]
    )[0].view(np.int64)
    groups, chunk_ids = groups[anchors], block.segment_pieces()
    is_first = (np.diff(groups, prepend=-2) != 0) | (
        np.diff(chunk_ids, prepend=-1) != 0
    )
    groups, chunk_ids, starts = (
        groups[is_first],
        chunk_ids[is_first],
        block.starts[is_first],
    )
    stops = np.minimum(
        np.append(starts[1:], block.offsets[-1]) + width - 1,
        block.offsets[chunk_ids + 1],
    )
    groups, chunk_ids, starts, stops = (
        values[groups >= 0] for values in (groups, chunk_ids, starts, stops)
    )
    source_chunks = block.pieces.take(chunk_ids)
    return pa.table(
        {
            "home": groups,
            "doc_id": source_chunks["doc_id"],
            "text_hash": source_chunks["text_hash"],
            "start": source_chunks["start"].to_numpy()
            + starts
            - block.offsets[chunk_ids],
            "bytes": extract_byte_ranges(block.data, starts, stops),
        }
    )


def find_shared_passages(texts: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return ``(home, doc_id, text_hash, start, bytes)`` passages covering every window shared between documents.

    ``texts`` has the document key columns and a binary ``text``. Identical windows of ``width`` bytes get the same
    group key, ``home``. The text is shuffled once, into blocks of about ``block_bytes`` that are read twice.
    Anchors are deduplicated within blocks to limit skew: even the most frequent adds just one reference per block.
    """
    texts = texts.filter(F.length("text") >= width)
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = max(
        math.ceil(n_bytes / block_bytes / BLOCKS_PER_TASK),
        shuffle_partitions(texts.sparkSession),
    )
    n_blocks = n_tasks * max(math.ceil(n_bytes / block_bytes / n_tasks), 1)
    starts = F.sequence(F.lit(0), F.length("text") - width, F.lit(WINDOWS_PER_CHUNK))
    chunks = (
        texts.withColumn("start", F.explode(starts))
        .select(
            F.pmod(F.hash(*DOC_KEY_COLUMNS, "start"), F.lit(n_blocks)).alias("block"),
            *DOC_KEY_COLUMNS,
            "start",
            F.substring(
                "text", F.col("start") + 1, WINDOWS_PER_CHUNK + width - 1
            ).alias("bytes"),
        )
        .repartitionById(n_tasks, "block")
    )

    def emit_block_anchor_refs(key: tuple, rows: pa.Table) -> pa.Table:
        return _emit_anchor_refs(key[0].as_py(), _Block.of(rows, width), n_blocks)

    def extract_block_passages(rows: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_passages(_Block.of(rows, width), assignments, width)

    assignments = (
        chunks.groupBy("block")
        .applyInArrow(
            emit_block_anchor_refs,
            "bucket int, block int, first_anchor bigint, claims binary",
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_assign_anchor_groups, "block int, anchors binary, homes binary")
        .repartitionById(n_tasks, "block")
    )
    return (
        chunks.groupBy("block")
        .cogroup(assignments.groupBy("block"))
        .applyInArrow(
            extract_block_passages,
            "home bigint, doc_id bigint, text_hash bigint, start bigint, bytes binary",
        )
    )
