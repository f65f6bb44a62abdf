"""Exact substring deduplication: remove long substrings that already occur in an earlier document.

``anchors`` groups the candidate duplicate passages. Each group is a small, highly repetitive
collection whose earlier documents are loaded into a run-length index and whose later documents are
queried against it (``run_index``). Matches of the minimum length are marked and merged into spans.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.anchors import find_shared_passages
from labelflow.llm.buffers import (
    byte_view,
    extract_byte_ranges,
    group_start_mask,
    mask_to_runs,
    rebatch_by_group,
)
from labelflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    select_keyed_text,
    materialise,
    join_doc_attributes,
)
from labelflow.llm.expressions import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    span,
    utf8_bytes,
)
from labelflow.llm.run_index import match_earlier_documents
from labelflow.session import shuffle_partitions

MIN_MATCH_BYTES = 50
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 2 << 20
SHARDS_PER_TASK = 4
SPAN_BYTES = 32


def _match_shard_spans(shard: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's matched spans, then the unmatched spans of salted groups along with their bytes."""
    data, offsets = byte_view(shard["bytes"])
    is_group_start = group_start_mask(shard, ["home", "slice"])
    groups = np.cumsum(is_group_start) - 1
    docs = np.cumsum(group_start_mask(shard, ["home", "slice", "doc_id"]))
    is_matched, is_new = match_earlier_documents(
        data, offsets, groups, docs - docs[is_group_start][groups], width
    )
    is_undecided = is_new & np.repeat(
        shard["n_slices"].to_numpy() > 1, np.diff(offsets)
    )
    for mask in (is_matched, is_undecided):
        starts, stops = mask_to_runs(mask)
        stops = stops + width - 1
        passage_ids = np.searchsorted(offsets, starts, "right") - 1
        source_rows = shard.select([*DOC_KEY_COLUMNS, "start"]).take(passage_ids)
        shift = source_rows["start"].to_numpy() - offsets[passage_ids]
        columns = {
            "doc_id": source_rows["doc_id"],
            "text_hash": source_rows["text_hash"],
            "start": starts + shift,
            "stop": stops + shift,
            "undecided": (
                extract_byte_ranges(data, starts, stops)
                if mask is is_undecided
                else pa.nulls(len(starts), pa.binary())
            ),
        }
        yield from pa.table(columns).to_batches()


def _match_in_shards(passages: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Find matches per ``home`` group, salting groups larger than ``shard_bytes`` into slices of about that size."""
    group_sizes = materialise(
        passages.groupBy("home").agg(F.sum(F.length("bytes")).alias("n_bytes")), "loads"
    )
    n_shards = (group_sizes.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes
    n_tasks = max(
        n_shards // SHARDS_PER_TASK, shuffle_partitions(passages.sparkSession)
    )
    skewed = group_sizes.select(
        "home", F.ceil(F.col("n_bytes") / shard_bytes).alias("n_slices")
    ).filter("n_slices > 1")

    def match_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, ["home", "slice"], shard_bytes, "bytes"):
            yield from _match_shard_spans(shard, width)

    return (
        passages.join(broadcast_if_small(skewed), "home", "left")
        .fillna({"n_slices": 1})
        .withColumn("slice", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), "n_slices"))
        .repartition(n_tasks, "home", "slice")
        .sortWithinPartitions("home", "slice", "doc_id")
        .mapInArrow(
            match_shards,
            "doc_id bigint, text_hash bigint, start bigint, stop bigint, undecided binary",
        )
    )


def _match_across_slices(undecided_spans: DataFrame, width: int) -> DataFrame:
    """Find cross-slice duplicates among the windows with no earlier match in their own slice.

    The per-slice pass leaves one document per slice and window, so partitioning by window has no hot keys.
    """
    windows = undecided_spans.select(
        "*", F.explode(F.sequence(F.lit(0), F.length("undecided") - width)).alias("at")
    ).select(
        *DOC_KEY_COLUMNS,
        (F.col("start") + F.col("at")).alias("start"),
        F.substring("undecided", F.col("at") + 1, width).alias("window"),
    )
    return (
        windows.withColumn("first_id", F.expr("min(doc_id) OVER (PARTITION BY window)"))
        .filter("doc_id > first_id")
        .select(*DOC_KEY_COLUMNS, "start", (F.col("start") + width).alias("stop"))
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, text_hash, removed)`` for each document that ``remove_repeats`` would shorten.

    ``block_bytes`` and ``shard_bytes`` limit per-task memory and do not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long")
    texts = (
        select_keyed_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text", utf8_bytes("text"))
    )
    passages = materialise(
        find_shared_passages(texts, min_bytes, block_bytes), "passages"
    )
    shard_spans = materialise(
        _match_in_shards(passages, min_bytes, shard_bytes), "matches"
    )
    matches = shard_spans.filter("undecided IS NULL").drop("undecided")
    matches = matches.union(
        _match_across_slices(shard_spans.filter("undecided IS NOT NULL"), min_bytes)
    )
    spans = F.collect_set(span(F.col("start"), F.col("stop")))
    return matches.groupBy(DOC_KEY_COLUMNS).agg(merge_spans(spans).alias("removed"))


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_MATCH_BYTES, **limits: int
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes for every row.
    Matches are computed on the original input and never cross documents. A span may split a multi-byte
    character, so pass ``kept`` through ``make_valid_utf8`` to get text.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Other columns are ignored. ``limits`` are forwarded to
    ``find_repeated_spans``.
    """
    spans = find_repeated_spans(docs, min_bytes, **limits)
    docs_with_spans = join_doc_attributes(
        select_keyed_text(docs), spans, F.size("removed") * SPAN_BYTES
    )
    return docs_with_spans.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array().cast(SPANS_TYPE)).alias("removed"),
        F.nvl2(
            "removed",
            remove_spans(utf8_bytes("text"), F.col("removed")),
            utf8_bytes("text"),
        ).alias("kept"),
    )
