"""Tests for incremental merges, corrections and upserts on stored tables."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from labelflow.jobs.corrections import CorrectedTable
from labelflow.jobs.deliveries import IncrementalTable, merge_delivery
from labelflow.jobs.upserts import UpsertTable
from labelflow.operators.cleaning import clean
from labelflow.plans.dataset import Dataset
from labelflow.sources.versions import VersionStore
from tests.support import to_multiset

LABELS = ["a", "b"]


def at(hour):
    return datetime(2025, 3, 1, hour)


def test_late_match_replaces_null_padded_row_but_keeps_empty_annotation(
    spark, table, tmp_path
):
    target = IncrementalTable(spark, str(tmp_path), LABELS)
    initial_messages = [
        (1, "waits", None, "news"),
        (2, "has an empty annotation", None, "news"),
    ]
    target.merge(
        table("messages", initial_messages),
        table("categories", [(2, None), (3, "a-0;b-0")]),
    )
    late_labels = table("categories", [(1, "a-1;b-0"), (2, "a-1;b-1")])
    target.merge(table("messages", [(3, "late", None, "news")]), late_labels)
    assert to_multiset(
        target.read().rows.select("id", "genre", "label_values")
    ) == to_multiset(
        [(1, "news", "10"), (2, "news", "??"), (2, "news", "11"), (3, "news", "00")]
    )


def test_incremental_merges_match_full_rebuild_regardless_of_batching(
    spark, table, odd_dir, tmp_path
):
    dataset = Dataset(spark, odd_dir)
    rng = random.Random(3)
    sources = {
        name: dataset.table(name).collect() for name in ("messages", "categories")
    }
    target = IncrementalTable(
        spark, str(tmp_path), dataset.labels, n_parts=3, batches_per_compaction=2
    )
    for fraction in (0.2, 0.6, 1, 0.3):
        target.merge(
            *(
                table(name, rng.sample(rows, int(fraction * len(rows))))
                for name, rows in sources.items()
            )
        )
    assert to_multiset(target.read().rows) == to_multiset(dataset.clean().rows)
    assert not any(
        "version-0000000000" in path for path in target.read().rows.inputFiles()
    )


def test_single_id_batch_reads_and_writes_only_its_partition(
    spark, table, tmp_path, monkeypatch
):
    target = IncrementalTable(spark, str(tmp_path), LABELS)
    messages = table(
        "messages", [(message_id, "text", None, "news") for message_id in range(100)]
    )
    target.merge(
        messages,
        table("categories", [(message_id, "a-1;b-0") for message_id in range(30, 130)]),
    )
    read_paths = []
    original_parquet = type(spark.read).parquet
    with monkeypatch.context() as patched:
        patched.setattr(
            type(spark.read),
            "parquet",
            lambda reader, *paths: read_paths.extend(paths)
            or original_parquet(reader, *paths),
        )
        target.merge(messages.limit(0), table("categories", [(5, "a-1;b-1")]))
    (written_partition,) = tmp_path.glob("version-0000000001-*/part*")
    assert read_paths and all(
        f"/{written_partition.name}/" in path for path in read_paths
    )
    assert to_multiset(target.read().rows.select("label_values")) == {
        ("10",): 100,
        ("??",): 29,
        ("11",): 1,
    }
    with pytest.raises(ValueError, match="parts"):
        IncrementalTable(spark, str(tmp_path), LABELS, n_parts=5).read()


def test_merge_delivery_is_idempotent_and_quarantines_rejects(spark, table, tmp_path):
    lines = ["id,message,original,genre", "1,fine,,news", '2,"broken,,news']
    records = table(
        "csv_records",
        [
            (record_id, 9, "messages", at(1), line)
            for record_id, line in enumerate(lines)
        ],
    )
    target = IncrementalTable(spark, f"{tmp_path}/clean", LABELS)
    for _ in range(2):
        merge_delivery(target, records, f"{tmp_path}/rejects", batch_no=1)
    assert to_multiset(target.read().rows) == to_multiset(
        [(1, "fine", None, "news", "??")]
    )
    rejected_df = VersionStore(spark, f"{tmp_path}/rejects").read_all()
    assert to_multiset(
        rejected_df.select("record_id", "file_id", "csv_text", "reason")
    ) == to_multiset([(2, 9, lines[2], "bad_quoting")])
    with pytest.raises(ValueError, match="older"):
        merge_delivery(target, records, f"{tmp_path}/rejects", batch_no=0)


@pytest.fixture
def corrected(spark, table, tmp_path):
    messages = table(
        "messages", [(1, "text", None, "news"), (None, "no id", None, "news")]
    )
    target = CorrectedTable(spark, str(tmp_path))
    target.start_from(
        clean(messages, table("categories", [(1, "a-0;b-0"), (1, "a-0;b-1")]))
    )
    return target


def read_table_state(target):
    return to_multiset(target.read().rows.select("id", "label_values", "correction_id"))


def test_stale_or_replayed_correction_never_overwrites_newer_one(corrected, table):
    newer_df = table(
        "label_corrections", [(5, 1, "a-1;b-1", at(2)), (6, 9, None, at(2))]
    )
    older_df = table(
        "label_corrections", [(7, 1, "a-2;b-2", at(1)), (4, 1, "a-2;b-0", at(2))]
    )
    for batch_df in (newer_df, older_df, newer_df):
        corrected.apply(batch_df)
        assert read_table_state(corrected) == to_multiset(
            [(1, "11", 5), (9, "??", 6), (None, "??", None)]
        )


def test_interrupted_write_preserves_previous_table_state(
    corrected, table, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    initial_state = read_table_state(corrected)
    batch_df = table("label_corrections", [(5, 1, "a-1;b-1", at(2))])
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr("labelflow.sources.storage.touch", raise_interrupt)
        corrected.apply(batch_df)
    assert read_table_state(corrected) == initial_state
    corrected.apply(batch_df)
    assert (1, "11", 5) in read_table_state(corrected)


def test_snapshots_reduce_files_read_without_changing_rows(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), "id", batches_per_snapshot=2)
    for batch_no in (0, 1, 2, 2, 3):
        target.upsert(
            spark.range(batch_no, batch_no + 2).withColumn("by", F.lit(batch_no)),
            batch_no,
        )
    assert dict(target.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert not any("version-0000000001" in path for path in target.read().inputFiles())
