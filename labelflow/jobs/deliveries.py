"""Incrementally update the clean table as new messages and labels arrive."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import quoted
from labelflow.operators.cleaning import (
    MESSAGE_COLUMNS,
    CleanTable,
    normalise_sides,
    outer_merge,
    fill_missing_labels,
)
from labelflow.operators.records import parse_records, get_rejected_records
from labelflow.operators.skew import having_keys
from labelflow.session import run_concurrently
from labelflow.sources import storage
from labelflow.sources.parts import (
    N_PARTS,
    Footprint,
    part_column,
    part_of_id,
    write_parts,
)
from labelflow.sources.tables import SCHEMAS, create_local_dataframe
from labelflow.sources.versions import VersionStore

# Once a partition's matched rows span this many batches, the next batch that touches it compacts them.
BATCHES_PER_COMPACTION = 20
_KIND = "matched sides"
_NEW_PAIRS = "both"
_ALL_PAIRS = "both_compacted"


@dataclass
class _PartitionPaths:
    """The current paths of one partition: its matched rows, and its unmatched rows by join side."""

    paired: list[str] = field(default_factory=list)
    waiting: dict[str, str] = field(default_factory=dict)


class IncrementalTable:
    """An incrementally maintained clean table, equivalent to a full rebuild after every batch.

    The table has ``n_parts`` partitions by id, and a batch reads and writes only the affected partitions.
    A message matched with an annotation is immutable, so a batch only appends its new matches. The few
    unmatched rows are stored separately and rewritten whenever their partition is updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: Sequence[str],
        n_parts: int = N_PARTS,
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        self.labels = list(labels)
        self._spark = spark
        self._batches = VersionStore(spark, path)
        self._n_parts = n_parts
        self._batches_per_compaction = batches_per_compaction

    def read(self) -> CleanTable:
        paths = (
            path
            for partition in self._parts().values()
            for path in (*partition.paired, *partition.waiting.values())
        )
        return CleanTable(self._rows(paths), self.labels)

    def merge(
        self,
        messages_df: DataFrame,
        categories_df: DataFrame,
        batch_no: int | None = None,
    ) -> None:
        """Merge a batch, using the next batch number by default. Previously ingested rows have no effect."""
        committed_batches = self._batches.finished()
        if batch_no in committed_batches:
            return
        if batch_no is not None and batch_no < max(committed_batches, default=0):
            raise ValueError(
                f"Batch {batch_no} is older than batch {max(committed_batches)}"
            )
        footprint = Footprint.of(
            messages_df.select("id").union(categories_df.select("id")), self._n_parts
        )
        partitions = {
            partition_no: partition
            for partition_no, partition in self._parts().items()
            if partition_no in footprint.parts
        }
        texts_df, annotations_df = normalise_sides(
            messages_df, categories_df, self.labels
        )
        existing_texts_df = texts_df.limit(0)
        existing_annotations_df = annotations_df.limit(0)
        if matched_paths := [
            path for partition in partitions.values() for path in partition.paired
        ]:
            matched_df = self._rows(matched_paths).filter(footprint.may_hold_ids)
            existing_texts_df, existing_annotations_df = _get_existing_matches(
                matched_df, texts_df, annotations_df
            )

        def read_unmatched(side: str) -> DataFrame:
            return self._rows(
                partition.waiting[side]
                for partition in partitions.values()
                if side in partition.waiting
            )

        join_inputs = [
            _flag_new_rows(
                texts_df, read_unmatched("messages_only"), existing_texts_df, "new_text"
            ),
            _flag_new_rows(
                annotations_df,
                read_unmatched("categories_only"),
                existing_annotations_df,
                "new_labels",
            ),
        ]
        joined_df = outer_merge(
            *run_concurrently(self._spark, storage.checkpoint, join_inputs),
            has_repeats=False,
        )
        new_df = fill_missing_labels(
            joined_df.filter("new_text OR new_labels"), self.labels
        )
        with self._batches.writing(batch_no) as batch_dir:
            write_parts(
                self._with_compacted(new_df, partitions).wide(),
                batch_dir,
                self._n_parts,
                [_KIND],
            )

    def _with_compacted(
        self, new_df: DataFrame, partitions: dict[int, _PartitionPaths]
    ) -> CleanTable:
        """Union a batch with the matched rows of partitions due for compaction, and tag rows by match status."""
        partitions_to_compact = [
            partition_no
            for partition_no, partition in partitions.items()
            if len(partition.paired) >= self._batches_per_compaction
        ]
        existing_df = self._rows(
            path
            for partition_no in partitions_to_compact
            for path in partitions[partition_no].paired
        )
        matched_df = existing_df.withColumn("matched", F.lit(_NEW_PAIRS))
        is_compacted = (F.col("matched") == _NEW_PAIRS) & part_of_id(
            self._n_parts
        ).isin(partitions_to_compact)
        match_status = (
            F.when(is_compacted, _ALL_PAIRS).otherwise(F.col("matched")).alias(_KIND)
        )
        return CleanTable(
            matched_df.union(new_df.select(matched_df.columns)).select(
                *MESSAGE_COLUMNS, match_status, "label_values"
            ),
            self.labels,
        )

    def _parts(self) -> dict[int, _PartitionPaths]:
        committed_dirs = set(self._batches.finished().values())
        paths_by_batch_partition = defaultdict(dict)
        for path in storage.glob(self._spark, f"{self._batches.path}/*/*=*/*=*"):
            batch_dir, column, partition_no, match_status = re.fullmatch(
                r"(.*)/([^/]*)=(\d+)/[^/]*=(\w+)", path
            ).groups()
            if column != part_column(self._n_parts):
                raise ValueError(
                    f"{self._batches.path} does not have {self._n_parts} parts"
                )
            if batch_dir in committed_dirs:
                paths_by_batch_partition[batch_dir, int(partition_no)][
                    match_status
                ] = path
        partitions = defaultdict(_PartitionPaths)
        for (_, partition_no), paths_by_status in paths_by_batch_partition.items():
            if _ALL_PAIRS in paths_by_status:
                partitions[partition_no].paired = [paths_by_status.pop(_ALL_PAIRS)]
            if _NEW_PAIRS in paths_by_status:
                partitions[partition_no].paired.append(paths_by_status.pop(_NEW_PAIRS))
            partitions[partition_no].waiting = paths_by_status
        return partitions

    def _rows(self, directories: Iterable[str]) -> DataFrame:
        schema = ", ".join(
            [SCHEMAS["messages"], *(f"{quoted(name)} int" for name in self.labels)]
        )
        if paths := list(directories):
            return CleanTable.from_wide(
                self._spark.read.schema(schema).parquet(*paths)
            ).rows
        return create_local_dataframe(
            self._spark, [], f"{SCHEMAS['messages']}, label_values string"
        )


def _get_existing_matches(
    matched_df: DataFrame, texts_df: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored texts and annotations that incoming rows could duplicate or join with.

    Another copy of a frequently forwarded message (a hot key) needs that id's annotations, but not all its texts.
    """
    text_key = f"xxhash64({', '.join(MESSAGE_COLUMNS)})"
    all_texts_key = "xxhash64(id, 'texts')"
    all_annotations_key = "xxhash64(id, 'annotations')"
    lookup_keys_df = storage.checkpoint(
        texts_df.selectExpr(
            f"explode(array({text_key}, {all_annotations_key})) AS need"
        )
        .union(
            annotations_df.selectExpr(
                f"explode(array({all_texts_key}, {all_annotations_key}))"
            )
        )
        .distinct()
    )

    def filter_by_keys(columns: list[str], *key_exprs: str) -> DataFrame:
        keyed_df = matched_df.selectExpr(
            *columns, f"explode(array({', '.join(key_exprs)})) AS need"
        )
        return having_keys(keyed_df, lookup_keys_df, "need").drop("need")

    return filter_by_keys(texts_df.columns, text_key, all_texts_key), filter_by_keys(
        annotations_df.columns, all_annotations_key
    )


def _flag_new_rows(
    incoming_df: DataFrame,
    unmatched_df: DataFrame,
    matched_df: DataFrame,
    flag_column: str,
) -> DataFrame:
    """Deduplicate one side of the join and add ``flag_column``, which is true for rows not yet matched."""
    pending_df = incoming_df.union(unmatched_df.select(incoming_df.columns))
    flagged_df = pending_df.selectExpr("*", "true AS new").union(
        matched_df.selectExpr("*", "false")
    )
    return flagged_df.groupBy(incoming_df.columns).agg(
        F.expr(f"every(new) AS {flag_column}")
    )


def merge_delivery(
    table: IncrementalTable, records_df: DataFrame, quarantine_path: str, batch_no: int
) -> None:
    """Merge incoming CSV records, and quarantine rejected ones with their source file and rejection reason."""
    quarantine_store = VersionStore(records_df.sparkSession, quarantine_path)
    if batch_no not in quarantine_store.finished():
        quarantine_store.write(get_rejected_records(records_df), batch_no)
    valid_df = storage.checkpoint(parse_records(records_df))
    table.merge(
        valid_df.filter("kind = 'messages'"),
        valid_df.filter("kind = 'categories'"),
        batch_no,
    )
