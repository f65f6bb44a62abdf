"""A merge-on-read table that upserts rows by key without rewriting unchanged data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.operators.skew import attach
from labelflow.sources.versions import VersionStore

BATCHES_PER_SNAPSHOT = 20


class UpsertTable:
    """A table that stores only the changed keys per batch and reads each key's rows from its latest batch.

    A full snapshot is written periodically, and subsequent reads start from it.
    Null keys are allowed only in the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.batches = VersionStore(spark, f"{path}/batches")
        self._snapshots = VersionStore(spark, f"{path}/snapshots")
        self._key = key
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        self.batches.write(df.selectExpr("*", f"{batch_no}L AS _batch"), batch_no)
        paths_by_batch = self._current_folders()
        if len(paths_by_batch) > self._batches_per_snapshot:
            self._snapshots.write(
                self._newest_rows(list(paths_by_batch.values())), max(paths_by_batch)
            )

    def read(self) -> DataFrame:
        return self._newest_rows(list(self._current_folders().values())).drop("_batch")

    def _current_folders(self) -> dict[int, str]:
        snapshots = self._snapshots.finished()
        start_batch_no = max(snapshots, default=0)
        paths_by_batch = self.batches.finished() | snapshots
        return {
            batch_no: paths_by_batch[batch_no]
            for batch_no in sorted(paths_by_batch)
            if batch_no >= start_batch_no
        }

    def _newest_rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"{self.batches.path} holds no finished batch")
        reader = self.batches.spark.read
        df = reader.parquet(*paths)
        if len(paths) == 1:
            return df
        changes_df = reader.schema(df.schema).parquet(*paths[1:])
        latest_batches_df = changes_df.groupBy(self._key).agg(
            F.expr("max(_batch) AS _newest")
        )
        return (
            attach(df, latest_batches_df, self._key)
            .filter("_batch = nvl(_newest, _batch)")
            .drop("_newest")
        )
