"""Versioned outputs. Overwrites and appends are safe because they add a folder and never delete one."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from labelflow.session import run_concurrently
from labelflow.sources import storage

COMMIT_MARKER = "_FINISHED"


class VersionStore:
    """Stores numbered, immutable versions as subfolders of ``path``.

    Each write attempt uses its own folder and adds a commit marker on success. Readers only see
    committed folders, so an interrupted write leaves the earlier versions in effect.
    Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def finished(self) -> dict[int, str]:
        """Return the committed folders keyed by version number, oldest first."""
        markers = storage.glob(self.spark, f"{self.path}/version-*/{COMMIT_MARKER}")
        folders = [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]
        return {int(folder.rsplit("-", 2)[1]): folder for folder in folders}

    def latest(self) -> str:
        folders = self._required()
        return folders[max(folders)]

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the folder for ``version`` (default: the next version) and commit it on success."""
        if version is None:
            version = max(self.finished(), default=-1) + 1
        folder = f"{self.path}/version-{version:010d}-{uuid.uuid4().hex[:12]}"
        yield folder
        storage.touch(self.spark, f"{folder}/{COMMIT_MARKER}")

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a version. If a version is written twice, readers see only one of the writes."""
        with self.writing(version) as folder:
            df.write.parquet(folder)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several named tables as one version, committed only after all writes succeed."""
        with self.writing() as folder:
            run_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{folder}/{name}"),
                tables,
            )

    def read_tables(self) -> dict[str, DataFrame]:
        paths = storage.glob(self.spark, f"{self.latest()}/[a-z]*")
        tables = run_concurrently(
            self.spark, lambda path: self.spark.read.parquet(path), paths
        )
        return {
            path.rpartition("/")[2]: table
            for path, table in zip(paths, tables, strict=True)
        }

    def read_latest(self) -> DataFrame:
        """Read the latest committed version. Use when each version is a full snapshot."""
        return self.spark.read.parquet(self.latest())

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions. Use when each version appends rows."""
        return self.spark.read.parquet(*self._required().values())

    def _required(self) -> dict[int, str]:
        folders = self.finished()
        if not folders:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return folders
