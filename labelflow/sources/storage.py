"""Shared cluster storage, checkpointing, and file system operations missing from the DataFrame API."""

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="labelflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_columnar(rows: DataFrame) -> DataFrame:
    """Checkpoint as Parquet, so wide, frequently read DataFrames benefit from compression and column pruning."""
    path = f"{create_scratch_folder(rows.sparkSession, 'columns')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
