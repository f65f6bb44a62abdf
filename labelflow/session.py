"""SparkSession defaults and helpers for cluster parallelism, broadcasts and concurrent jobs."""

import pickle
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Text processing is expensive per byte, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every id seen, so use RocksDB to avoid the JVM heap limit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Folds and micro-batches repeat the same query plans; these two settings enable codegen reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Operators also work with other sessions."""
    builder = SparkSession.builder.appName("labelflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def task_slots(spark: SparkSession) -> int:
    """Return the default parallelism, used as the cluster's number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object, using cloudpickle to include this package's class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    n_threads: int = CONCURRENT_JOBS,
) -> list:
    """Run independent Spark jobs concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
