"""Spark session configuration and a helper for running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Required for correct results and skew handling.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # JSON with duplicate keys is not treated as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE split skewed join partitions, even if a later stage then needs an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Most landing files are small. By default Spark packs only 32 into a task, which produces small files in bronze too.
    "spark.sql.files.openCostInBytes": "1m",
    # The streams have no watermark, so keep their state on disk in RocksDB and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Static settings that only affect performance and cannot be changed on a running session.
STARTUP_SETTINGS = {
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run compiles more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark starts one listing task per repository subfolder of the landing folder, which is only worthwhile on a cluster.
LOCAL_DEFAULT_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4"
}

_active_context_counts: Counter[tuple[SparkSession, str]] = Counter()
_context_counts_lock = Lock()


def session_builder(web_ui: bool = False) -> SparkSession.Builder:
    """Return a session builder configured for the jobs. The master and resources come from the cluster config."""
    settings = REQUIRED_SETTINGS | STARTUP_SETTINGS | {"spark.ui.enabled": web_ui}
    return SparkSession.builder.appName("issuemill").config(map=settings)


def configure(spark: SparkSession) -> SparkSession:
    """Configure a running session. Called automatically when a dataset, landing folder or warehouse is opened."""
    defaults = DEFAULT_SETTINGS | (LOCAL_DEFAULT_SETTINGS if is_local(spark) else {})
    missing_defaults = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (missing_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def defaulting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set.

    Session config is shared between threads, so overlapping blocks are reference counted and the last to exit unsets it.
    """
    setting_key = (spark, name)
    with _context_counts_lock:
        is_defaulted = (
            setting_key in _active_context_counts or spark.conf.get(name, None) is None
        )
        if is_defaulted:
            spark.conf.set(name, value)
            _active_context_counts[setting_key] += 1
    try:
        yield
    finally:
        if is_defaulted:
            with _context_counts_lock:
                _active_context_counts[setting_key] -= 1
                if not _active_context_counts[setting_key]:
                    del _active_context_counts[setting_key]
                    spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, so that one write's straggler tasks do not leave the cluster idle.

    Returns their results in order. If one raises, the others still finish before the exception propagates.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
