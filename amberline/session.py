"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Rule SQL assumes these settings: invalid casts must fail, and dates are in UTC.
RULE_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Defaults, applied only where the cluster has not set a value.
_TUNING_SETTINGS = {
    # Rule SQL does not account for skew, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so partition size in bytes greatly understates skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Unlike the INT96 default, this keeps column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams never drop late rows, so keep state on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_APPLICATION_SETTINGS = {
    **RULE_SQL_SETTINGS,
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the monitor. Omit `master` under `spark-submit`."""
    builder = SparkSession.builder.appName("amberline")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**_APPLICATION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    for key in _TUNING_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _TUNING_SETTINGS[key])
    return spark


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with isolated temp views, applying `settings` over `spark`'s SQL config."""
    child_session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key)
    }
    for key, value in {**_TUNING_SETTINGS, **inherited_settings, **settings}.items():
        child_session.conf.set(key, value)
    return child_session


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in order, or raises the first failure once all actions have finished. The
    actions inherit the caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
