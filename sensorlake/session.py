"""SparkSession setup for the CLI, and default tuning configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# With hundreds of columns, only a small batch fits in the CPU cache.
WIDE_SCAN_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}

# Clean up shuffle files when a query ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Keep streaming state on disk instead of on the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings only affect performance, never results.
TUNING_CONF = {
    **WIDE_SCAN_CONF,
    **ROCKSDB_STATE_STORE_CONF,
    # One sketch per sensor fits in memory, so avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # When the labels are small, let AQE use a shuffled hash join to avoid sorting the matrix.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Generated code for hundreds of columns is slow to compile, so cache it across scans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Caller and cluster settings override ``TUNING_CONF``."""
    builder = SparkSession.builder.appName("sensorlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_STARTUP_CONF | dict(settings or {})).getOrCreate()
    _apply_conf_defaults(spark, TUNING_CONF)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = _apply_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
