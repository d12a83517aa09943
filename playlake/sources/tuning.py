"""Context managers that temporarily apply Spark configs that can only be set at session level.

Values already set by the caller always take precedence.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# With dynamic allocation, very few cores are available when a job starts.
_MIN_LISTING_TASKS = 16
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def tune_folder_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List directories in parallel on the executors, with one task per core instead of per directory.

    A tree with one directory per letter falls below Spark's default threshold for parallel listing.
    """
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "24",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
    }
    return _apply_default_settings(spark, settings)


def tune_small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost so that a task reads up to about 500 small files instead of 32."""
    return _apply_default_settings(spark, {"spark.sql.files.openCostInBytes": "256k"})


def tune_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Use all cores even for small writes, since per-file overhead dominates when they span many dates."""
    return _apply_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
    )


def tune_timestamp_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Write standard Parquet timestamps, which are smaller than Spark's default INT96 and support statistics."""
    return _apply_default_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )


def tune_materialization(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup and limit the Arrow batch size for a plan that runs only once."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    return _apply_default_settings(spark, settings)


def tune_collect_list(
    spark: SparkSession, num_groups: int
) -> AbstractContextManager[None]:
    """Avoid sort-based aggregation for ``num_groups`` lists. Partitions are small, as tasks buffer all their input."""
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            num_groups + 1
        ),
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_groups),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return _apply_default_settings(spark, settings)


def tune_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the off-heap RocksDB state store with changelog checkpointing for new streaming queries."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return _apply_default_settings(spark, settings)


def tune_codegen_reuse(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow identical codegen stages in a plan to reuse compiled code."""
    return _apply_default_settings(
        spark, {"spark.sql.codegen.useIdInClassName": "false"}
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings not already set on the session, and unset each when the last context using it exits."""
    with _lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
