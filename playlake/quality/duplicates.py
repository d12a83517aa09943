"""Deduplication of events that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from playlake.operators.partitioning import repartition_by_row_count

ROWS_PER_TASK = 200_000


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Deduplicate the raw log, keeping each event's earliest timestamp and counting its ``copies``.

    A retry has a new ``ts``, so rows with both ``sessionId`` and ``itemInSession`` are duplicates if
    all columns except ``ts`` match. Rows missing either value must also match on ``ts``.

    Nearly all rows are distinct, so map-side aggregation would hold an entire input split in memory
    for little benefit. Rows are instead aggregated after the shuffle, in fixed-size partitions.
    """
    has_session_position = (
        col("sessionId").isNotNull() & col("itemInSession").isNotNull()
    )
    dedup_keys = [name for name in log.columns if name != "ts"]
    # Spark normalizes floating-point grouping keys, so partitioning on them would cause a second shuffle.
    partition_keys = [
        name
        for name, dtype in log.dtypes
        if name in dedup_keys and dtype not in ("float", "double")
    ]
    keyed_log = log.withColumn("identifying_ts", when(~has_session_position, col("ts")))
    by_event = repartition_by_row_count(
        keyed_log, ROWS_PER_TASK, *partition_keys, "identifying_ts"
    ).groupBy(*dedup_keys, "identifying_ts")
    return by_event.agg(F.min("ts").alias("ts"), count("*").alias("copies")).select(
        *log.columns, "copies"
    )
