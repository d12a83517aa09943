"""Helpers for partitioning, combining and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_if_few_splits(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan with few input splits to one partition per core. Larger scans are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() <= 4 * parallelism
        else rows
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return a fixed partition count for rows about to fan out, which AQE would otherwise coalesce by byte size."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(
    rows: DataFrame, rows_per_task: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the row count. Triggers a ``count``."""
    return rows.repartition(
        max(get_shuffle_partitions(rows), rows.count() // rows_per_task + 1), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
