"""Read and write a single Parquet directory using a table's declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit

from playlake.schemas import Table
from playlake.session import create_local_df
from playlake.sources.tuning import (
    tune_folder_listing,
    tune_partition_writes,
    tune_timestamp_writes,
)

# Spark's placeholder for a null partition value in a directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_path(partition_cols: Sequence[str]) -> Column:
    """Build each row's partition path, such as ``year=2025/month=1/day=5``; empty for an unpartitioned table."""
    values = {
        name: coalesce(col(name).cast("string"), lit(NULL_PARTITION))
        for name in partition_cols
    }
    return concat_ws(
        "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
    )


def read_table(
    spark: SparkSession, table: Table, path: str, subpaths: Sequence[str] = ("",)
) -> DataFrame:
    """Read the table at ``path`` with its declared types and column order.

    ``subpaths`` are the directories or files to read, relative to ``path``. No other paths are listed.
    """
    if not subpaths:
        return create_local_df(spark, [], table.schema)
    reader = spark.read.schema(table.schema).option("basePath", path)
    with tune_folder_listing(spark):
        return reader.parquet(*(f"{path}/{subpath}" for subpath in subpaths)).select(
            *table.columns
        )


def write_table(
    df: DataFrame, path: str, partition_cols: Sequence[str], *, resize: bool = True
) -> int:
    """Overwrite ``path`` with ``df``, partitioned by ``partition_cols``, and return the number of rows written.

    Rows are rebalanced to produce few files per partition, while Spark splits skewed partitions across
    tasks. With no partition columns, or with ``resize=False``, the DataFrame's partitioning is kept.
    """
    spark = df.sparkSession
    if partition_cols and resize:
        df = df.hint("rebalance", *partition_cols)
    # Observe after the last shuffle, where Spark counts each task only once even if it is retried.
    observation = Observation()
    writer = df.observe(observation, count(lit(1)).alias("rows")).write.partitionBy(
        *partition_cols
    )
    with tune_timestamp_writes(spark), (
        tune_partition_writes(spark) if partition_cols else nullcontext()
    ):
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
    return observation.get["rows"]
