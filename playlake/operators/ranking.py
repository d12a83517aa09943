"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, with a 1-based ``rank`` column.

    For sizes under ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit within
    each partition before the shuffle, so no single task receives all rows of a large group.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= size)
