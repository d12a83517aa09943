"""Size-aware broadcast joins that avoid shuffling the large side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    desc,
    expr,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from playlake.operators.joins import lookup, filter_non_null

BROADCAST_LIMIT_KEY = "spark.playlake.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Any key outside the top 2,000 accounts for less than 1/2,000 of the rows.
MAX_HOT_KEYS = 2_000
HOT_KEY_SAMPLE_FRACTION = 0.01
# Per-field size and additional per-entry overhead in a broadcast hash table.
_FIELD_BYTES, _ENTRY_BYTES = 16, 48
_ESTIMATE_MARGIN = 10


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return ``df``, prepared for broadcast unless its size exceeds ``spark.playlake.broadcastBytes``."""
    broadcast_df = try_broadcast(df)
    return df if broadcast_df is None else broadcast_df


def lookup_by_integer_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` on an integer key. A small table is broadcast, and a plain equi-join keeps its hash table compact."""
    broadcast_df = try_broadcast(lookup_df)
    return (
        lookup(df, lookup_df, key, how)
        if broadcast_df is None
        else df.join(broadcast_df, key, how)
    )


def lookup_with_broadcast(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` on wide rows, shuffling as few of them as possible.

    A small lookup table is broadcast in full. For a larger one, only the rows matching the hot keys of
    ``df`` are broadcast, if they fit. Hot-key rows are then joined without a shuffle, and only the
    remaining, unskewed rows are shuffled. The result is the same either way.
    """
    if (broadcast_df := try_broadcast(lookup_df)) is not None:
        return lookup(df, broadcast_df, key, how)
    return lookup_with_hot_key_broadcast(df, lookup_df, key, how)


def lookup_with_hot_key_broadcast(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``lookup_with_broadcast``, for a table known to be too large to broadcast. Scans ``df`` three times."""
    is_hot_key = _build_hot_key_filter(df, key)
    if (broadcast_df := try_broadcast(lookup_df.where(is_hot_key))) is None:
        return lookup(df, lookup_df, key, how)
    hot_joined = lookup(df.where(is_hot_key), broadcast_df, key, how)
    return hot_joined.unionByName(lookup(df.where(~is_hot_key), lookup_df, key, how))


def try_broadcast(df: DataFrame) -> DataFrame | None:
    """Return ``df`` in a form that Spark will broadcast, or None if it is too large. May scan it to measure its size."""
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    estimated_bytes = plan.stats().sizeInBytes()
    if (
        estimated_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return df
    # A plain scan's estimate comes from its file sizes, so a very large one can be rejected without reading it.
    source = plan.child() if plan.nodeName() == "Project" else plan
    if (
        source.nodeName() == "LogicalRelation"
        and estimated_bytes > _ESTIMATE_MARGIN * get_broadcast_limit(spark)
    ):
        return None
    return (
        broadcast(df)
        if _measure_table_bytes(df) <= get_broadcast_limit(spark)
        else None
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _build_hot_key_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate for the most frequent sampled keys, using literals so it is stable across tasks and retries."""
    sample = (
        filter_non_null(df, key)
        .select(xxhash64(key).alias("hash"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    hot_keys = (
        sample.groupBy("hash").count().orderBy(desc("count"), "hash").take(MAX_HOT_KEYS)
    )
    hashes = ", ".join(f"{row.hash}L" for row in hot_keys)
    return expr(f"xxhash64(`{key}`) IN ({hashes})") if hot_keys else lit(False)


def _measure_table_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size in bytes."""
    row_bytes = sum(
        _estimate_value_bytes(df[f"`{field.name}`"], field.dataType)
        for field in df.schema
    )
    return df.agg(F.sum(row_bytes + _ENTRY_BYTES)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return base_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                base_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            ),
            base_bytes,
        )
    return base_bytes
