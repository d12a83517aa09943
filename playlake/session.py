"""SparkSession setup and helpers for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    # Jobs run unattended, so the Spark UI is off by default.
    "spark.ui.enabled": "false",
    # Spark defaults, set explicitly because skewed joins and output file sizing depend on them.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Streaming and iterative jobs run many similar query plans, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Set master, memory and shuffle partitions via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("playlake")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report, as a local relation that needs no Python workers to read."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so straggler tasks don't leave the cluster idle.

    Results are returned in the order of ``items``. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent zero-argument actions concurrently. See ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
