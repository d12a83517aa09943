"""Helpers for completing connected components without comparing nodes that are already connected.

Near duplicates share buckets, and comparing all pairs in a bucket is quadratic. A linear first pass
therefore links each member to a few others, which puts almost all duplicates into one component.
Only members left outside their bucket's largest component must then be compared with the whole
bucket. No edge that could merge two components is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from playlake.operators.components import connected_components
from playlake.operators.joins import lookup


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if it has no edges."""
    return lookup(df, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def with_mode_flag(members: DataFrame, label_column: str) -> DataFrame:
    """Add ``is_main``, which flags members that have the most frequent ``label_column`` value for their ``key``."""
    counts = members.groupBy("key", label_column).count()
    modes = counts.groupBy("key").agg(
        F.max(struct("count", label_column))[label_column].alias("is_main")
    )
    return lookup(members, modes, "key").withColumn(
        "is_main", col("is_main") == col(label_column)
    )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the ``components`` connected by ``edges``, a materialized table of ``(source, target)``."""
    if edges.isEmpty():
        return components
    return connected_components(components.toDF("source", "target").unionByName(edges))
