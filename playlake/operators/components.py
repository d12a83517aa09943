"""Connected components, computed without collecting all of a node's neighbours in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from playlake.operators.joins import lookup
from playlake.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(source, target)`` edges. A component's ID is its minimum node.

    That node itself has no row. Uses the alternating large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond": the edge count never grows, and a path
    of length n takes about log n iterations.
    """
    non_loop_edges = edges.where(col("source") != col("target"))
    canonical_edges = non_loop_edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with Workspace(edges.sparkSession) as workspace:
        current_edges, metrics = workspace.store_measured(
            canonical_edges.distinct(), moved=count(lit(1))
        )
        while metrics["moved"]:
            previous_edges = current_edges
            current_edges, metrics = workspace.store_measured(
                _small_star(_large_star(previous_edges)), moved=count_if("moved")
            )
            workspace.release(previous_edges)
        return workspace.keep(current_edges).select(
            col("high").alias("node"), col("low").alias("component")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_rewiring = col("low") != col("lowest")
    rewired_edges = lookup(edges, min_neighbours, "high").select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
