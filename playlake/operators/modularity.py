"""Community detection in bipartite graphs using label propagation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from playlake.operators.joins import lookup
from playlake.sources.scratch import Workspace

logger = logging.getLogger(__name__)


def detect_bipartite_communities(
    edges: DataFrame, *, min_gain: float = 1e-3
) -> tuple[DataFrame, float]:
    """Return ``(node, degree, community)`` for the right-side nodes, along with the modularity.

    ``edges`` must contain distinct ``(left, right)`` rows. Every right node starts in its own
    community. The sides then alternate, moving each node to the neighbouring community that most
    increases Barber's bipartite modularity. Nodes on the same side are independent, so they can all
    be updated at once and modularity never decreases. The number of communities need not be given.
    Iteration stops when a pass improves modularity by less than ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    with Workspace(edges.sparkSession) as workspace:
        raw_edges, counts = workspace.store_measured(
            edges.select("left", "right"), edges=count(lit(1))
        )
        degrees = {
            side: raw_edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
            for side in ("left", "right")
        }
        edges = workspace.store(
            lookup(
                lookup(raw_edges, degrees["left"], "left"), degrees["right"], "right"
            )
        )
        members = workspace.store(
            degrees["right"]
            .toDF("node", "degree")
            .withColumn("community", xxhash64("node"))
        )
        workspace.release(raw_edges)
        modularity, gain = 0.0, min_gain
        while counts["edges"] and gain >= min_gain:
            left_members = workspace.store(
                _assign_communities(edges, counts["edges"], members, "right", "left")
            )
            workspace.release(members)
            reassigned = _assign_communities(
                edges, counts["edges"], left_members, "left", "right"
            )
            members, metrics = workspace.store_measured(
                reassigned, modularity=F.sum("surplus") / counts["edges"]
            )
            workspace.release(left_members)
            gain, modularity = metrics["modularity"] - modularity, metrics["modularity"]
            logger.info("modularity: %.4f", modularity)
        return workspace.keep(members).select("node", "degree", "community"), modularity


def _assign_communities(
    edges: DataFrame, edge_count: int, members: DataFrame, source: str, target: str
) -> DataFrame:
    """Assign each ``target``-side node to the community with the highest ``surplus`` of actual over expected edges."""
    labels = members.select(col("node").alias(source), "community")
    counts = (
        lookup(edges, labels, source)
        .groupBy(col(target).alias("node"), f"{target}_degree", "community")
        .count()
    )
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    surplus = col("count") - col(f"{target}_degree") * (col("volume") / edge_count)
    candidates = lookup(counts, volumes, "community").groupBy(
        "node", col(f"{target}_degree").alias("degree")
    )
    assignments = candidates.agg(
        F.max(struct(surplus.alias("surplus"), "community")).alias("best")
    )
    return assignments.select("node", "degree", "best.*")
