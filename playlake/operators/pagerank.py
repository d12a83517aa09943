"""PageRank as iterative joins and aggregations, with intermediate results materialized to truncate lineage."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from playlake.operators.joins import join_edges_to_values, lookup
from playlake.sources.scratch import Workspace, materialize_with_metrics
from playlake.sources.tuning import tune_codegen_reuse

logger = logging.getLogger(__name__)

STEPS_BETWEEN_CHECKS = 6
EXTRAPOLATE_AT_CHECK = 3


@dataclass(frozen=True)
class _RandomWalk:
    """A random walk over ``links``: ``(source, target, share)`` edges between node codes, with a self-loop per node."""

    links: DataFrame
    damping: float
    node_count: int
    most_links: int

    def step(self, scores: DataFrame, teleport: float) -> DataFrame:
        """Run one iteration, returning each node's new ``score`` and its previous score as ``before``."""
        contributions = join_edges_to_values(
            self.links, scores.select("source", "score"), self.most_links
        )
        return contributions.groupBy(col("target").alias("source")).agg(
            (teleport + self.damping * F.sum(col("share") * col("score"))).alias(
                "score"
            ),
            F.max(when(col("source") == col("target"), col("score"))).alias("before"),
        )

    def error_bound(self, max_change: float) -> float:
        """Bound the relative error of any score, given the largest relative change in one iteration.

        A score is a sum over walks, and the bound grows with their maximum possible mean length.
        """
        stop_prob = 1 - self.damping
        return max_change * (
            math.log(self.node_count / stop_prob) / -math.log(self.damping)
            + 1 / stop_prob
            + 1
        )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return ``(node, score)`` for distinct ``nodes`` and their ``(source, target, weight)`` edges.

    With probability ``damping``, the walk follows an outgoing edge chosen in proportion to its weight.
    Otherwise, or at a dangling node, it teleports to a random node. Scores sum to 1. There is no fixed
    iteration count: it runs until every score is within the relative ``tolerance`` of its limit.
    ``edges`` is read twice.
    """
    if not 0 < damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be at least 1e-9"
        )
    by_source = edges.groupBy(col("source").alias("node"))
    out_weights = by_source.agg(
        F.sum("weight").alias("outflow"), F.count("*").alias("links")
    )
    encoded = nodes.join(out_weights, "node", "left").withColumn(
        "code", monotonically_increasing_id()
    )
    encoded, stats = materialize_with_metrics(
        encoded, node_count=F.count("code"), most_links=F.max(zeroifnull("links"))
    )
    if stats["node_count"] == 0:
        return encoded.select("node", lit(0.0).alias("score"))

    with Workspace(nodes.sparkSession) as workspace, tune_codegen_reuse(
        nodes.sparkSession
    ):
        walk = _RandomWalk(
            workspace.store(_build_transition_edges(encoded, edges)), damping, **stats
        )
        scores = _converge(
            walk, encoded.select(col("code").alias("source")), tolerance, workspace
        )
    return encoded.join(scores.toDF("code", "score"), "code").select("node", "score")


def _build_transition_edges(encoded_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return encoded edges with their transition probabilities, plus a zero-weight self-loop on every node.

    The self-loop keeps nodes with no incoming edges in the result.
    """
    sources = encoded_nodes.select(
        col("node").alias("source"), col("code").alias("source_code"), "outflow"
    )
    targets = encoded_nodes.select(
        col("node").alias("target"), col("code").alias("target_code")
    )
    joined = lookup(lookup(edges, sources, "source"), targets, "target")
    transitions = joined.select(
        "source_code", "target_code", col("weight") / col("outflow")
    )
    return transitions.union(encoded_nodes.select("code", "code", lit(0.0))).toDF(
        "source", "target", "share"
    )


def _converge(
    walk: _RandomWalk, sources: DataFrame, tolerance: float, workspace: Workspace
) -> DataFrame:
    """Iterate from uniform scores until convergence and return the scores normalized to sum to 1."""
    score = col("score")
    prev_score = col("before")
    scores = sources.withColumn("score", lit(1 / walk.node_count))
    teleport = (1 - walk.damping) / walk.node_count
    checkpoints: list[DataFrame] = []
    for check in count(1):
        start_scores = scores
        for _ in range(STEPS_BETWEEN_CHECKS):
            scores = walk.step(scores, teleport)
        scores, metrics = workspace.store_measured(
            scores,
            total=F.sum(score),
            lost=F.sum(prev_score - score),
            movement=F.max(F.abs(score / prev_score - 1)),
        )
        # Keep the last two checkpoints, since extrapolation reads both.
        workspace.release(*checkpoints[:-1])
        checkpoints = [*checkpoints[-1:], scores]
        error = walk.error_bound(metrics["movement"])
        logger.info("scores are within a share of %g of their limits", error)
        # Use a third of the tolerance to allow for error in the normalizing total.
        if error <= tolerance / 3:
            return workspace.keep(scores).select("source", score / metrics["total"])
        # The teleport term only scales the limit. Matching it to the mass lost per iteration speeds up convergence.
        teleport += metrics["lost"] / walk.node_count
        if check == EXTRAPOLATE_AT_CHECK:
            scores = _extrapolate(
                start_scores, scores, walk.damping**STEPS_BETWEEN_CHECKS, teleport
            )


def _extrapolate(
    prev_scores: DataFrame, scores: DataFrame, decay: float, min_score: float
) -> DataFrame:
    """Extrapolate scores to their limits, assuming the error shrinks by a factor of ``decay`` per check.

    Short closed cycles converge at exactly that rate, long after the rest of the graph (Haveliwala et
    al., "Computing PageRank using Power Extrapolation").
    """
    joined = scores.join(
        prev_scores.select("source", col("score").alias("earlier")), "source"
    )
    limit = (col("score") - decay * col("earlier")) / (1 - decay)
    return joined.select("source", greatest(limit, lit(min_score)).alias("score"))
