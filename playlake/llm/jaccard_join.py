"""An exact Jaccard self-join of word shingles that treats small and large sets differently.

Based on the size-aware join of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees". With shingles ordered by ascending frequency, the first shingles that two similar sets share
fall within a short prefix. A *small* set enumerates the two-element subsets of its prefix and is compared
with the sets that share one. A *large* set would have too many subsets, so it scans the inverted list of
each prefix shingle instead. The size boundary is chosen to minimize estimated cost.

Candidate pairs are never materialized. Sets are partitioned into bounded blocks, each set probes the
blocks that contain its candidates, and overlaps are counted there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode_outer,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from playlake.llm.linking import with_component, with_mode_flag, merge_components
from playlake.llm.overlap_tiles import (
    FOREST_SCHEMA,
    LINKS_SCHEMA,
    all_links,
    spanning_links,
)
from playlake.llm.parcels import per_bucket
from playlake.llm.shingles import (
    SET_KEY_COLUMNS,
    min_overlap,
    select_candidate_sets,
    compute_set_keys,
)
from playlake.llm.tables import annotate, select_texts_with_id
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.components import connected_components
from playlake.operators.joins import lookup
from playlake.operators.partitioning import get_shuffle_partitions
from playlake.sources.scratch import Workspace, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Target block size in shingles. Each set adds a fixed overhead, which also bounds the number of tiny sets.
SHINGLES_PER_BLOCK = 1 << 17
_SET_OVERHEAD = 64
# The cost of shuffling one signature, measured in scanned inverted-list entries.
_SIGNATURE_COST = 400
# For a set this large, enumerating subsets would cost more than any scan.
_MAX_SIZE_BOUNDARY = 2_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A to Z lowercased. Text shorter than a shingle forms a single
    shingle. Text that is null or has no words yields the empty set and matches nothing. Rows without an id are
    ignored. For duplicate ids, the row with the largest set is used. Shingles are compared by 64-bit hash.

    ``boundary`` overrides the size at which a set counts as large. Neither it nor ``block_shingles``
    changes the result.
    """

    shingle_words: int = SHINGLE_WORDS
    percent: int = SIMILARITY_PERCENT
    boundary: int | None = None
    block_shingles: int = SHINGLES_PER_BLOCK

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.percent not in range(1, 101):
            raise ValueError(
                "shingle_words must be positive, and percent a whole number from 1 to 100"
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute all similar pairs, grouping identical sets into equivalence classes instead of listing their pairs.

        Returns ``(doc_id, n_shingles, class_id)``, where ``class_id`` is the smallest id with the same set,
        and ``(source, target, n_shared, n_union)`` for each pair of similar classes.
        """
        with Workspace(documents.sparkSession) as workspace:
            members, sets = self._prepare(documents, workspace)
            postings = workspace.store(self._postings(sets))
            links = self._compare(
                sets,
                workspace.store(_assign_probe_blocks(postings, postings).distinct()),
                all_links,
                LINKS_SCHEMA,
            )
            return materialize(
                members.withColumnRenamed("node", "class_id")
            ), materialize(links)

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, class_id)``, labeling connected components by smallest id.

        Runs in roughly linear time even for a huge cluster of near-duplicates. Sets that share a signature
        are first compared only with those in its most populated block. Of the sets in other blocks, only
        those outside the most common component are then compared with all the rest.
        """
        with Workspace(documents.sparkSession) as workspace:
            members, sets = self._prepare(documents, workspace)

            def find_spanning_links(
                selected_postings: DataFrame, all_postings: DataFrame
            ) -> DataFrame:
                probes = workspace.store(
                    _assign_probe_blocks(selected_postings, all_postings)
                    .union(_assign_probe_blocks(all_postings, selected_postings))
                    .distinct()
                )
                return self._compare(sets, probes, spanning_links, FOREST_SCHEMA)

            postings = workspace.store(with_mode_flag(self._postings(sets), "block"))
            components = connected_components(
                find_spanning_links(postings.where("is_main"), postings)
            )
            remaining = with_component(
                postings.where("NOT is_main").drop("is_main"), components
            )
            remaining, metrics = workspace.store_measured(
                with_mode_flag(remaining, "component"), strays=count_if(~col("is_main"))
            )
            if metrics["strays"]:
                components = merge_components(
                    components,
                    workspace.store(
                        find_spanning_links(remaining.where("NOT is_main"), remaining)
                    ),
                )
            grouped = with_component(members, components).select(
                "doc_id", "n_shingles", "component", "node"
            )
            return materialize(
                grouped.withColumnsRenamed(
                    {"component": "component_id", "node": "class_id"}
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Add ``component_id`` and ``kept``, which is true for the smallest id in each component and for null ids."""
        duplicates = (
            self.groups(documents)
            .where(col("doc_id") != col("component_id"))
            .select("doc_id", "component_id")
        )
        return annotate(
            documents,
            duplicates,
            col("doc_id"),
            lambda duplicate: {
                "component_id": coalesce(duplicate["component_id"], "doc_id"),
                "kept": duplicate.isNull(),
            },
        )

    def _prepare(
        self, documents: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(doc_id, n_shingles, node)`` and the candidate sets. ``node`` is the smallest id with the same set."""
        texts = select_texts_with_id(documents)
        set_keys = workspace.store(compute_set_keys(texts, self.shingle_words))
        classes = (
            set_keys.where("n_shingles > 0")
            .groupBy("n_shingles", *SET_KEY_COLUMNS)
            .agg(F.min("doc_id").alias("node"))
        )
        classes = workspace.store(classes)
        members = lookup(set_keys, classes.drop("n_shingles"), SET_KEY_COLUMNS, "left")
        members = members.select(
            "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
        )
        return members, select_candidate_sets(
            texts, classes, self.shingle_words, self.percent, workspace
        )

    def _front(self) -> Column:
        """Return the length of the prefix that must contain the first shingle shared with any similar set.

        A prefix one shingle longer also contains the second.
        """
        return (F.size("shingles") - min_overlap(self.percent) + 1).cast("int")

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return ``(key, node, block)`` per signature: a hashed subset of a small set or a shingle of a large one."""
        size = col("n_shingles")
        boundary = self._boundary_for(sets)
        extended_prefix = F.slice("shingles", 1, self._front() + 1)
        subsets = transform(
            extended_prefix,
            lambda b, n: transform(F.slice("shingles", 1, n), lambda a: xxhash64(a, b)),
        )
        # Also index a small set by shingle if it could match a large set, or if one shared shingle could be enough.
        needs_shingle_index = (100 * size >= self.percent * boundary) | (
            size * self.percent**2 <= 100**2
        )
        keys = concat(
            when(size < boundary, flatten(subsets)).otherwise(array()),
            when(needs_shingle_index, F.slice("shingles", 1, self._front())).otherwise(
                array()
            ),
        )
        # Near-duplicates share their most frequent shingle, so blocking on it co-locates them in a few blocks.
        with_anchor = sets.withColumn("anchor", element_at("shingles", -1))
        weight = F.sum(F.size("shingles") + _SET_OVERHEAD)
        block_counts = with_anchor.groupBy("anchor").agg(
            ceil(weight / self.block_shingles).alias("parts")
        )
        signatures = lookup(
            with_anchor.select("node", "anchor", keys.alias("keys")),
            block_counts,
            "anchor",
        )
        block = xxhash64("anchor", pmod(xxhash64("node"), "parts"))
        return signatures.select(
            explode_outer("keys").alias("key"), "node", block.alias("block")
        )

    def _boundary_for(self, sets: DataFrame) -> int:
        if self.boundary is not None:
            return self.boundary
        prefix_length = self._front().cast("double")
        scanned_entries = aggregate(
            F.slice("frequencies", 1, self._front()), lit(0.0), lambda acc, x: acc + x
        )
        by_size = sets.where(col("n_shingles") < _MAX_SIZE_BOUNDARY).groupBy(
            "n_shingles"
        )
        costs = by_size.agg(
            F.sum(prefix_length * (prefix_length + 1) / 2 * _SIGNATURE_COST),
            F.sum(prefix_length * _SIGNATURE_COST + scanned_entries),
        )
        return choose_size_boundary(costs.collect(), self.percent)

    def _compare(
        self,
        sets: DataFrame,
        probes: DataFrame,
        find_links: Callable[[pa.Table, int], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Co-locate sets that probe each other's blocks in one tile, and find the links within each tile."""
        block = col("block")
        target_block = col("host")
        percent = self.percent
        tiles = sets.join(broadcast_if_small(probes), "node").select(
            xxhash64(least(block, target_block), greatest(block, target_block)).alias(
                "bucket"
            ),
            (block <= target_block).alias("probing"),
            (block >= target_block).alias("indexed"),
            "node",
            "n_shingles",
            "shingles",
        )
        partitioned = tiles.repartition(get_shuffle_partitions(tiles), "bucket")
        return per_bucket(
            partitioned, lambda _, tile: find_links(tile, percent), schema
        )


def choose_size_boundary(costs: Sequence[Sequence[float]], percent: int) -> int:
    """Return the cheapest boundary between small and large sets, given ``(size, subset cost, scan cost)`` per size."""
    sizes, subset_costs, scan_costs = np.array(costs, float).reshape(-1, 3).T

    def estimate_cost(boundary: int) -> float:
        return (
            subset_costs[sizes < boundary].sum()
            + scan_costs[100 * sizes >= percent * boundary].sum()
        )

    return min(range(_MAX_SIZE_BOUNDARY + 1), key=estimate_cost)


def _assign_probe_blocks(
    probe_postings: DataFrame, index_postings: DataFrame
) -> DataFrame:
    """Return ``(node, block, host)``, pairing each probe posting with every block that has its key in ``index_postings``."""
    blocks_by_key = index_postings.select("key", col("block").alias("host")).distinct()
    return lookup(probe_postings, blocks_by_key, "key").select("node", "block", "host")
