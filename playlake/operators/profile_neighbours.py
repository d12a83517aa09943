"""Top-k similar items based only on large baskets, using dense matrix products in fixed-width tiles.

An item's *profile* is the list of large baskets that contain it. Items with the same profile and
support form an equivalence class (a *kind*), so a few large baskets yield only a few classes to
compare, regardless of basket size. Many overlapping baskets give each item a unique profile. The
comparison is then quadratic, but it is evenly distributed and each tile emits only its top-k rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, xxhash64

from playlake.operators.joins import lookup
from playlake.operators.partitioning import get_shuffle_partitions, union_all
from playlake.operators.ranking import top_per_group
from playlake.sources.scratch import materialize_with_count

TILE_WIDTH = 1_024


def top_k_by_profile(
    items: DataFrame, min_shared: int, size: int, width: int = TILE_WIDTH
) -> DataFrame:
    """Return at least the top ``size`` partners of each item.

    Takes ``(item, code, support, profile)`` and returns ``(code, leader)``, where ``leader`` is the
    partner's code. Partners are ranked by Jaccard similarity from shared large baskets, then by item.
    """
    eligible = items.where(F.size("profile") >= min_shared)
    kinds, kind_count = materialize_with_count(
        eligible.groupBy("profile", "support").agg(F.min("code").alias("code"))
    )
    # Within a profile, the lowest-support items are the most similar. Keep one extra to allow for a self-match.
    lowest_support = top_per_group(
        eligible, ["profile"], ["support", "item"], size + 1
    ).drop("rank")
    candidates, candidate_count = materialize_with_count(lowest_support)

    def rank_tile(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, min_shared, size + 1)

    tiles = tiled(
        kinds,
        math.ceil(kind_count / width),
        candidates,
        math.ceil(candidate_count / width),
    )
    schema = (
        f"kind long, leader long, item {dict(items.dtypes)['item']}, similarity double"
    )
    tile_top_k = tiles.groupBy("tile").applyInArrow(rank_tile, schema)
    top_k = top_per_group(tile_top_k, ["kind"], [desc("similarity"), "item"], size + 1)
    item_kinds = lookup(
        eligible, kinds.withColumnRenamed("code", "kind"), ["profile", "support"]
    )
    return lookup(
        item_kinds.select("code", "kind"), top_k.select("kind", "leader"), "kind"
    ).select("code", "leader")


def tiled(kinds: DataFrame, rows: int, leaders: DataFrame, columns: int) -> DataFrame:
    """Replicate both inputs over a grid so that each (kind, leader) pair shares exactly one ``tile``."""
    rows, columns = max(rows, 1), max(columns, 1)
    row_start = pmod(xxhash64("code"), rows) * columns
    column = pmod(xxhash64("code"), columns)
    row_tiles = kinds.withColumn(
        "tile", explode(sequence(row_start, row_start + columns - 1))
    )
    column_tiles = leaders.withColumn(
        "tile", explode(sequence(column, lit(rows * columns - 1), lit(columns)))
    )
    return union_all([row_tiles, column_tiles]).repartition(
        get_shuffle_partitions(kinds), "tile"
    )


def _top_k_in_tile(tile: pa.Table, min_shared: int, size: int) -> pa.Table:
    kinds = tile.filter(tile["item"].is_null())
    candidates = tile.filter(tile["item"].is_valid()).sort_by("item")
    profiles = pa.concat_tables([kinds, candidates])["profile"].combine_chunks()
    baskets, columns = np.unique(profiles.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(profiles), len(baskets)), np.float32)
    incidence[pc.list_parent_indices(profiles).to_numpy(), columns] = 1

    shared = (incidence[: len(kinds)] @ incidence[len(kinds) :].T).astype(np.int64)
    union_size = (
        kinds["support"].to_numpy()[:, None] + candidates["support"].to_numpy() - shared
    )
    similarity = np.where(shared >= min_shared, shared / union_size, 0)
    ranked = np.argsort(-similarity, axis=1, kind="stable")[:, :size]
    kind_idx, rank = np.nonzero(np.take_along_axis(similarity, ranked, axis=1))
    top_k = candidates.take(ranked[kind_idx, rank])
    columns = [
        kinds["code"].take(kind_idx),
        top_k["code"],
        top_k["item"],
        similarity[kind_idx, ranked[kind_idx, rank]],
    ]
    return pa.table(columns, ["kind", "leader", "item", "similarity"])
