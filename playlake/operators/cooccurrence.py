"""Exact item co-occurrence counts over baskets of any size.

Three optimizations bound the work without dropping any basket:

* Items whose support is below the threshold are pruned first.
* Large baskets (``giants``) are not exploded into pairs where that would cost more. Each item has a
  profile listing its large baskets, and intersecting profiles gives the ones that items share.
* The remaining baskets are split into tiles of bounded size, which are counted in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import get_shuffle_partitions, union_all
from playlake.operators.profile_neighbours import TILE_WIDTH, top_k_by_profile
from playlake.operators.ranking import top_per_group
from playlake.sources.scratch import materialize, materialize_with_metrics

TILE_SIZE = 128
MIN_LARGE_BASKET_SIZE = 512
# Counting a pair through a shuffle costs about as much as comparing this many pairs of profiles.
_PAIR_COST = 30


@dataclass(frozen=True)
class _Baskets:
    """Basket data encoded for co-occurrence counting.

    ``items`` has ``(item, code, support, profile)``, with codes assigned in ascending order of support.
    ``members`` has ``(basket, code, size)`` and excludes the large baskets covered by the profiles.
    ``giants`` is the number of those large baskets, and ``total`` is the number of all baskets.
    """

    items: DataFrame
    members: DataFrame
    giants: int
    total: int

    def described(
        self, counts: DataFrame, code_cols: Sequence[str], threshold: int
    ) -> DataFrame:
        """Return the itemsets that occur in at least ``threshold`` baskets, including large baskets.

        Adds item details such as ``a_item`` and ``a_support`` for each column ``a`` in ``code_cols``.
        """
        itemsets = counts.where(col("shared") >= threshold - self.giants)
        items = broadcast_if_small(self.items)
        for code_col in code_cols:
            item_cols = (
                col(name).alias(f"{code_col}_{name}")
                for name in ("item", "support", "profile")
            )
            itemsets = lookup(
                itemsets,
                items.select(col("code").alias(code_col), *item_cols),
                code_col,
            )
        if self.giants:
            shared_large_baskets = reduce(
                array_intersect, (f"{code_col}_profile" for code_col in code_cols)
            )
            itemsets = itemsets.withColumn(
                "shared", col("shared") + F.size(shared_large_baskets)
            )
        return itemsets.where(col("shared") >= threshold)


def find_similar_items(
    memberships: DataFrame,
    *,
    min_shared: int,
    size: int,
    giant_size: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each item's top ``size`` partners by Jaccard similarity.

    Takes ``(basket, item)`` and returns ``(item, rank, partner, shared, similarity)``. A pair must
    share at least ``min_shared`` baskets. Ties are broken by the smallest partner.
    """
    baskets = _prepare(memberships, min_shared, giant_size)
    pairs = _generate_pairs(baskets.members, tile_size).select(
        "a", "b", lit(1).alias("shared")
    )
    if baskets.giants >= min_shared:
        # Regular baskets only raise similarity, so a pair sharing none must reach the top k on large baskets alone.
        top_k = top_k_by_profile(
            baskets.items, min_shared, size, tile_size * TILE_WIDTH // TILE_SIZE
        )
        candidates = top_k.where(col("code") != col("leader"))
        pairs = pairs.union(
            candidates.select(
                least("code", "leader"), greatest("code", "leader"), lit(0)
            )
        )
    counts = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))

    both_directions = array(
        struct(col("a_item").alias("item"), col("b_item").alias("partner")),
        struct(col("b_item").alias("item"), col("a_item").alias("partner")),
    )
    similarity = col("shared") / (col("a_support") + col("b_support") - col("shared"))
    scored = baskets.described(counts, ["a", "b"], min_shared).select(
        inline(both_directions), "shared", similarity.alias("similarity")
    )
    top_k = top_per_group(scored, ["item"], [desc("similarity"), "partner"], size)
    return top_k.select("item", "rank", "partner", "shared", "similarity")


def find_frequent_itemsets(
    memberships: DataFrame,
    *,
    min_shared: int,
    giant_size: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the item pairs and triples that occur in at least ``min_shared`` baskets.

    Takes ``(basket, item)`` and returns ``(items, shared, lift)``, with ``items`` sorted. Candidate
    triples are generated only from the frequent pairs of their lowest-support item.
    """
    # With fewer large baskets than the threshold, every frequent itemset also occurs in a regular basket.
    baskets = _prepare(memberships, min_shared, giant_size, most_giants=min_shared - 1)

    def count_frequent(occurrences: DataFrame, *code_cols: str) -> DataFrame:
        counts = occurrences.groupBy(*code_cols).agg(count("*").alias("shared"))
        lift = col("shared") / baskets.total
        for code_col in code_cols:
            lift = lift / (col(f"{code_col}_support") / baskets.total)
        items = sort_array(array(*(f"{code_col}_item" for code_col in code_cols)))
        return baskets.described(counts, code_cols, min_shared).select(
            *code_cols, items.alias("items"), "shared", lift.alias("lift")
        )

    pairs = materialize(
        count_frequent(_generate_pairs(baskets.members, tile_size), "a", "b")
    )
    paired_codes = broadcast_if_small(
        pairs.select(explode(array("a", "b")).alias("code")).distinct()
    )
    members = _with_basket_sizes(
        materialize(
            lookup(baskets.members.drop("size"), paired_codes, "code", "left_semi")
        )
    )
    frequent_pairs = broadcast_if_small(pairs.select("a", "b"))
    occurrences = lookup(
        _generate_pairs(members, tile_size), frequent_pairs, ["a", "b"], "left_semi"
    )
    # The collected lists are bounded: an item has no more partners in a basket than it has rows in the result.
    partners = occurrences.groupBy("basket", col("a").alias("rarest")).agg(
        collect_list("b").alias("codes")
    )
    triples = _explode_pairs(partners.where(F.size("codes") > 1), tile_size)
    return union_all([pairs, count_frequent(triples, "rarest", "a", "b")]).select(
        "items", "shared", "lift"
    )


def _prepare(
    memberships: DataFrame,
    min_support: int,
    giant_size: int | None,
    most_giants: int | None = None,
) -> _Baskets:
    if min_support < 1:
        raise ValueError(f"items must share at least one basket, got {min_support}")
    deduped = materialize(
        filter_non_null(memberships, "basket", "item")
        .select("basket", "item")
        .distinct()
    )
    sizes = deduped.groupBy("basket").agg(count("*").alias("size"))
    sizes, totals = materialize_with_metrics(
        sizes, baskets=count("basket"), members=F.sum("size")
    )
    # A large basket has more pairs than the input has rows, so there are fewer than sqrt(rows) of them to collect.
    giant_size = giant_size or max(
        MIN_LARGE_BASKET_SIZE, math.isqrt(totals["members"] or 0)
    )
    largest = sorted(
        sizes.where(col("size") > giant_size).collect(),
        key=lambda row: (-row.size, row.basket),
    )
    large_baskets = dict(largest[:most_giants])
    if (
        most_giants is None
        and large_baskets
        and not _should_compare_profiles(deduped, large_baskets)
    ):
        large_baskets = {}

    is_large = col("basket").isin(list(large_baskets))
    profile = (
        sort_array(collect_list(when(is_large, col("basket"))))
        if large_baskets
        else lit(0)
    )
    supports = deduped.groupBy("item").agg(
        count("*").alias("support"), profile.alias("profile")
    )
    sorted_items = supports.where(col("support") >= min_support).orderBy(
        "support", "item"
    )
    items = materialize(sorted_items.withColumn("code", monotonically_increasing_id()))

    encoded = lookup(
        deduped.where(~is_large),
        broadcast_if_small(items.select("item", "code")),
        "item",
    )
    members = lookup(encoded, sizes.where(col("size") > 1), "basket").select(
        "basket", "code", "size"
    )
    return _Baskets(items, members, len(large_baskets), totals["baskets"])


def _should_compare_profiles(
    memberships: DataFrame, large_baskets: Mapping[object, int]
) -> bool:
    """Return whether comparing item profiles is cheaper than generating the pairs of each large basket."""
    item_count = (
        memberships.where(col("basket").isin(list(large_baskets)))
        .select("item")
        .distinct()
        .count()
    )
    return item_count**2 <= _PAIR_COST * sum(
        math.comb(size, 2) for size in large_baskets.values()
    )


def _with_basket_sizes(members: DataFrame) -> DataFrame:
    return lookup(
        members,
        members.groupBy("basket").agg(count("*").alias("size")).where("size > 1"),
        "basket",
    )


def _generate_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Return ``(basket, a, b)`` for the codes ``a < b`` that co-occur in a basket of at most ``size`` members.

    Only tiles are shuffled. Their pairs are streamed into the downstream partial aggregation.
    """
    tile_count = ceil(col("size") / tile_size)
    tiles = members.groupBy(
        "basket", "size", pmod(xxhash64("code"), tile_count).alias("tile")
    )
    tiles = tiles.agg(collect_list("code").alias("codes"))

    # Replicate each tile so that it is paired once with every tile in its basket, including itself.
    other_tile = col("other")
    replicated = tiles.withColumn("other", explode(sequence(lit(0), tile_count - 1)))
    replicated = replicated.withColumns(
        {"low": least("tile", other_tile), "high": greatest("tile", other_tile)}
    )
    pair_keys = ["basket", "size", "low", "high"]
    tile_pairs = replicated.repartition(
        get_shuffle_partitions(members), *pair_keys
    ).groupBy(*pair_keys)
    tile_pairs = tile_pairs.agg(collect_list("codes").alias("tiles"))
    # An empty tile has no row, so drop the tile pairs that are missing one side.
    complete_pairs = tile_pairs.where(
        (col("low") == col("high")) | (F.size("tiles") == 2)
    )
    return _pairs_in_meetings(complete_pairs.select("basket", "tiles"))


def _explode_pairs(df: DataFrame, tile_size: int) -> DataFrame:
    """Explode each ``codes`` array into its pairs. Arrays that fit in one tile are not shuffled."""
    length = F.size("codes")
    short = df.where(length <= tile_size).withColumn("tiles", array("codes"))
    long = df.where(length > tile_size).withColumn(
        "low", explode(sequence(lit(1), length, lit(tile_size)))
    )
    long = long.withColumn("high", explode(sequence("low", length, lit(tile_size))))
    low, high = (F.slice("codes", col(start), tile_size) for start in ("low", "high"))
    long = long.withColumn(
        "tiles", when(col("low") == col("high"), array(low)).otherwise(array(low, high))
    )
    long = long.drop("codes", "low", "high")
    repartitioned = long.repartition(get_shuffle_partitions(df), *long.columns)
    return union_all(
        _pairs_in_meetings(tile_pairs)
        for tile_pairs in (short.drop("codes"), repartitioned)
    )


def _pairs_in_meetings(meetings: DataFrame) -> DataFrame:
    """Explode ``tiles`` into code pairs ``a < b``, either within a single tile or across two tiles."""
    other_cols = meetings.drop("tiles").columns
    exploded = meetings.select("*", posexplode(col("tiles")[0]).alias("place", "one"))
    later_codes = F.slice(col("tiles")[0], col("place") + 2, F.size(col("tiles")[0]))
    pairs = exploded.select(
        *other_cols, "one", explode(coalesce(get("tiles", 1), later_codes)).alias("two")
    )
    return pairs.select(
        *other_cols, least("one", "two").alias("a"), greatest("one", "two").alias("b")
    )
