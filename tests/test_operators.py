"""Test the operators against brute-force references, with size thresholds low enough to cover every code path."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array

from playlake.operators.components import connected_components
from playlake.operators.cooccurrence import find_frequent_itemsets, find_similar_items
from playlake.operators.edit_distance import find_nearest_entries
from playlake.operators.joins import lookup
from playlake.operators.modularity import detect_bipartite_communities
from playlake.operators.pagerank import pagerank
from playlake.operators.sequences import WindowScan, scan_in_order, scan_in_sections
from playlake.operators.spatial import find_neighbours_within
from playlake.session import create_local_df
from tests import brute_force
from tests.rows import settings, values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, how):
    df = create_local_df(
        spark, [(None, 1), ("", 2), ("a", 3), ("a", 3), ("b", 4)], "key string, own int"
    )
    lookup_df = create_local_df(
        spark, [(None, 5), ("a", 6), ("a", 7), ("c", 8)], "key string, other int"
    )
    assert values(lookup(df, lookup_df, "key", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_lookup_supports_null_safe_join(spark):
    df = create_local_df(spark, [(None,), (0,)], "key int")
    assert values(
        lookup(df, df.where("key IS NULL"), "key", "left_semi", match_nulls=True), "key"
    ) == [None]


class TestOrderedScans:
    @pytest.fixture
    def ordered(self):
        rng = random.Random(2)
        return [
            (
                key,
                sort_key,
                rng.choice([None, None, None, f"v{sort_key}"]),
                rng.randint(-2, 3),
            )
            for key, group_size in ((None, 5), ("few", 1), ("many", 120))
            for sort_key in sorted(rng.sample(range(-100, 100), group_size))
        ]

    @pytest.fixture
    def rows(self, spark, ordered):
        shuffled = random.Random(2).sample(ordered, len(ordered))
        return create_local_df(
            spark, shuffled, "key string, at int, value string, amount int"
        )

    @pytest.fixture
    def scan(self, spark):
        value = col("value")
        return WindowScan(
            previous={"before": value},
            following={"after": value},
            running={"total": col("amount")},
        )

    @pytest.fixture
    def one_pass(self, ordered):
        expected = []
        for _, group in groupby(ordered, lambda row: row[0]):
            group = list(group)
            for index, (row, running_total) in enumerate(
                zip(group, accumulate(row[3] for row in group))
            ):
                previous_value = next(
                    (other[2] for other in reversed(group[:index]) if other[2]), None
                )
                next_value = next(
                    (other[2] for other in group[index + 1 :] if other[2]), None
                )
                expected.append((*row, previous_value, next_value, running_total))
        return expected

    @pytest.mark.parametrize("section_size", [1, 7, 1000])
    def test_scan_in_sections_matches_single_pass(
        self, rows, scan, one_pass, section_size
    ):
        section = floor(col("at") / section_size)
        assert (
            values(
                scan_in_sections(
                    rows, scan, keys=["key"], order=["at"], section=section
                )
            )
            == one_pass
        )

    @pytest.mark.parametrize("distinct", [False, True])
    @pytest.mark.parametrize("large_group", [3, 50, 1000])
    def test_splitting_skewed_groups_matches_single_pass(
        self, spark, rows, scan, one_pass, large_group, distinct
    ):
        rows = rows.union(rows) if distinct else rows
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            result_df = scan_in_order(
                rows,
                scan,
                keys=["key"],
                order=["at"],
                distinct=distinct,
                large_group=large_group,
            )
        assert values(result_df) == one_pass

    def test_skewed_group_is_split_across_partitions(self, spark):
        df = spark.range(4000).select("id", (col("id") >= 20).alias("large"))
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            row_number_scan = WindowScan(running={"position": lit(1)})
            numbered_df = scan_in_order(
                df, row_number_scan, keys=["large"], order=["id"], large_group=100
            )
            actual = values(numbered_df, "id", "position", "spark_partition_id()")
        assert [row[:2] for row in actual] == [
            (n, n + 1 if n < 20 else n - 19) for n in range(4000)
        ]
        assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2400


@pytest.fixture(scope="module")
def memberships():
    """Return (basket, item) rows for four large baskets (two identical) and 40 small ones, with duplicates and nulls."""
    rng = random.Random(3)
    items = [f"item{i:02}" for i in range(40)]
    large_baskets = [items, items, rng.sample(items, 30), rng.sample(items, 25)]
    baskets = large_baskets + [
        rng.choices(items[:25], range(25, 0, -1), k=rng.randint(1, 12))
        for _ in range(40)
    ]
    return [(i, item) for i, basket in enumerate(baskets) for item in basket] + [
        (None, "item00"),
        (99, None),
    ]


@pytest.mark.parametrize(
    ("min_shared", "giant_size", "tile_size"),
    [(2, 99, 99), (2, 15, 3), (1, 35, 4), (5, 2, 3)],
)
def test_similar_items_match_brute_force(
    spark, memberships, min_shared, giant_size, tile_size
):
    support = brute_force.count_itemsets(memberships, 1)
    neighbours = {}
    for (a, b), pair_support in brute_force.count_itemsets(memberships, 2).items():
        if pair_support >= min_shared:
            similarity = pair_support / (support[(a,)] + support[(b,)] - pair_support)
            neighbours.setdefault(a, []).append((-similarity, b, pair_support))
            neighbours.setdefault(b, []).append((-similarity, a, pair_support))
    expected = [
        (item, rank, neighbour, pair_support, -negated_similarity)
        for item in sorted(neighbours)
        for rank, (negated_similarity, neighbour, pair_support) in enumerate(
            sorted(neighbours[item])[:3], 1
        )
    ]
    memberships_df = create_local_df(spark, memberships, "basket long, item string")
    result_df = find_similar_items(
        memberships_df,
        min_shared=min_shared,
        size=3,
        giant_size=giant_size,
        tile_size=tile_size,
    )
    assert values(result_df) == expected


@pytest.mark.parametrize(
    ("min_shared", "giant_size", "tile_size"), [(5, 99, 99), (5, 15, 3), (3, 15, 4)]
)
def test_frequent_itemsets_match_brute_force(
    spark, memberships, min_shared, giant_size, tile_size
):
    basket_counts, item_counts, pair_counts, triple_counts = (
        brute_force.count_itemsets(memberships, size) for size in range(4)
    )
    expected = {
        itemset: support
        for itemset, support in (pair_counts + triple_counts).items()
        if support >= min_shared
    }
    memberships_df = create_local_df(spark, memberships, "basket long, item string")
    actual = find_frequent_itemsets(
        memberships_df,
        min_shared=min_shared,
        giant_size=giant_size,
        tile_size=tile_size,
    ).collect()
    assert sorted((tuple(row["items"]), row.shared) for row in actual) == sorted(
        expected.items()
    )
    for itemset, support, lift in actual:
        support_if_independent = basket_counts[()] * math.prod(
            item_counts[(item,)] / basket_counts[()] for item in itemset
        )
        assert lift == pytest.approx(support / support_if_independent)


@pytest.mark.parametrize(
    ("limit", "bucket_size"), [(2, 1000), (2, 12), (1, 8), (0, 4), (3, 60)]
)
def test_nearest_entries_match_brute_force(spark, limit, bucket_size):
    rng = random.Random(limit)

    def generate_word():
        return "".join(
            rng.choices("abcdé\U0001f3b5", k=rng.randint(0, 6))
        ) + rng.choice(["", " (live)"])

    dictionary = [
        (generate_word(), f"label{rng.randrange(1000):03}") for _ in range(150)
    ] + [("x" * 300 + "abc", "long")]
    texts = sorted(
        {generate_word() for _ in range(120)}
        | {"x" * 299 + "abd", "z", "zz", "zzz", "ab (lve)"}
    )
    matches = {
        text: brute_force.find_nearest_entry(text, dictionary, limit) for text in texts
    }
    result_df = find_nearest_entries(
        create_local_df(spark, [(text,) for text in texts], "text string"),
        create_local_df(spark, dictionary, "entry string, label string"),
        limit,
        bucket_size=bucket_size,
    )
    assert values(result_df, "text", "distance", "label") == [
        (text, *match) for text, match in matches.items() if match
    ]


@pytest.mark.parametrize(
    ("radius_km", "cell_size"), [(50, 1000), (50, 4), (0, 4), (30_000, 40)]
)
def test_neighbours_match_brute_force_for_dense_clusters_poles_and_antimeridian(
    spark, radius_km, cell_size
):
    rng = random.Random(4)
    positions = [
        (48 + rng.gauss(0, stddev), 11 + rng.gauss(0, stddev))
        for stddev in [0.4] * 90 + [0.005] * 30
    ]
    positions += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(20)]
    positions += [
        (rng.uniform(-0.3, 0.3), rng.choice([-1, 1]) * rng.uniform(179.7, 180))
        for _ in range(20)
    ]
    positions += [
        (90.0, 10.0),
        (90.0, -70.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (-40.0, 0.0),
        *[positions[0]] * 5,
    ]
    points = [
        (f"p{i:03}", *position)
        for i, position in enumerate(rng.sample(positions, len(positions)))
    ]

    points_df = create_local_df(
        spark, points, "id string, latitude double, longitude double"
    )
    actual = values(find_neighbours_within(points_df, radius_km, cell_size=cell_size))
    assert len(actual) == len(points)
    for (point_id, *position), row in zip(points, actual):
        candidates = (
            (brute_force.distance_km(position, other_position), other_id)
            for other_id, *other_position in points
            if other_id != point_id
        )
        neighbours = sorted(pair for pair in candidates if pair[0] <= radius_km)
        nearest_km, nearest_id = neighbours[0] if neighbours else (None, None)
        assert row == (
            point_id,
            len(neighbours),
            nearest_id,
            pytest.approx(nearest_km, abs=1e-7),
        )


def test_pagerank_is_within_tolerance_with_hubs_dangling_nodes_and_closed_cycles(spark):
    rng = random.Random(5)
    edges = {
        (rng.randrange(40), rng.choice([0, rng.randrange(50)])): rng.randint(1, 9)
        for _ in range(150)
    }
    edges |= {(1, 50): 1, (50, 50): 2, (51, 52): 1, (52, 51): 1, (2, 53): 1}
    edges |= {(53 + offset, 53 + (offset + 1) % 5): 1 for offset in range(5)}
    nodes = list(range(60))
    weighted_edges = [(*endpoints, weight) for endpoints, weight in edges.items()]
    edges_df = create_local_df(
        spark, weighted_edges, "source long, target long, weight long"
    )
    scores = dict(pagerank(spark.range(60).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(
        brute_force.pagerank(nodes, weighted_edges), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    rng = random.Random(6)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((450, leaf) for leaf in range(400, 500)),
        (700, 700),
        (601, 600),
        (600, 601),
    ]
    expected = {
        node: component_id
        for node, component_id in brute_force.components(edges).items()
        if node != component_id
    }
    components_df = connected_components(
        create_local_df(spark, edges, "source long, target long")
    )
    assert values(components_df) == sorted(expected.items())


def test_detects_planted_communities(spark):
    rng = random.Random(7)
    edges = {
        (left, left % 3 * 10 + right)
        for left in range(90)
        for right in rng.sample(range(10), 6)
    }
    edges |= {(rng.randrange(90), rng.randrange(30)) for _ in range(30)}
    members_df, modularity = detect_bipartite_communities(
        create_local_df(spark, sorted(edges), "left int, right int")
    )
    communities_df = members_df.groupBy("community").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(communities_df, "nodes") == [
        list(range(start, start + 10)) for start in (0, 10, 20)
    ]
    assert 0.6 < modularity < 2 / 3
