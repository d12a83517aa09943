"""Test the query plans, skew handling and fault tolerance that the jobs need on a large cluster."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, spark_partition_id

from playlake.functions.calendar import partition_date
from playlake.models.recommender import join_candidate_pages
from playlake.operators import cooccurrence, profile_neighbours
from playlake.operators.broadcasts import (
    BROADCAST_LIMIT_KEY,
    broadcast_if_small,
    lookup_with_broadcast,
)
from playlake.operators.cooccurrence import find_frequent_itemsets, find_similar_items
from playlake.operators.joins import MAX_EDGES_PER_TASK, join_edges_to_values, lookup
from playlake.operators.ranking import top_per_group
from playlake.plans import star
from playlake.plans.conformed import wide_fact
from playlake.plans.folder import derive_fact, read_plays, read_songs
from playlake.schemas import DIM_TIME, FACT_SONGPLAYS
from playlake.session import create_local_df
from playlake.sources.bundles import BUNDLE_SCHEMA, explode_bundle_lines
from playlake.sources.lake import Lake, WriteReport
from playlake.sources.tuning import tune_small_file_reads
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.rows import list_data_files, get_executed_plan, settings, values

# Lower Spark's size thresholds so that a few megabytes behave like many terabytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.shuffle.partitions": "32",
}
ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield spark.range(ROWS, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
        )


def max_rows_per_task(df):
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(F.hash(*df.columns))
    )
    return max(partition.rows for partition in partition_stats.collect())


def test_table_plans_avoid_python_udfs_prune_columns_and_push_down_filters(
    spark, sample_dir
):
    songs = read_songs(spark, sample_dir)
    tables = star.build_catalog_tables(songs) | star.build_event_tables(
        read_plays(spark, sample_dir), songs
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = {table.name: get_executed_plan(df) for table, df in tables.items()}
    assert not any("Python" in plan for plan in plans.values())
    assert all(
        "EqualTo(page,NextSong)" in plans[name]
        for name in ("dim_user", "dim_time", "fact_songplays")
    )
    assert "ReadSchema: struct<page:string,ts:bigint>" in plans["dim_time"]
    assert (
        "ReadSchema: struct<artist_id:string,song_id:string,title:string>"
        in plans["fact_songplays"]
    )


def test_catalog_is_broadcast_only_when_small(spark, sample_dir):
    assert "BroadcastHashJoin" in get_executed_plan(derive_fact(spark, sample_dir))
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "1k", BROADCAST_LIMIT_KEY: "1000"},
    ):
        assert "Broadcast" not in get_executed_plan(derive_fact(spark, sample_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_hot_key_across_tasks_unlike_plain_join(skewed, how):
    key_counts = skewed.groupBy("key").count()
    assert max_rows_per_task(skewed.join(key_counts, "key", how)) >= ROWS / 3
    assert max_rows_per_task(lookup(skewed, key_counts, "key", how)) < ROWS / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "joins"),
    [(10**7, {"BroadcastHash"}), (10**6, {"BroadcastHash", "SortMerge"})],
)
def test_lookup_table_is_fully_or_partially_broadcast_based_on_measured_size(
    spark, skewed, how, limit, joins
):
    df = skewed.selectExpr("nullif(key, 4) AS key", "noise")
    lookup_df = (
        skewed.where("key % 5 <> 1")
        .selectExpr("nullif(key, 7) AS key", "string(noise % 2) AS label")
        .distinct()
    )
    with settings(spark, {BROADCAST_LIMIT_KEY: str(limit)}):
        joined = lookup_with_broadcast(df, lookup_df, "key", how)
    assert (
        set(re.findall(r"(BroadcastHash|SortMerge)Join", get_executed_plan(joined)))
        == joins
    )
    assert_same_rows(joined, df.join(lookup_df, "key", how))


def test_hub_edges_are_split_when_they_exceed_max_edges_per_task(skewed):
    edges = skewed.withColumnRenamed("key", "source")
    scores = edges.groupBy("source").count()
    assert_same_rows(
        join_edges_to_values(edges, scores, MAX_EDGES_PER_TASK),
        edges.join(scores, "source"),
    )
    assert (
        max_rows_per_task(join_edges_to_values(edges, scores, MAX_EDGES_PER_TASK + 1))
        < ROWS / 10
    )


def test_nothing_is_broadcast_when_hot_keys_exceed_limit(spark, skewed):
    with settings(spark, {BROADCAST_LIMIT_KEY: "1000"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_with_broadcast(skewed, skewed.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, False), (10**7, True)])
def test_table_is_broadcast_only_under_limit(spark, skewed, limit, is_broadcast):
    with settings(spark, {BROADCAST_LIMIT_KEY: str(limit)}):
        lookup_df = broadcast_if_small(skewed.groupBy("key").count())
    assert (
        "Broadcast" in get_executed_plan(skewed.join(lookup_df, "key"))
    ) == is_broadcast


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(
        top_per_group(skewed, ["key"], ["noise"], 3).where("key < 9")
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_large_date_partition_is_written_as_multiple_files_and_small_as_one(
    skewed, lake
):
    ts_expr = "if(key = 0, 0, 1 + key % 40) * 86400000 + pmod(noise, 86400000)"
    lake.replace(
        {
            DIM_TIME: star.build_time_dimension(
                skewed.selectExpr(f"timestamp_millis({ts_expr}) AS startTs")
            )
        }
    )
    file_counts = [
        len(list_data_files(f"{lake.path(DIM_TIME)}/{partition_dir}"))
        for partition_dir in lake.folders(DIM_TIME)
    ]
    assert file_counts[0] > 3 and file_counts.count(1) > 10


def test_lines_of_large_bundled_file_are_distributed_across_tasks(spark):
    bundle = create_local_df(
        spark, [("log_data/huge.json", "{}\n" * 30_000)], BUNDLE_SCHEMA
    )
    assert max_rows_per_task(explode_bundle_lines(bundle)) < 2.5 * 30_000 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_date_filter_prunes_fact_partitions(spark, sample_dir, lake):
    stored_fact = lake.store(FACT_SONGPLAYS, derive_fact(spark, sample_dir))
    plan = get_executed_plan(stored_fact.where(partition_date() == dt.date(2025, 1, 1)))
    assert re.search(r"PartitionFilters: \[[^]]*make_date", plan)


@pytest.mark.parametrize("partitioned", [True, False])
def test_task_retries_do_not_duplicate_or_double_count_rows(
    spark, tmp_path, partitioned
):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the executor")
            yield batch

    timestamps = spark.range(400).selectExpr("timestamp_millis(id * 600000) AS startTs")
    dim_time = star.build_time_dimension(timestamps).repartition(4, "startTs")
    lake = Lake(spark, str(tmp_path), partitioned=partitioned)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        reports = lake.replace(
            {DIM_TIME: dim_time.mapInArrow(fail_first_attempt, DIM_TIME.schema)}
        )
    assert reports == [WriteReport("dim_time", 400, 400, 3 if partitioned else 0)]
    assert values(lake.read(DIM_TIME), "unix_millis(startTs)") == list(
        range(0, 400 * 600_000, 600_000)
    )


def test_small_file_tuning_restores_config_and_preserves_caller_settings(spark):
    session = spark.newSession()
    key = "spark.sql.files.openCostInBytes"
    with tune_small_file_reads(session):
        with tune_small_file_reads(session):
            pass
        assert session.conf.get(key) == "256k"
    assert session.conf.get(key, None) is None

    session.conf.set(key, "1m")
    with tune_small_file_reads(session):
        assert session.conf.get(key) == "1m"
    assert session.conf.get(key) == "1m"


def test_wide_fact_joins_plays_only_twice(spark, sample_dir):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_LIMIT_KEY: "-1"}
    ):
        fact = wide_fact(read_plays(spark, sample_dir), read_songs(spark, sample_dir))
        assert get_executed_plan(fact).partition("Initial Plan")[0].count("Join") == 2


def test_candidate_page_join_distributes_hot_key_across_tasks(spark, skewed):
    user_pages = skewed.selectExpr("noise AS userId", "key AS shelf", "0L AS page")
    candidate_pages = spark.range(ROWS).selectExpr(
        "id AS shelf", "0L AS page", "string(id) AS song_id"
    )
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined = join_candidate_pages(user_pages, candidate_pages)
        assert joined.count() == ROWS and max_rows_per_task(joined) < ROWS / 10


@pytest.mark.parametrize("sessions", [30, 63, 70])
def test_similar_items_are_exact_and_tiles_balanced_for_long_overlapping_sessions(
    spark, monkeypatch, sessions
):
    incidence = np.random.default_rng(sessions).random((sessions, 1_000)) < 0.6
    memberships = create_local_df(
        spark, np.argwhere(incidence).tolist(), "basket long, item long"
    )
    max_task_shares = []
    original_tiled = profile_neighbours.tiled

    def spy_tiled(*args):
        tiles = original_tiled(*args)
        grouped_tiles = tiles.groupBy(spark_partition_id().alias("task"), "tile")
        cells_per_task = (
            grouped_tiles.agg((count("item") * count_if(isnull("item"))).alias("cells"))
            .groupBy("task")
            .sum("cells")
        )
        cell_counts = [cell_count for _, cell_count in cells_per_task.collect()]
        max_task_shares.append(max(cell_counts) / sum(cell_counts))
        return tiles

    monkeypatch.setattr(profile_neighbours, "tiled", spy_tiled)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        actual = values(
            find_similar_items(memberships, min_shared=2, size=3, tile_size=8),
            "item",
            "rank",
            "partner",
        )
    shared_counts = incidence.T.astype(int) @ incidence
    similarity = shared_counts / (
        incidence.sum(0)[:, None] + incidence.sum(0) - shared_counts
    ) - 2 * np.eye(1_000)
    assert [neighbour for _, _, neighbour in actual] == np.argsort(
        -similarity, kind="stable"
    )[:, :3].ravel().tolist()
    assert len(max_task_shares) == 1 and max_task_shares[0] < 0.125


@pytest.mark.parametrize("sessions", [30, 63, 70])
def test_itemset_counts_are_exact_and_distributed_for_long_overlapping_sessions(
    spark, monkeypatch, sessions
):
    memberships = np.argwhere(
        np.random.default_rng(sessions).random((sessions, 50)) < 0.75
    ).tolist()
    pair_dfs = []
    original_expand_pairs = cooccurrence._pairs_in_meetings

    def spy_expand_pairs(groups):
        pair_dfs.append(original_expand_pairs(groups))
        return pair_dfs[-1]

    monkeypatch.setattr(cooccurrence, "_pairs_in_meetings", spy_expand_pairs)
    actual = find_frequent_itemsets(
        create_local_df(spark, memberships, "basket long, item long"),
        min_shared=20,
        giant_size=25,
        tile_size=6,
    )
    expected = brute_force.count_itemsets(memberships, 2) + brute_force.count_itemsets(
        memberships, 3
    )
    assert values(actual, "items", "shared") == sorted(
        (list(items), n) for items, n in expected.items() if n >= 20
    )
    task_sizes = [
        task["count"]
        for df in pair_dfs
        for task in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(task_sizes) < sum(task_sizes) / 6
