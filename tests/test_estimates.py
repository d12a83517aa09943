"""Check reports with no DuckDB equivalent: estimates against error bounds, the rest against brute-force results."""

import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from playlake.analytics import queries as analytics
from playlake.analytics.artists import estimate_listeners, build_listener_sketches
from playlake.expected import load_expected_sql, build_standalone_sql
from playlake.quality import queries as quality
from playlake.quality.titles import find_heavy_hitter_titles
from tests import brute_force
from tests.comparison import run_duckdb_query
from tests.rows import make_catalog_df, event, make_plays_df, make_song, values


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_duckdb_query(data_dir, build_standalone_sql(sql)).to_pylist()
    ]


@pytest.mark.parametrize("data_dir", ["large_dir", "odd_dir"], indirect=True)
def test_listener_estimates_are_within_error_bounds(spark, data_dir):
    exact_pdf = run_duckdb_query(
        data_dir, load_expected_sql("analytics", "exact_artist_listeners")
    ).to_pandas()
    approx_pdf = analytics.approx_artist_listeners(spark, data_dir).toPandas()
    joined_pdf = exact_pdf.merge(
        approx_pdf,
        on=["artist_id", "period", "fact_rows"],
        suffixes=("", "_estimated"),
        validate="1:1",
    )
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    assert (
        abs(joined_pdf.listeners_estimated - joined_pdf.listeners)
        <= np.maximum(0.05 * joined_pdf.listeners, 2)
    ).all()


def test_merges_sketches_from_separate_batches(spark):
    batches = (
        make_plays_df(spark, *(event(userId=str(user_id)) for user_id in user_ids))
        for user_ids in ([1, 2], [2, 3])
    )
    first_df, second_df = (
        build_listener_sketches(plays_df, make_catalog_df(spark, make_song()))
        for plays_df in batches
    )
    assert values(estimate_listeners(first_df.union(second_df))) == [
        ("AR1", "2025-01", 4, 3),
        ("AR1", "all", 4, 3),
    ]


@pytest.mark.parametrize("data_dir", ["large_dir", "odd_dir"], indirect=True)
def test_quantiles_are_observed_lengths_within_rank_error(spark, data_dir):
    sql = """SELECT startTs::DATE, level, list(length) FROM plays
        WHERE length > 0 AND isfinite(length) GROUP BY ALL"""
    lengths_by_group = {
        (date, level): np.array(lengths)
        for date, level, lengths in query_rows(data_dir, sql)
    }
    actual = analytics.approx_length_quantiles(spark, data_dir).collect()
    assert len(actual) == len(lengths_by_group)
    for date, level, play_count, *estimates in actual:
        lengths = lengths_by_group[date, level]
        assert play_count == len(lengths) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lengths
            assert (
                np.mean(lengths <= estimate) >= quantile - 0.01
                and np.mean(lengths < estimate) <= quantile + 0.01
            )


def test_heavy_hitters_match_exact_counts_at_or_above_threshold(spark, data_dir):
    counts = dict(
        query_rows(
            data_dir,
            "SELECT song, count(*) FROM plays WHERE song IS NOT NULL GROUP BY song",
        )
    )
    total = sum(counts.values())
    expected = sorted(
        (title, count, total)
        for title, count in counts.items()
        if count >= 0.005 * total
    )
    assert values(quality.approx_heavy_titles(spark, data_dir)) == expected


@pytest.mark.parametrize("is_heavy", ["id < 100", "id >= 19900", "id % 200 = 0"])
def test_finds_heavy_hitter_at_threshold_regardless_of_row_distribution(
    spark, is_heavy
):
    plays_df = spark.range(20_000, numPartitions=3).selectExpr(
        f"if({is_heavy}, 'heavy', string(id)) AS song"
    )
    assert values(find_heavy_hitter_titles(plays_df)) == [("heavy", 100, 20_000)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fuzzy_match_maps_unmatched_titles_to_nearest_catalog_title(
    spark, data_root, odd_dir, folder
):
    def normalize_title(text):
        return re.sub(" +", " ", unicodedata.normalize("NFC", text).lower().strip(" "))

    data_dir = odd_dir if folder == "odd" else str(data_root / folder)
    catalog_titles = {
        title
        for (title,) in query_rows(
            data_dir, "SELECT title FROM song_data WHERE title IS NOT NULL"
        )
    }
    play_counts = Counter(
        title
        for (title,) in query_rows(
            data_dir, "SELECT song FROM plays WHERE song IS NOT NULL"
        )
    )
    candidates = [(normalize_title(title), title) for title in catalog_titles]
    expected = []
    for title in sorted(play_counts.keys() - catalog_titles):
        distance, best_match = brute_force.find_nearest_entry(
            normalize_title(title), candidates, 2
        ) or (None, None)
        expected.append((title, play_counts[title], best_match, distance))
    assert values(quality.title_fuzzy_match(spark, data_dir)) == expected
