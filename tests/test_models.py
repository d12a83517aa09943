import datetime as dt
import random
from itertools import filterfalse, islice, repeat

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from playlake.expected import build_standalone_sql
from playlake.functions.calendar import DAY_MS, midnight_ms
from playlake.models import propensity, recommender
from playlake.models.communities import detect_artist_communities
from playlake.models.forecast import forecast_next_week
from playlake.models.segments import segment_by_time_of_day
from playlake.plans import star
from playlake.plans.folder import read_events, read_plays, read_songs
from playlake.session import create_local_df
from tests import brute_force
from tests.comparison import run_duckdb_query
from tests.rows import (
    make_catalog_df,
    event,
    make_log_df,
    make_plays_df,
    make_song,
    values,
)

JANUARY_6 = dt.date(2025, 1, 6)
JANUARY_13 = dt.date(2025, 1, 13)


def query_to_pandas(data_dir, query):
    return run_duckdb_query(data_dir, build_standalone_sql(query)).to_pandas()


class TestRecommender:
    def test_recommends_unplayed_songs_and_beats_popularity_baseline(
        self, spark, large_dir
    ):
        interactions = query_to_pandas(
            large_dir,
            """SELECT DISTINCT userId, song_id, startTs < DATE '2025-01-13' AS earlier FROM fact
            WHERE userId IS NOT NULL AND song_id IS NOT NULL AND startTs IS NOT NULL""",
        )
        train_pdf = interactions[interactions.earlier]
        train_pairs, test_pairs = (
            set(zip(split.userId, split.song_id))
            for split in (train_pdf, interactions[~interactions.earlier])
        )
        songs_by_popularity = (
            train_pdf.song_id.value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index
        )
        user_ids = set(train_pdf.userId)
        candidates_per_user = (
            filterfalse(
                train_pairs.__contains__, zip(repeat(user_id), songs_by_popularity)
            )
            for user_id in user_ids
        )
        baseline_pairs = {
            pair
            for candidates in candidates_per_user
            for pair in islice(candidates, 10)
        }

        backtest = recommender.run_backtest(
            read_plays(spark, large_dir), read_songs(spark, large_dir), JANUARY_13
        )
        result_pdf = backtest.recommendations.toPandas().sort_values(["userId", "rank"])
        recommended_pairs = set(zip(result_pdf.userId, result_pdf.song_id))
        assert set(result_pdf.userId) == user_ids and list(result_pdf["rank"]) == list(
            range(1, 11)
        ) * len(user_ids)
        assert (
            len(recommended_pairs) == len(result_pdf)
            and not recommended_pairs & train_pairs
            and set(result_pdf.song_id) <= set(songs_by_popularity)
        )
        assert (
            np.isfinite(result_pdf.score).all()
            and (result_pdf.groupby("userId").score.diff().dropna() <= 0).all()
        )
        assert (backtest.hits, backtest.baseline_hits) == (
            len(recommended_pairs & test_pairs),
            len(baseline_pairs & test_pairs),
        )
        assert backtest.hits > 1.2 * backtest.baseline_hits

    def test_recommends_all_unplayed_songs_when_few_remain(self, spark):
        titles = [f"T{i:02}" for i in range(40)]
        history = {"1": titles[:37], "2": titles[:37], "3": titles, "4": titles[:1]}
        plays = [
            event(song=title, userId=user_id)
            for user_id, played_titles in history.items()
            for title in played_titles
        ]
        songs_df = make_catalog_df(
            spark, *(make_song(title, artist_id=None) for title in [*titles, "Future"])
        )
        cutoff_event = event("2025-01-13", song="Future", userId="5")
        interactions_df = recommender.build_daily_interactions(
            make_plays_df(spark, *plays, cutoff_event), songs_df
        )
        result_df = recommender.recommend(
            recommender.get_history_before(interactions_df, JANUARY_13),
            recommender.fit(interactions_df, JANUARY_13),
        )
        assert values(result_df.groupBy("userId").count()) == [(1, 3), (2, 3), (4, 10)]
        assert values(result_df.where("userId = 1"), "song_id") == [
            "SO-T37",
            "SO-T38",
            "SO-T39",
        ]


class TestPropensity:
    LABELS = """
        SELECT userId, NOT bool_or(page = 'NextSong' AND later) AS churned,
            bool_or(page = 'Submit Upgrade' AND later) AS upgraded,
            count(*) FILTER (page = 'NextSong' AND level = 'paid' AND NOT later) = 0 AS never_paid
        FROM (SELECT *, startTs >= DATE '2025-01-06' AS later FROM typed_log)
        WHERE userId IS NOT NULL AND startTs >= DATE '2024-12-09' AND startTs < DATE '2025-01-20'
        GROUP BY userId
        HAVING bool_or(page = 'NextSong' AND NOT later)
    """

    @pytest.mark.parametrize(
        ("model", "label", "least_auc"),
        [(propensity.churn, "churned", 0.75), (propensity.upgrade, "upgraded", 0.65)],
    )
    def test_labels_match_reference_and_holdout_auc_meets_threshold(
        self, spark, large_dir, model, label, least_auc
    ):
        expected_pdf = query_to_pandas(large_dir, self.LABELS)
        expected_pdf = (
            expected_pdf[expected_pdf.never_paid]
            if model is propensity.upgrade
            else expected_pdf
        )
        predictions = model(read_events(spark, large_dir), JANUARY_6)
        result_pdf = predictions.listeners.toPandas()
        assert sorted(zip(result_pdf.userId, result_pdf[label])) == sorted(
            zip(expected_pdf.userId, expected_pdf[label])
        )
        assert (
            result_pdf.held_out == (result_pdf.userId % 5 == 0)
        ).all() and result_pdf.probability.between(0, 1).all()

        holdout_pdf = result_pdf[result_pdf.held_out]
        auc = brute_force.auc(
            holdout_pdf.probability.to_numpy(), holdout_pdf[label].to_numpy()
        )
        assert auc >= least_auc and predictions.held_out_auc == pytest.approx(
            auc, abs=1e-3
        )

    def test_holdout_events_after_cutoff_do_not_leak_into_predictions(
        self, spark, sample_dir
    ):
        events_df = read_events(spark, sample_dir)
        filtered_df = events_df.where(
            (col("userId") % 5 != 0) | (col("ts") < midnight_ms(JANUARY_6))
        )
        predictions = (
            propensity.churn(df, JANUARY_6).listeners for df in (events_df, filtered_df)
        )
        expected, actual = (
            dict(values(listeners_df, "userId", "probability"))
            for listeners_df in predictions
        )
        assert actual == pytest.approx(expected)

    def test_handles_window_boundaries_and_single_class_training_set(self, spark):
        cutoff_ms = midnight_ms(JANUARY_6)
        timestamps_by_user = {
            "1": [cutoff_ms - 28 * DAY_MS, cutoff_ms + 14 * DAY_MS],
            "2": [cutoff_ms - 28 * DAY_MS - 1, cutoff_ms],
            "-5": [cutoff_ms - 1, cutoff_ms],
        }
        log_df = make_log_df(
            spark,
            *(
                event(ts, userId=user_id)
                for user_id, timestamps in timestamps_by_user.items()
                for ts in timestamps
            ),
        )
        predictions = propensity.churn(star.parse_events(log_df), JANUARY_6)
        assert values(predictions.listeners) == [
            (-5, False, True, 1.0),
            (1, True, False, 1.0),
        ]
        assert predictions.held_out_auc is None


class TestSegments:
    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
    def test_segments_converge_with_cost_near_best_k_means_run(
        self, spark, data_root, scale
    ):
        data_dir = str(data_root / scale)
        bucket_exprs = ", ".join(
            f"avg((hour(startTs) // 4 = {bucket})::INTEGER)" for bucket in range(6)
        )
        query = f"""SELECT {bucket_exprs} FROM plays
            WHERE userId IS NOT NULL AND startTs IS NOT NULL GROUP BY userId ORDER BY userId"""
        profiles = query_to_pandas(data_dir, query).to_numpy()
        listeners_df, segments = segment_by_time_of_day(read_plays(spark, data_dir))
        result_pdf = listeners_df.toPandas().sort_values("userId")

        centroids = np.array(
            [
                profiles[result_pdf.segment == segment_id].mean(axis=0)
                for segment_id in range(4)
            ]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert np.allclose([segment.mean_profile for segment in segments], centroids)
        assert [segment.size for segment in segments] == list(
            np.bincount(result_pdf.segment)
        )
        assert np.allclose(
            result_pdf.distance,
            distances[np.arange(len(result_pdf)), result_pdf.segment],
        )
        assert np.mean(result_pdf.distance <= distances.min(axis=1) + 1e-12) >= 0.98
        assert (result_pdf.distance**2).sum() <= 1.25 * brute_force.min_k_means_cost(
            profiles, 4
        )

    @pytest.mark.parametrize(
        ("hours", "sizes"),
        [([1, 2, 3], [3]), ([1, 1, 9], [2, 1]), ([1] * 60 + [5, 9, 13], [60, 1, 1, 1])],
    )
    def test_no_empty_segments_with_few_distinct_profiles(self, spark, hours, sizes):
        events = (
            event(f"2025-01-01 {hour:02}:00", userId=str(user_id))
            for user_id, hour in enumerate(hours)
        )
        listeners_df, segments = segment_by_time_of_day(make_plays_df(spark, *events))
        assert [segment.size for segment in segments] == sizes
        assert values(listeners_df, "distance") == [0] * len(hours)


class TestForecast:
    def test_beats_seasonal_naive_baseline(self, spark, large_dir):
        forecast_pdf = forecast_next_week(
            read_plays(spark, large_dir), JANUARY_13
        ).toPandas()
        query = "SELECT location, startTs::DATE AS date, count(*) AS plays FROM plays GROUP BY ALL"
        counts_pdf = query_to_pandas(large_dir, query)
        play_counts = dict(
            zip(zip(counts_pdf.location, counts_pdf.date), counts_pdf.plays)
        )
        for row in forecast_pdf.itertuples():
            assert row.actual == play_counts.get((row.location, row.play_date), 0)
            assert row.last_week == play_counts.get(
                (row.location, row.play_date - dt.timedelta(days=7)), 0
            )
        history_pdf = counts_pdf[
            counts_pdf.date.between(dt.date(2024, 12, 9), dt.date(2025, 1, 12))
        ]
        assert len(forecast_pdf) == 7 * history_pdf.location.nunique()
        assert (forecast_pdf.forecast >= 0).all()
        assert ((forecast_pdf.forecast - forecast_pdf.actual) ** 2).sum() <= 0.8 * (
            (forecast_pdf.last_week - forecast_pdf.actual) ** 2
        ).sum()

    def test_extrapolates_short_stable_history_and_ignores_future_events(self, spark):
        cutoff_ms = midnight_ms(JANUARY_13)
        history = [
            event(cutoff_ms + (day - 14) * DAY_MS, location="")
            for day in range(14)
            for _ in range(1 + day % 7)
        ]
        ignored_events = [
            *[event(cutoff_ms, location="")] * 50,
            event(cutoff_ms, location="New"),
            event(cutoff_ms - 1, location=None),
        ]
        forecasts = values(
            forecast_next_week(
                make_plays_df(spark, *history, *ignored_events), JANUARY_13
            ),
            "play_date",
            "forecast",
        )
        assert forecasts == [
            (JANUARY_13 + dt.timedelta(days=day), pytest.approx(1 + day))
            for day in range(7)
        ]

    def test_is_robust_to_outages_and_spikes(self, spark):
        start_ms = midnight_ms(JANUARY_13) - 35 * DAY_MS
        outliers = {12: 0, 23: 150, 31: 2}
        history = [
            event(start_ms + day * DAY_MS, location="A")
            for day in range(35)
            for _ in range(outliers.get(day, 10))
        ]
        assert values(
            forecast_next_week(make_plays_df(spark, *history), JANUARY_13), "forecast"
        ) == pytest.approx([10] * 7)

    def test_captures_trend_and_weekly_seasonality_per_location(self, spark):
        def get_daily_play_count(location, day):
            return round((300 if day % 7 == len(location) else 100) * 1.1 ** (day // 7))

        start_ms = midnight_ms(JANUARY_13) - 35 * DAY_MS
        counts = [
            (location, start_ms + day * DAY_MS, get_daily_play_count(location, day))
            for location in ("A", "BB")
            for day in range(42)
        ]
        counts_df = create_local_df(
            spark, counts, "location string, ts long, plays int"
        )
        forecast_df = forecast_next_week(
            counts_df.withColumn("play", explode(sequence(lit(1), "plays"))), JANUARY_13
        )
        assert values(forecast_df, "forecast / actual") == pytest.approx(
            [1] * 14, rel=0.01
        )


def test_communities_generalize_to_holdout_listeners(spark, large_dir):
    train_df = read_plays(spark, large_dir).where(col("userId") % 5 != 0)
    artists_df, modularity = detect_artist_communities(
        train_df, read_songs(spark, large_dir)
    )
    artists_pdf = artists_df.toPandas()
    assert artists_pdf.artist_id.is_unique and modularity > 0.4
    assert (
        artists_pdf.community_size
        == artists_pdf.groupby("community_id").artist_id.transform("size")
    ).all()

    holdout_pdf = query_to_pandas(
        large_dir, "SELECT DISTINCT userId, artist_id FROM fact WHERE userId % 5 = 0"
    ).merge(artists_pdf)
    permuted_pdf = holdout_pdf.assign(
        community_id=holdout_pdf.community_id.sample(frac=1, random_state=0).to_numpy()
    )
    artist_counts_per_community = (
        pdf.groupby(["userId", "community_id"]).size()
        for pdf in (holdout_pdf, permuted_pdf)
    )
    observed, random_baseline = (
        counts.groupby("userId").max().sum() for counts in artist_counts_per_community
    )
    assert observed > 2 * random_baseline
