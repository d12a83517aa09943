"""Song recommendations based on artist affinity and trending songs.

Plays are modelled as a mixture of candidate pools, identified by the ``shelf`` column. With probability
``loyalty`` a play is drawn from an artist's pool, in proportion to the listener's past plays, and otherwise
from the trending pool, where each listener's contribution to a song halves every ``half_life_days`` since
they last played it. Both parameters are fitted by maximum likelihood on the last week before the cutoff.

A song's score is the larger of its two weighted component probabilities. Each pool has the same ranking
for all listeners, so a listener's best unheard songs are near the top of their pools. This gives the
exact top-k over the whole catalog without a cross join of listeners and songs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from playlake.functions.calendar import utc_date
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import union_all
from playlake.operators.ranking import top_per_group
from playlake.operators.sequences import WindowScan, scan_in_order
from playlake.plans.star import join_on_title, count_records_by_title
from playlake.session import run_concurrently
from playlake.sources.scratch import materialize, materialize_with_metrics

VALIDATION_PERIOD = dt.timedelta(days=7)
HALF_LIVES_DAYS = (2, 7, 28)
LOYALTY_GRID = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Pseudocount added to each listener's total plays, so that a single play doesn't imply a strong artist affinity.
PRIOR_PLAYS = 10

_USER_SONG_KEYS = ["userId", "song_id"]
BROADCAST_PAGES = 2_000
_TRENDING_POOL_ID = 0
_MIN_TREND_SCORE = 1e-9


@dataclass(frozen=True)
class RecommenderModel:
    loyalty: float = 0.5
    half_life_days: int = 7


@dataclass(frozen=True)
class BacktestResult:
    """Recommendations as of a cutoff, with hit counts for the model and the popularity baseline."""

    model: RecommenderModel
    recommendations: DataFrame
    hits: int
    baseline_hits: int


def run_backtest(
    plays: DataFrame, songs: DataFrame, cutoff: dt.date, top_k: int = 10
) -> BacktestResult:
    """Fit and recommend using plays before ``cutoff``, then evaluate against plays on or after it."""
    interactions = build_daily_interactions(plays, songs)
    model, history = run_concurrently(
        plays.sparkSession,
        lambda: fit(interactions, cutoff),
        lambda: get_history_before(interactions, cutoff),
    )

    def evaluate_model() -> tuple[DataFrame, int]:
        recommendations = materialize(recommend(history, model, top_k))
        return recommendations, count_hits(recommendations, interactions, cutoff)

    def evaluate_baseline() -> int:
        return count_hits(recommend_most_popular(history, top_k), interactions, cutoff)

    model_result, baseline_hits = run_concurrently(
        plays.sparkSession, evaluate_model, evaluate_baseline
    )
    return BacktestResult(model, *model_result, baseline_hits)


def build_daily_interactions(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Materialize ``(userId, song_id, shelf, date, plays)`` for reuse in fitting, recommending and evaluating.

    ``shelf`` is the pool ID hashed from the song's artist ID, or null if the catalog has no artist for it.
    """
    valid_songs = filter_non_null(songs, "song_id")
    artist_id = F.max(when(col("artist_id") != "", col("artist_id")))
    pool_id = when(artist_id.isNotNull(), xxhash64(artist_id).bitwiseOR(1)).alias(
        "shelf"
    )
    catalog = lookup(
        count_records_by_title(valid_songs, "song_id"),
        valid_songs.groupBy("song_id").agg(pool_id),
        "song_id",
    )
    dated_plays = filter_non_null(plays, "userId", "startTs").select(
        "userId", "song", utc_date("startTs").alias("date")
    )
    grouped = join_on_title(dated_plays, materialize(catalog)).groupBy(
        *_USER_SONG_KEYS, "shelf", "date"
    )
    return materialize(grouped.agg(count("*").alias("plays")))


def get_history_before(interactions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return play counts and recency before ``cutoff`` as ``(userId, song_id, shelf, plays, days_ago)``."""
    grouped = interactions.where(col("date") < cutoff).groupBy(
        *_USER_SONG_KEYS, "shelf"
    )
    days_ago = datediff(lit(cutoff), F.max("date"))
    return materialize(
        grouped.agg(F.sum("plays").alias("plays"), days_ago.alias("days_ago"))
    )


def fit(interactions: DataFrame, cutoff: dt.date) -> RecommenderModel:
    """Select the parameters that maximise the likelihood of the week before ``cutoff``, given earlier history."""
    validation_start = cutoff - VALIDATION_PERIOD
    history = get_history_before(interactions, validation_start)
    song_shares = _compute_song_shares(history, HALF_LIVES_DAYS)
    validation_pairs = (
        interactions.where((col("date") >= validation_start) & (col("date") < cutoff))
        .select(*_USER_SONG_KEYS)
        .distinct()
    )
    examples = lookup(
        lookup(validation_pairs, song_shares, "song_id"),
        _compute_artist_affinities(history),
        ["userId", "shelf"],
        "left",
    )

    artist_prob = coalesce(col("weight") * col("share"), lit(0.0))
    models = [
        RecommenderModel(*parameters)
        for parameters in product(LOYALTY_GRID, HALF_LIVES_DAYS)
    ]
    log_likelihoods = (
        F.sum(
            log(
                model.loyalty * artist_prob
                + (1 - model.loyalty) * col(f"trend_{model.half_life_days}")
            )
        )
        for model in models
    )
    scores = examples.agg(*log_likelihoods).first()
    return (
        RecommenderModel() if scores[0] is None else models[scores.index(max(scores))]
    )


def recommend(
    history: DataFrame, model: RecommenderModel, top_k: int = 10
) -> DataFrame:
    """Return ``(userId, rank, song_id, score)`` for each listener's top songs among those played only by others.

    A listener gets fewer than ``top_k`` only if there are not enough candidates.
    """
    song_shares = _compute_song_shares(history, [model.half_life_days])
    pools = union_all(
        [
            filter_non_null(song_shares, "shelf").select("shelf", "song_id", "share"),
            _build_global_pool(song_shares, col(f"trend_{model.half_life_days}")),
        ]
    )
    affinities = union_all(
        [
            _compute_artist_affinities(history).withColumn(
                "weight", col("weight") * model.loyalty
            ),
            _compute_global_affinities(history, 1 - model.loyalty),
        ]
    )
    return _rank_unheard_songs(pools, affinities, history, top_k)


def recommend_most_popular(history: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the popularity baseline: each listener's top unheard songs by listener count."""
    pool = _build_global_pool(history.groupBy("song_id").count(), col("count"))
    return _rank_unheard_songs(
        pool, _compute_global_affinities(history, 1.0), history, top_k
    )


def count_hits(
    recommendations: DataFrame, interactions: DataFrame, cutoff: dt.date
) -> int:
    """Count the recommendations that their listener played on or after ``cutoff``."""
    test_pairs = interactions.where(col("date") >= cutoff).select(*_USER_SONG_KEYS)
    return recommendations.join(test_pairs, _USER_SONG_KEYS, "left_semi").count()


def join_candidate_pages(user_pages: DataFrame, song_pages: DataFrame) -> DataFrame:
    """Join each listener's candidate pages to their songs on ``(shelf, page)``.

    The first pages of the trending pool are hot keys shared by all listeners, so they are broadcast
    to avoid a skewed shuffle.
    """
    join_keys = ["shelf", "page"]
    is_hot_page = (col("shelf") == _TRENDING_POOL_ID) & (col("page") < BROADCAST_PAGES)
    hot_joined = lookup(
        user_pages.where(is_hot_page),
        broadcast_if_small(song_pages.where(is_hot_page)),
        join_keys,
    )
    return hot_joined.unionByName(
        lookup(
            user_pages.where(~is_hot_page), song_pages.where(~is_hot_page), join_keys
        )
    )


def _compute_song_shares(history: DataFrame, half_lives: Sequence[int]) -> DataFrame:
    """Compute each song's share of its artist's pool (``share``) and of the trending pool (``trend_<half-life>``)."""
    trend_exprs = {
        f"trend_{half_life}": F.sum(
            F.pow(0.5, col("days_ago") / half_life) + _MIN_TREND_SCORE
        )
        for half_life in half_lives
    }
    song_stats = history.groupBy("song_id", "shelf").agg(
        count("*").alias("listeners"),
        *(expr.alias(name) for name, expr in trend_exprs.items()),
    )
    song_stats, trend_totals = materialize_with_metrics(
        song_stats, **{name: F.sum(name) for name in trend_exprs}
    )
    pool_totals = song_stats.groupBy("shelf").agg(
        F.sum("listeners").alias("shelf_listeners")
    )
    trend_shares = {
        name: col(name) / (total or 1.0) for name, total in trend_totals.items()
    }
    return lookup(song_stats, pool_totals, "shelf", "left").withColumns(
        {"share": col("listeners") / col("shelf_listeners"), **trend_shares}
    )


def _compute_artist_affinities(history: DataFrame) -> DataFrame:
    """Return ``(userId, shelf, heard, weight)``: distinct songs and smoothed play share per listener and artist."""
    artist_stats = filter_non_null(history, "shelf").groupBy("userId", "shelf")
    artist_stats = artist_stats.agg(
        count("*").alias("heard"), F.sum("plays").alias("plays")
    )
    user_totals = history.groupBy("userId").agg(
        (F.sum("plays") + PRIOR_PLAYS).alias("total")
    )
    weight = (col("plays") / col("total")).alias("weight")
    return lookup(artist_stats, user_totals, "userId").select(
        "userId", "shelf", "heard", weight
    )


def _build_global_pool(songs: DataFrame, share: Column) -> DataFrame:
    return songs.select(
        lit(_TRENDING_POOL_ID).alias("shelf"), "song_id", share.alias("share")
    )


def _compute_global_affinities(history: DataFrame, weight: float) -> DataFrame:
    song_counts = history.groupBy("userId").agg(count("*").alias("heard"))
    return song_counts.withColumns(
        {"shelf": lit(_TRENDING_POOL_ID), "weight": lit(weight)}
    )


def _rank_unheard_songs(
    pools: DataFrame, affinities: DataFrame, history: DataFrame, top_k: int
) -> DataFrame:
    """Rank unheard songs. If a listener has heard ``n`` songs in a pool, only its first ``n + top_k`` need scoring."""
    pool_songs = materialize(pools.withColumn("order", -col("share")))
    ranked = scan_in_order(
        pool_songs,
        WindowScan(running={"position": lit(1)}),
        keys=["shelf"],
        order=["order", "song_id"],
    )
    song_pages = materialize(
        ranked.withColumn("page", floor((col("position") - 1) / top_k)).drop("order")
    )
    user_pages = affinities.withColumn(
        "page", explode(sequence(lit(0), ceil(col("heard") / top_k)))
    )
    candidates = join_candidate_pages(user_pages, song_pages).where(
        col("position") <= col("heard") + top_k
    )
    scored = candidates.groupBy(*_USER_SONG_KEYS).agg(
        F.max(col("weight") * col("share")).alias("score")
    )
    unheard = scored.join(history, _USER_SONG_KEYS, "left_anti")
    top_songs = top_per_group(unheard, ["userId"], [desc("score"), "song_id"], top_k)
    return top_songs.select("userId", "rank", "song_id", "score")
