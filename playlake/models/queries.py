"""Entry points that train each model on a data directory and log its metrics."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from playlake.models import propensity, recommender
from playlake.models.communities import detect_artist_communities
from playlake.models.forecast import forecast_next_week
from playlake.models.segments import segment_by_time_of_day
from playlake.plans.folder import read_events, read_plays, read_songs

logger = logging.getLogger(__name__)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artist to a genre-like community."""
    artists, modularity = detect_artist_communities(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    logger.info("artist communities have a modularity of %.3f", modularity)
    return artists


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2025, 1, 13),
    size: int = 10,
) -> DataFrame:
    """Recommend unheard songs to each listener, based on plays before ``cutoff``."""
    result = recommender.run_backtest(
        read_plays(spark, data_dir), read_songs(spark, data_dir), cutoff, size
    )
    logger.info(
        "%s: %d hits, against %d by popularity alone",
        result.model,
        result.hits,
        result.baseline_hits,
    )
    return result.recommendations


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 6)
) -> DataFrame:
    """Predict each recent listener's probability of having no plays in the two weeks starting at ``cutoff``."""
    predictions = propensity.churn(read_events(spark, data_dir), cutoff)
    logger.info("churn model: held-out AUC %s", predictions.held_out_auc)
    return predictions.listeners


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 6)
) -> DataFrame:
    """Predict each free listener's probability of subscribing in the two weeks starting at ``cutoff``."""
    predictions = propensity.upgrade(read_events(spark, data_dir), cutoff)
    logger.info("upgrade model: held-out AUC %s", predictions.held_out_auc)
    return predictions.listeners


def listener_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Segment listeners by the time of day at which they listen."""
    listeners, segments = segment_by_time_of_day(read_plays(spark, data_dir), count)
    for segment in segments:
        logger.info("%s", segment)
    return listeners


def forecast_daily_plays(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 13)
) -> DataFrame:
    """Forecast daily plays per metro area for the week starting at ``cutoff``, with actual and prior-week counts."""
    return forecast_next_week(read_plays(spark, data_dir), cutoff)
