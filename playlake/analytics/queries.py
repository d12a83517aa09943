"""Entry points that run each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.analytics import artists, audience, charts, sessions, subscribers, usage
from playlake.plans.folder import read_events, read_plays, read_songs
from playlake.sources.lake import Lake


def top_songs_daily(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the daily song chart, with each entry's rank on the previous day."""
    return charts.build_daily_song_chart(
        read_plays(spark, data_dir), read_songs(spark, data_dir), size
    )


def top_artists_by_location(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the artists with the most listeners in each metro area."""
    return charts.build_local_artist_chart(
        read_plays(spark, data_dir), read_songs(spark, data_dir), size
    )


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by day, with subtotals by month and year and a grand total."""
    return charts.build_calendar_rollup(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs, unplayed songs and plays by release decade."""
    return charts.aggregate_by_release_decade(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's pro-rata and user-centric share of monthly paid plays."""
    return artists.compute_payout_shares(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a listener sketch per artist and month, and estimate monthly and all-time listeners from them."""
    sketches = artists.build_listener_sketches(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    return artists.estimate_listeners(
        Lake.temporary(spark).store(artists.LISTENER_SKETCHES, sketches)
    )


def artists_nearby(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Count the other artists based near each artist and find the nearest."""
    return artists.find_nearby_artists(read_songs(spark, data_dir), radius_km)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each artist ID to its group of IDs linked by shared names."""
    return artists.resolve_artist_identities(read_songs(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling weekly and rolling monthly active users, and first-time listeners."""
    return audience.compute_rolling_active_users(read_plays(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention for each weekly sign-up cohort."""
    return audience.compute_weekly_retention(read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free listener's upgrade funnel stage and the timestamp of each step."""
    return audience.build_upgrade_funnel(read_events(spark, data_dir))


def user_listening_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's listening time, distinct titles, top artist and longest streak."""
    return audience.build_listening_recaps(read_plays(spark, data_dir))


def listening_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate free and paid listening by weekday and hour."""
    return usage.aggregate_by_hour_of_week(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and sessions by app and device."""
    return usage.aggregate_by_platform(read_plays(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays in each hour."""
    return usage.compute_hourly_concurrency(read_plays(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 lengths of played tracks per day and subscription level."""
    return usage.estimate_length_quantiles(read_plays(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app session's time range, plays, entry and exit pages, and missing events."""
    return sessions.summarize_sessions(read_events(spark, data_dir))


def song_skip_rates(
    spark: SparkSession, data_dir: str, within_ms: int = 30_000
) -> DataFrame:
    """Compute the skip rate for each title."""
    return sessions.compute_skip_rates(read_events(spark, data_dir), within_ms)


def shared_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent listening sessions."""
    return sessions.find_overlapping_sessions(read_plays(spark, data_dir))


def subscriber_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paying subscribers per day, with the gains and losses that reconcile to the previous day."""
    return subscribers.compute_daily_balance(read_events(spark, data_dir))
