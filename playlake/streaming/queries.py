"""Run the streaming jobs over all available input in a data directory, writing to a temporary lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.folder import read_songs, unpack_staging
from playlake.sources.lake import Lake
from playlake.streaming import totals
from playlake.streaming.attribution import advert_upgrades
from playlake.streaming.ingest import build_log_ingest_job
from playlake.streaming.sessions import listening_sessions
from playlake.streaming.sources import read_parquet_log_stream, read_staged_line_stream
from playlake.streaming.star import grow_fact, grow_time_dimension
from playlake.streaming.trending import trending_titles


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged log files and return the resulting typed table."""
    lines = read_staged_line_stream(spark, unpack_staging(spark, data_dir, "log_data"))
    return build_log_ingest_job(lines).catch_up(Lake.temporary(spark))


def stream_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplays fact table built from the log stream."""
    return grow_fact(_log(spark, data_dir), read_songs(spark, data_dir)).catch_up(
        Lake.temporary(spark)
    )


def stream_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension built from the log stream."""
    return grow_time_dimension(_log(spark, data_dir)).catch_up(Lake.temporary(spark))


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current subscription level and running play totals."""
    return (
        totals.user_totals(_log(spark, data_dir))
        .catch_up(Lake.temporary(spark))
        .drop("user_range")
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of events, plays and failed requests per subscription level."""
    return (
        totals.hourly_activity(_log(spark, data_dir))
        .catch_up(Lake.temporary(spark))
        .drop("month")
    )


def stream_trending_titles(
    spark: SparkSession,
    data_dir: str,
    length_hours: float = 24.0,
    step_hours: float = 6.0,
    size: int = 10,
) -> DataFrame:
    """Return the most played titles in each sliding window."""
    length = dt.timedelta(hours=length_hours)
    step = dt.timedelta(hours=step_hours)
    job = trending_titles(_log(spark, data_dir), length=length, step=step, size=size)
    return job.catch_up(Lake.temporary(spark)).drop("month")


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: float = 30.0
) -> DataFrame:
    """Sessionize each user's plays by inactivity gap and return the sessions."""
    job = listening_sessions(
        _log(spark, data_dir), gap=dt.timedelta(minutes=gap_minutes)
    )
    return job.catch_up(Lake.temporary(spark)).drop("first_date", "last_date")


def stream_advert_upgrades(
    spark: SparkSession, data_dir: str, lookback_minutes: float = 60.0
) -> DataFrame:
    """Return each upgrade with the number of adverts the user heard in its lookback window."""
    job = advert_upgrades(
        _log(spark, data_dir), lookback=dt.timedelta(minutes=lookback_minutes)
    )
    return job.catch_up(Lake.temporary(spark)).drop("date")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_log_stream(spark, f"{data_dir}/log_data.parquet")
