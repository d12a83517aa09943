"""Sessionize plays by inactivity gap. Late-arriving plays can extend or merge sessions at any time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    exists,
    explode,
    lit,
    unix_date,
    unix_millis,
)

from playlake.functions import calendar
from playlake.operators.joins import filter_non_null
from playlake.plans import star
from playlake.schemas import DATE, INT, LONG, TIMESTAMP, Table, schema_of
from playlake.sources.changes import Transaction
from playlake.sources.lake import Lake
from playlake.sources.scratch import scratch_table
from playlake.streaming.sink import StreamJob

# Partitioned by start and end date so that reads can be pruned to the sessions overlapping a given date.
LISTENING_SESSIONS = Table(
    "listening_sessions",
    schema_of(
        userId=INT,
        first_play=TIMESTAMP,
        last_play=TIMESTAMP,
        plays=LONG,
        first_date=DATE,
        last_date=DATE,
    ),
    ("first_date", "last_date"),
)


def listening_sessions(
    log: DataFrame, *, gap: dt.timedelta = dt.timedelta(minutes=30)
) -> StreamJob:
    """Build a job that groups each user's plays at most ``gap`` apart into sessions, including open sessions."""
    gap_ms = calendar.duration_ms(gap)
    plays = filter_non_null(star.extract_plays(log), "userId", "startTs").select(
        "userId", "startTs"
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        lake = txn.lake
        with scratch_table(
            lake.spark, _aggregate_play_spans(batch, gap_ms)
        ) as new_spans:
            partitions = _find_affected_partitions(lake, new_spans, gap_ms)
            stored_sessions = lake.read_folders(LISTENING_SESSIONS, partitions).select(
                *new_spans.columns
            )
            txn.rewrite(
                LISTENING_SESSIONS,
                _merge_spans(stored_sessions.unionByName(new_spans), gap_ms),
                partitions,
            )

    return StreamJob(
        plays, (LISTENING_SESSIONS,), merge_batch, parameters={"gap_ms": gap_ms}
    )


def _aggregate_play_spans(plays: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate plays into one span per user and ``gap_ms`` time bucket.

    Plays in a bucket always share a session. This bounds a user's spans by time range rather than play volume.
    """
    plays_by_bucket = plays.groupBy(
        "userId", calendar.period_index("startTs", gap_ms).alias("period")
    )
    return plays_by_bucket.agg(
        F.min("startTs").alias("first_play"),
        F.max("startTs").alias("last_play"),
        count("*").alias("plays"),
    ).drop("period")


def _find_affected_partitions(
    lake: Lake, new_spans: DataFrame, gap_ms: int
) -> list[str]:
    """Return the existing partitions with sessions that a new span could extend or fall within."""
    if not lake.exists(LISTENING_SESSIONS):
        return []
    dates = new_spans.select(
        explode(calendar.dates_spanned(unix_millis("first_play"), gap_ms, 2 * gap_ms))
    )
    affected_days = [
        day for (day,) in dates.select(unix_date("col")).distinct().collect()
    ]
    first_day = unix_date("first_date")
    last_day = unix_date("last_date")
    is_affected = exists(
        lit(affected_days).cast("array<int>"),
        lambda day: day.between(first_day, last_day),
    )
    return lake.folders_for(
        LISTENING_SESSIONS, lake.read(LISTENING_SESSIONS).where(is_affected)
    )


def _merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap_ms`` apart."""
    user_window = Window.partitionBy("userId").orderBy("first_play")
    prev_max_end = F.max("last_play").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.withColumn(
        "after_pause", unix_millis("first_play") - unix_millis(prev_max_end) > gap_ms
    )
    with_session_id = with_gap_flag.withColumn(
        "session", count_if("after_pause").over(user_window)
    )
    sessions = with_session_id.groupBy("userId", "session").agg(
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.sum("plays").alias("plays"),
    )
    return sessions.withColumns(
        {
            "first_date": calendar.utc_date("first_play"),
            "last_date": calendar.utc_date("last_play"),
        }
    )
