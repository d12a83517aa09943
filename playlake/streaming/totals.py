"""Running aggregates backed by Spark's state store. Each micro-batch writes the updated rows to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from playlake.functions import calendar
from playlake.functions.events import is_paid, is_play
from playlake.maintenance.upserts import user_range_partition
from playlake.operators.joins import filter_non_null
from playlake.plans import star
from playlake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    Table,
    schema_of,
)
from playlake.sources.changes import Transaction
from playlake.sources.lake import Lake
from playlake.sources.listing import listed_files
from playlake.sources.scratch import scratch_table
from playlake.streaming.sink import StreamJob

MIN_ERROR_STATUS = 400
# Compact recent updates once they reach this fraction of the base table's rows or span this many files.
COMPACTION_RATIO = 0.25
COMPACTION_FILE_THRESHOLD = 10_000

USER_TOTALS = Table(
    "user_totals",
    schema_of(
        userId=INT,
        level=STRING,
        first_play=TIMESTAMP,
        last_play=TIMESTAMP,
        plays=LONG,
        paid_plays=LONG,
        user_range=INT,
    ),
    ("user_range",),
)
# Updated rows for users who have played since the last compaction into ``user_totals``.
RECENT_USER_TOTALS = Table("user_totals_recent", USER_TOTALS.schema)
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    schema_of(
        hour_start=TIMESTAMP,
        level=STRING,
        events=LONG,
        plays=LONG,
        errors=LONG,
        error_rate=DOUBLE,
        month=DATE,
    ),
    ("month",),
)


def user_totals(log: DataFrame) -> StreamJob:
    """Build a job that tracks play totals and the latest non-null level, with one state row per user.

    Each micro-batch writes only the updated users. Updates are periodically compacted into the base
    table, which limits write amplification. Use ``current_user_totals`` to read the merged view.
    """
    plays = filter_non_null(star.extract_plays(log), "userId", "startTs")
    timestamped_level = when(col("level").isNotNull(), struct("startTs", "level"))
    totals = plays.groupBy("userId").agg(
        F.max(timestamped_level)["level"].alias("level"),
        F.min("startTs").alias("first_play"),
        F.max("startTs").alias("last_play"),
        count("*").alias("plays"),
        count_if(is_paid()).alias("paid_plays"),
    )
    stream = totals.withColumn("user_range", user_range_partition())
    tables = (USER_TOTALS, RECENT_USER_TOTALS)
    return StreamJob(
        stream,
        tables,
        _merge_user_totals,
        "update",
        large_state=True,
        read=current_user_totals,
    )


def current_user_totals(lake: Lake) -> DataFrame:
    """Return one row of totals per user, as of the latest micro-batch."""
    recent_totals = lake.read_or_empty(RECENT_USER_TOTALS)
    return (
        lake.read_or_empty(USER_TOTALS)
        .join(recent_totals, "userId", "left_anti")
        .unionByName(_get_latest_versions(recent_totals))
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per user. ``plays`` increases with every update, so it serves as the version."""
    return (
        versions.groupBy("userId")
        .agg(max_by(struct("*"), "plays").alias("row"))
        .select("row.*")
    )


def _merge_user_totals(change: Transaction, batch: DataFrame) -> None:
    lake = change.lake
    with scratch_table(lake.spark, batch) as updates:
        recent_totals = lake.read_or_empty(RECENT_USER_TOTALS).unionByName(updates)
        num_users = lake.read(USER_TOTALS).count() if lake.exists(USER_TOTALS) else 0
        if (
            num_users
            and recent_totals.count() < COMPACTION_RATIO * num_users
            and len(listed_files(recent_totals)) < COMPACTION_FILE_THRESHOLD
        ):
            change.append(RECENT_USER_TOTALS, updates.hint("rebalance"))
        else:
            change.upsert(USER_TOTALS, _get_latest_versions(recent_totals), ["userId"])
            change.rewrite(RECENT_USER_TOTALS, updates.limit(0), [""])


def hourly_activity(log: DataFrame) -> StreamJob:
    """Build a job that counts events, plays and failed requests by hour and level, with one state row per group."""
    events = filter_non_null(star.parse_events(log), "startTs")
    hourly_counts = events.groupBy(
        calendar.period_start("startTs", calendar.HOUR_MS).alias("hour_start"), "level"
    ).agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_if(col("status") >= MIN_ERROR_STATUS).alias("errors"),
    )
    derived_columns = {
        "error_rate": col("errors") / col("events"),
        "month": calendar.utc_month("hour_start"),
    }

    def merge_batch(change: Transaction, batch: DataFrame) -> None:
        with scratch_table(change.lake.spark, batch) as updates:
            change.upsert(HOURLY_ACTIVITY, updates, ["hour_start", "level"])

    return StreamJob(
        hourly_counts.withColumns(derived_columns),
        (HOURLY_ACTIVITY,),
        merge_batch,
        output_mode="update",
    )
