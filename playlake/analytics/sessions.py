"""App session reports: summaries, skip rates and accounts with concurrent sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    unix_millis,
)

from playlake.functions.events import is_play
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.sequences import WindowScan, scan_in_order
from playlake.sources.scratch import materialize


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each session's users, events, plays, time range, entry and exit pages, and missing item count."""
    session_events = filter_non_null(events, "sessionId")
    totals = session_events.groupBy("sessionId").agg(
        count_distinct("userId").alias("users"),
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        F.min("startTs").alias("started_at"),
        F.max("startTs").alias("ended_at"),
    )

    def first_page_by(position: Column) -> Column:
        return F.min(
            struct(
                position.alias("position"),
                col("page").isNull().alias("unknown"),
                "page",
            )
        )

    # Track received item indexes in 64-bit bitmasks, so a typical session is shuffled as one row.
    item_index = col("itemInSession")
    buckets = session_events.where(item_index >= 0).groupBy(
        "sessionId", shiftright(item_index, 6)
    )
    buckets = buckets.agg(
        first_page_by(item_index).alias("entry"),
        first_page_by(-item_index).alias("exit"),
        F.max(item_index).alias("last_item"),
        bit_or(expr("shiftleft(1L, int(itemInSession % 64))")).alias("delivered"),
    )
    navigation_stats = buckets.groupBy("sessionId").agg(
        F.min("entry")["page"].alias("entry_page"),
        F.min("exit")["page"].alias("exit_page"),
        (F.max("last_item") - F.sum(bit_count("delivered")) + 1).alias("missing_items"),
    )
    return totals.join(navigation_stats, "sessionId", "left")


def compute_skip_rates(events: DataFrame, within_ms: int = 30_000) -> DataFrame:
    """Compute the share of each title's timed plays followed by the next session event within ``within_ms``.

    A play is timed only if the event at the next ``itemInSession`` exists and its timestamp is not earlier.
    """
    join_keys = ["sessionId", "itemInSession"]
    ts_ms = unix_millis("startTs")
    prev_item = try_subtract("itemInSession", lit(1)).alias("itemInSession")
    next_events = (
        filter_non_null(events, "startTs")
        .groupBy("sessionId", prev_item)
        .agg(F.min(ts_ms).alias("next_at"))
    )
    plays = filter_non_null(events.where(is_play()), "song").select(
        "song", *join_keys, ts_ms.alias("at")
    )

    duration_ms = col("next_at") - col("at")
    titles = lookup(plays, next_events, join_keys, "left").groupBy("song")
    counts = titles.agg(
        count("*").alias("plays"),
        count_if(duration_ms >= 0).alias("timed_plays"),
        count_if((duration_ms >= 0) & (duration_ms < within_ms)).alias("skips"),
    )
    return counts.withColumn("skip_rate", try_divide("skips", "timed_plays"))


def find_overlapping_sessions(plays: DataFrame) -> DataFrame:
    """Return users with overlapping listening sessions and their overlap counts. Endpoints are inclusive.

    A sweep line counts pairs without enumerating them: each session overlaps those active when it starts.
    """
    intervals = filter_non_null(plays, "userId", "sessionId", "startTs").groupBy(
        "userId", "sessionId"
    )
    intervals = intervals.agg(
        F.min("startTs").alias("first"), F.max("startTs").alias("last")
    )
    endpoints = intervals.select(
        "userId", posexplode(array("first", "last")).alias("end", "at")
    )
    endpoint_counts = endpoints.groupBy("userId", "at").agg(
        count_if(col("end") == 0).alias("opens"),
        count_if(col("end") == 1).alias("closes"),
    )
    opens, closes = col("opens"), col("closes")
    scan = WindowScan(
        previous={"just_opened": (opens == 1) & (closes == 0)},
        running={"still_open": opens - closes},
    )
    running_counts = scan_in_order(
        materialize(endpoint_counts), scan, keys=["userId"], order=["at"]
    )

    active = col("still_open") + closes
    # A session has no overlap if it is the only one active at its end and no other opened or closed since its start.
    is_non_overlapping = (
        (active == 1) & (closes == 1) & ((opens == 1) | col("just_opened"))
    )
    user_stats = running_counts.groupBy("userId").agg(
        F.sum(opens).alias("sessions"),
        (F.sum(opens) - count_if(is_non_overlapping)).alias("overlapping_sessions"),
        F.sum(opens * (active - opens) + shiftright(opens * (opens - 1), 1)).alias(
            "overlapping_pairs"
        ),
        F.max(active).alias("peak_sessions"),
    )
    return user_stats.where(col("overlapping_pairs") > 0)
