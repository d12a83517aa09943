"""Usage reports: hourly activity, platforms, peak concurrency and track length quantiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
)

from playlake.functions import calendar
from playlake.functions.calendar import HOUR_MS, MINUTE_MS, SECOND_MS
from playlake.functions.events import is_paid, track_seconds
from playlake.functions.text import extract_app, extract_device
from playlake.operators.joins import filter_non_null
from playlake.plans.star import join_on_title, count_records_by_title

# A ``length`` above this limit is invalid data from the app, not a real track.
MAX_TRACK_SECONDS = 86_400
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def aggregate_by_hour_of_week(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count fact rows and listeners by weekday, hour and level, with each hour's share of the level's plays."""
    date = calendar.utc_date("startTs")
    group_cols = {
        "day_of_week": dayofweek(date),
        "hour": calendar.utc_hour("startTs"),
        "level": col("level"),
    }
    group_cols["isWeekend"] = calendar.is_weekend(date)
    enriched_plays = (
        filter_non_null(plays, "startTs")
        .withColumns(group_cols)
        .select(*group_cols, "userId", "song")
    )
    grouped = join_on_title(enriched_plays, count_records_by_title(songs)).groupBy(
        *group_cols
    )
    hourly_counts = grouped.agg(
        F.sum("records").alias("plays"), count_distinct("userId").alias("listeners")
    )
    return hourly_counts.withColumn(
        "share_of_level",
        col("plays") / F.sum("plays").over(Window.partitionBy("level")),
    )


def aggregate_by_platform(plays: DataFrame) -> DataFrame:
    """Count plays, listeners and sessions by app and device. User agents are parsed per session, not per play."""
    sessions = plays.groupBy("userAgent", "userId", "sessionId").agg(
        count("*").alias("plays"), count_if(is_paid()).alias("paid_plays")
    )
    parsed = sessions.withColumns(
        {"app": extract_app("userAgent"), "device": extract_device("userAgent")}
    )
    return parsed.groupBy("app", "device").agg(
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
        count_distinct("userId").alias("listeners"),
        count_distinct("sessionId").alias("sessions"),
    )


def compute_hourly_concurrency(plays: DataFrame) -> DataFrame:
    """Compute each clock hour's active plays, peak concurrency and the time the peak was first reached.

    Plays are split at hour boundaries. A sweep line runs over each minute separately, with at most one
    row per millisecond, and only the per-minute aggregates are combined into hourly results.
    """
    length = col("length")
    valid_plays = filter_non_null(plays, "startTs").where(
        (length > 0) & (length <= MAX_TRACK_SECONDS)
    )
    start_ms = unix_millis("startTs")
    intervals = valid_plays.select(
        start_ms.alias("start"), (start_ms + ceil(length) * SECOND_MS).alias("end")
    )
    hours = sequence(floor(col("start") / HOUR_MS), floor((col("end") - 1) / HOUR_MS))

    hour_start = col("hour") * HOUR_MS
    endpoints = array(
        struct(greatest("start", hour_start).alias("at"), lit(1).alias("step")),
        struct(least("end", hour_start + HOUR_MS).alias("at"), lit(-1).alias("step")),
    )
    deltas = (
        intervals.withColumn("hour", explode(hours))
        .select("hour", inline(endpoints))
        .groupBy("hour", "at")
    )
    deltas = deltas.agg(
        F.sum("step").alias("step"), count_if(col("step") == 1).alias("joined")
    )

    def find_peak(concurrency: Column, negated_ts: Column) -> Column:
        return F.max(
            struct(concurrency.alias("running"), negated_ts.alias("earliness"))
        ).alias("busiest")

    keys = ["hour", "minute"]
    starts = F.sum("joined").alias("joined")
    timeline = deltas.withColumn("minute", floor(col("at") / MINUTE_MS))
    timeline = timeline.withColumn(
        "gain", F.sum("step").over(Window.partitionBy(*keys).orderBy("at"))
    )
    minutes = timeline.groupBy(*keys).agg(
        starts, F.sum("step").alias("step"), find_peak(col("gain"), -col("at"))
    )

    opening_concurrency = F.sum("step").over(
        Window.partitionBy("hour").orderBy("minute")
    ) - col("step")
    peaks = minutes.withColumn("carried", opening_concurrency).groupBy("hour")
    peaks = peaks.agg(
        starts,
        find_peak(col("carried") + col("busiest.running"), col("busiest.earliness")),
    )
    return peaks.select(
        timestamp_millis(hour_start).alias("hour_start"),
        col("joined").alias("plays_running"),
        col("busiest.running").alias("peak"),
        timestamp_millis(-col("busiest.earliness")).alias("peak_at"),
    )


def estimate_length_quantiles(plays: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 track lengths per date and level using mergeable quantile sketches."""
    lengths = plays.select(
        calendar.utc_date("startTs").alias("play_date"),
        "level",
        track_seconds().alias("seconds"),
    )
    estimates = percentile_approx(
        "seconds", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    groups = filter_non_null(lengths, "seconds").groupBy("play_date", "level")
    groups = groups.agg(count("*").alias("plays"), estimates.alias("estimates"))
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return groups.withColumns(quantile_cols).drop("estimates")
