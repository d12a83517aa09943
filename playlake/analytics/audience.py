"""Listener reports: active users, cohort retention, the upgrade funnel and listening recaps.

Window functions here run over a user's distinct days or weeks, so partition size is bounded by the
date range, regardless of how many plays an account has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from playlake.functions import calendar
from playlake.functions.events import (
    FREE,
    SUBMIT_UPGRADE,
    VIEW_UPGRADE,
    is_paid,
    is_play,
    track_seconds,
)
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup, filter_non_null
from playlake.sources.scratch import materialize

ROLLING_WINDOW_DAYS = (1, 7, 28)


def compute_rolling_active_users(plays: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user counts and new users for each date with a listener.

    Each active day covers the interval up to the user's next one, so a user is counted once per date
    without a distinct count. Intervals with the same start and length are aggregated before the explode.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    user_window = Window.partitionBy("userId").orderBy("date")
    intervals = _get_active_days(plays).select(
        "date",
        least(
            datediff(lead("date").over(user_window), "date"), lit(max_window_days)
        ).alias("lasts"),
        lag("date").over(user_window).isNull().alias("is_first"),
    )
    counts = intervals.groupBy("date", "lasts").agg(
        count("*").alias("users"), count_if("is_first").alias("firsts")
    )
    exploded = counts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))

    day_offset = col("age")
    daily_counts = exploded.groupBy(
        date_add("date", day_offset).alias("play_date")
    ).agg(
        *(
            F.sum(when(day_offset < days, col("users"))).alias(f"active_{days}d")
            for days in ROLLING_WINDOW_DAYS
        ),
        F.sum(when(day_offset == 0, col("firsts"))).alias("new_users"),
    )
    return filter_non_null(daily_counts, "new_users")


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort with a play in each week from sign-up onwards."""
    signup_ts = calendar.to_instant(floor(calendar.valid_millis(col("registration"))))
    play_week = when(is_play(), calendar.week_start(calendar.utc_date("startTs")))
    users = (
        filter_non_null(events, "userId")
        .groupBy("userId", play_week.alias("week"))
        .agg(F.min(signup_ts).alias("signed_up"))
        .groupBy("userId")
        .agg(F.min("signed_up").alias("signed_up"), collect_list("week").alias("weeks"))
    )
    # Add one null-week row per user; counting those rows gives the cohort size.
    user_weeks = filter_non_null(users, "signed_up").select(
        calendar.week_start(calendar.utc_date("signed_up")).alias("cohort_week"),
        explode(array_append("weeks", lit(None).cast("date"))).alias("week"),
    )
    counts = user_weeks.groupBy("cohort_week", "week").agg(
        count("*").alias("active_users")
    )
    cohort_size = F.max(when(col("week").isNull(), col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    cohort_counts = counts.withColumn("cohort_users", cohort_size).where(
        col("week") >= col("cohort_week")
    )
    return cohort_counts.select(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        "cohort_users",
        "active_users",
        (col("active_users") / col("cohort_users")).alias("retention"),
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Return when each free listener first reached each upgrade funnel step, at or after the previous step."""

    def get_first_event(
        name: str, is_step: Column, previous_step: DataFrame | None = None
    ) -> DataFrame:
        step_events = filter_non_null(
            events.where(is_step), "userId", "startTs"
        ).select("userId", "startTs")
        if previous_step is not None:
            step_events = lookup(
                step_events, previous_step.toDF("userId", "since"), "userId"
            ).where("startTs >= since")
        return step_events.groupBy("userId").agg(F.min("startTs").alias(name))

    played = get_first_event("free_play_at", is_play() & (col("level") == FREE))
    viewed = get_first_event("viewed_at", col("page") == VIEW_UPGRADE, played)
    submitted = get_first_event("submitted_at", col("page") == SUBMIT_UPGRADE, viewed)
    funnel = materialize(
        played.join(viewed, "userId", "left").join(submitted, "userId", "left")
    )

    # Paid plays far outnumber upgrades, so broadcast the upgrades when possible to avoid shuffling the plays.
    upgraded = filter_non_null(funnel, "submitted_at").select("userId", "submitted_at")
    paid = get_first_event(
        "paid_play_at", is_play() & is_paid(), broadcast_if_small(upgraded)
    )
    funnel = funnel.join(paid, "userId", "left")
    return funnel.withColumn(
        "stage", sum(col(step).isNotNull().cast("int") for step in funnel.columns[1:])
    )


def build_listening_recaps(plays: DataFrame) -> DataFrame:
    """Summarize each listener's plays, listening time, distinct titles, top artist, active days and longest streak."""
    user_plays = filter_non_null(plays, "userId")
    totals = user_plays.groupBy("userId").agg(
        count("*").alias("plays"),
        coalesce(F.sum(track_seconds()), lit(0.0)).alias("seconds"),
        count_distinct("song").alias("titles"),
    )
    artist_counts = (
        filter_non_null(user_plays, "artist").groupBy("userId", "artist").count()
    )
    most_played = F.min(struct((-col("count")).alias("order"), "artist"))["artist"]
    top_artists = artist_counts.groupBy("userId").agg(most_played.alias("top_artist"))

    # Gaps and islands: date minus row number is constant across a user's consecutive dates.
    streak_id = unix_date("date") - row_number().over(
        Window.partitionBy("userId").orderBy("date")
    )
    streaks = (
        _get_active_days(plays)
        .withColumn("streak", streak_id)
        .groupBy("userId", "streak")
        .count()
    )
    days = streaks.groupBy("userId").agg(
        F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
    )

    recaps = totals.join(top_artists, "userId", "left").join(days, "userId", "left")
    return recaps.fillna(0, ["active_days", "longest_streak"])


def _get_active_days(plays: DataFrame) -> DataFrame:
    user_days = filter_non_null(plays, "userId", "startTs").select(
        "userId", calendar.utc_date("startTs").alias("date")
    )
    return user_days.distinct()
