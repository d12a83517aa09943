"""Top-N charts and aggregates over the play fact table.

These reports do not build the fact table. They pre-aggregate plays by title and multiply each count by
the title's catalog record count, which gives the same results from far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    month,
    try_divide,
    when,
    year,
)

from playlake.functions import calendar
from playlake.functions.events import is_paid
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import union_all
from playlake.operators.ranking import top_per_group
from playlake.plans.star import join_on_title, join_catalog_ids, count_records_by_title
from playlake.schemas import DATE_PARTITION_COLUMNS
from playlake.sources.scratch import materialize, materialize_with_metrics


def build_daily_song_chart(
    plays: DataFrame, songs: DataFrame, size: int = 10
) -> DataFrame:
    """Return the ``size`` most played songs per date, with listener counts and the previous day's rank.

    Counting distinct listeners is expensive, so it runs in a second pass over the charted songs only.
    """
    keys = ["play_date", "song_id"]
    dated = filter_non_null(plays, "startTs").select(
        calendar.utc_date("startTs").alias("play_date"), "song", "userId"
    )
    catalog_counts = count_records_by_title(
        filter_non_null(songs, "song_id"), "song_id"
    )

    play_counts = join_on_title(
        dated.groupBy("play_date", "song").count(), catalog_counts
    )
    totals = play_counts.groupBy(*keys).agg(
        F.sum(col("count") * col("records")).alias("plays")
    )
    chart = top_per_group(totals, ["play_date"], [desc("plays"), "song_id"], size)
    song_window = Window.partitionBy("song_id").orderBy("play_date")
    charted_yesterday = datediff("play_date", lag("play_date").over(song_window)) == 1
    chart = materialize(
        chart.withColumn(
            "previous_rank", when(charted_yesterday, lag("rank").over(song_window))
        )
    )

    chart_songs = materialize(
        lookup(
            catalog_counts, chart.select("song_id").distinct(), "song_id", "left_semi"
        )
    )
    chart_plays = lookup(
        join_on_title(dated, chart_songs),
        broadcast_if_small(chart.select(*keys)),
        keys,
        "left_semi",
    )
    listeners = chart_plays.groupBy(*keys).agg(
        count_distinct("userId").alias("listeners")
    )
    titles = chart_songs.groupBy("song_id").agg(F.min("song").alias("title"))
    entries = chart.join(titles, "song_id").join(listeners, keys)
    return entries.select(
        "play_date", "rank", "song_id", "title", "plays", "listeners", "previous_rank"
    )


def build_local_artist_chart(
    plays: DataFrame, songs: DataFrame, size: int = 5
) -> DataFrame:
    """Return the top ``size`` artists by listener count in each location, with their share of its plays."""
    location_plays = plays.where(col("location") != "").select(
        "location", "userId", "song"
    )
    grouped = join_catalog_ids(location_plays, songs, "artist_id").groupBy(
        "location", "artist_id"
    )
    artists = materialize(
        grouped.agg(
            count_distinct("userId").alias("listeners"), F.sum("records").alias("plays")
        )
    )

    chart = top_per_group(
        artists, ["location"], [desc("listeners"), desc("plays"), "artist_id"], size
    )
    totals = artists.groupBy("location").agg(F.sum("plays").alias("total"))
    share = (col("plays") / col("total")).alias("play_share")
    return chart.join(totals, "location").select(
        "location", "rank", "artist_id", "listeners", "plays", share
    )


def build_calendar_rollup(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count total and paid fact rows and exact distinct listeners and songs by day, month, year and overall.

    The rollup quadruples its input, so rows are first reduced to one per day and song, or day and listener.
    """
    dated = plays.select(
        calendar.utc_date("startTs").alias("date"), "song", "userId", "level"
    )
    titles = dated.groupBy("date", "song").agg(
        count("*").alias("plays"), count_if(is_paid()).alias("paid_plays")
    )
    song_days = lookup(titles, count_records_by_title(songs, "song_id"), "song")
    listener_days = (
        join_on_title(dated, count_records_by_title(songs), "left_semi")
        .select("date", "userId")
        .distinct()
    )

    def rollup_by_date(df: DataFrame, *aggregates: Column) -> DataFrame:
        date_parts = df.withColumns(
            {"year": year("date"), "month": month("date"), "day": dayofmonth("date")}
        )
        grain = get(lit(["day", "month", "year", "total"]), bit_count(grouping_id()))
        return date_parts.rollup(*DATE_PARTITION_COLUMNS).agg(
            grain.alias("grain"), *aggregates
        )

    weighted_sums = (
        F.sum(col(name) * col("records")).alias(name)
        for name in ("plays", "paid_plays")
    )
    rollups = [
        rollup_by_date(
            song_days, *weighted_sums, count_distinct("song_id").alias("songs")
        ),
        rollup_by_date(listener_days, count_distinct("userId").alias("listeners")),
    ]
    measures = (
        F.sum(name).alias(name)
        for name in ("plays", "paid_plays", "listeners", "songs")
    )
    return union_all(rollups).groupBy("grain", *DATE_PARTITION_COLUMNS).agg(*measures)


def aggregate_by_release_decade(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count songs, unplayed songs and plays by decade of first release. Year 0 is treated as unknown."""
    min_year = F.min(when(col("year") > 0, col("year"))).alias("year")
    grouped_songs = filter_non_null(songs, "song_id").groupBy(
        "song_id", col("title").alias("song")
    )
    catalog_counts = grouped_songs.agg(count("*").alias("records"), min_year)
    play_counts = lookup(
        catalog_counts, plays.groupBy("song").count(), "song", "left"
    ).fillna({"count": 0})
    per_song = play_counts.groupBy("song_id").agg(
        min_year, F.sum(col("count") * col("records")).alias("plays")
    )

    decades = per_song.groupBy((col("year") - col("year") % 10).alias("decade")).agg(
        count("*").alias("songs"),
        count_if(col("plays") == 0).alias("unplayed_songs"),
        F.sum("plays").alias("plays"),
    )
    decades, metrics = materialize_with_metrics(decades, total=F.sum("plays"))
    return decades.withColumn(
        "play_share", try_divide("plays", lit(metrics["total"] or 0))
    )
