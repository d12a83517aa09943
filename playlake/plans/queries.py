"""Star schema queries and jobs that run on a data folder. Tables are written to a temporary lake."""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, dayofweek, lit

from playlake.errors import VerificationError
from playlake.functions import calendar
from playlake.operators.partitioning import union_all
from playlake.plans import conformed, star
from playlake.plans.folder import (
    derive_fact,
    create_temp_lake,
    read_events,
    read_plays,
    read_songs,
    unpack_staging,
)
from playlake.plans.reactions import FACT_SONG_REACTIONS, build_reaction_fact
from playlake.plans.views import run_sql
from playlake.schemas import (
    DATE_PARTITION_COLUMNS,
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAYS,
    STAR_TABLES,
)
from playlake.session import map_concurrently, create_local_df
from playlake.sources.inputs import read_input
from playlake.sources.lake import Lake
from playlake.sources.scratch import create_scratch_folder

LISTENING_BY_LEVEL_AND_GENDER = """
WITH heard AS (
    SELECT level, gender, song, count(*) AS plays
    FROM log_data_table
    GROUP BY level, gender, song
),
repertoires AS (
    SELECT level, gender, sum(plays) AS fact_rows,
           count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
    FROM heard JOIN song_data_table ON song = title
    GROUP BY level, gender
),
audiences AS (
    SELECT level, gender, count(DISTINCT userId) AS listeners
    FROM log_data_table SEMI JOIN song_data_table ON song = title
    GROUP BY level, gender
)
SELECT r.level, r.gender, fact_rows, listeners, songs, artists
FROM repertoires r JOIN audiences a ON r.level <=> a.level AND r.gender <=> a.gender
"""


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays with typed user and time keys."""
    return star.with_time_keys(read_plays(spark, data_dir))


def dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song dimension partitioned by release year and read it back."""
    return Lake.temporary(spark).store(
        DIM_SONG, star.build_song_dimension(read_songs(spark, data_dir))
    )


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension and read it back."""
    return Lake.temporary(spark).store(
        DIM_ARTIST, star.build_artist_dimension(read_songs(spark, data_dir))
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension and read it back."""
    return Lake.temporary(spark).store(
        DIM_USER, star.build_user_dimension(read_plays(spark, data_dir))
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension partitioned by date and read it back."""
    return Lake.temporary(spark).store(
        DIM_TIME, star.build_time_dimension(read_plays(spark, data_dir))
    )


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songplay fact table partitioned by date and read it back."""
    return Lake.temporary(spark).store(FACT_SONGPLAYS, derive_fact(spark, data_dir))


def fact_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2024, 12, 30),
    last: dt.date = dt.date(2025, 1, 5),
) -> DataFrame:
    """Write the full fact table, then read only the partitions from ``first`` to ``last``."""
    lake = create_temp_lake(spark, {FACT_SONGPLAYS: derive_fact(spark, data_dir)})
    return lake.read_dates(FACT_SONGPLAYS, first, last)


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension, overwrite it with the next batch, and return the resulting table."""
    lake = Lake.temporary(spark)
    for batch in ("song_data", "song_delta"):
        lake.replace(
            {
                DIM_ARTIST: star.build_artist_dimension(
                    read_input(spark, data_dir, batch)
                )
            }
        )
    return lake.read(DIM_ARTIST)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite partitioned and flat fact tables with the next batch, and return row counts by layout and date."""

    def overwrite_and_count(layout: str) -> DataFrame:
        lake = Lake.temporary(spark, partitioned=layout == "partitioned", verify=False)
        for batch in ("log_data", "log_delta"):
            lake.replace({FACT_SONGPLAYS: derive_fact(spark, data_dir, batch)})
        by_date = lake.read(FACT_SONGPLAYS).groupBy(
            lit(layout).alias("layout"), *DATE_PARTITION_COLUMNS
        )
        return by_date.agg(count("*").alias("row_count"))

    return union_all(
        map_concurrently(spark, overwrite_and_count, ("partitioned", "flat"))
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily play counts with both weekend flags, for consumers migrating from the legacy flag."""
    daily_counts = (
        read_plays(spark, data_dir)
        .groupBy(calendar.utc_date("startTs").alias("play_date"))
        .count()
    )
    return daily_counts.select(
        "play_date",
        dayofweek("play_date").alias("day_of_week"),
        calendar.is_weekend("play_date").alias("isWeekend"),
        calendar.legacy_weekend("play_date").alias("legacy_weekend"),
        col("count").alias("plays"),
    )


def sql_view_cte(
    spark: SparkSession, data_dir: str, statement: str = LISTENING_BY_LEVEL_AND_GENDER
) -> DataFrame:
    """Run ``statement`` over the views ``song_data_table`` and ``log_data_table``."""
    return run_sql(
        read_songs(spark, data_dir), read_input(spark, data_dir, "log_data"), statement
    )


def dim_user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history with validity intervals."""
    return conformed.build_level_history(read_plays(spark, data_dir))


def dim_artist_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist id, using the most frequent value of each attribute."""
    return conformed.deduplicate_artists(read_songs(spark, data_dir))


def fact_songplays_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play, matched to at most one song by title, artist and length."""
    return conformed.build_play_grain_fact(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


def fact_songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table with all four dimensions and verify that the row count is unchanged."""
    return conformed.write_wide_fact(
        Lake.temporary(spark), read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


def fact_song_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute likes, dislikes and playlist adds to the preceding play, write them by date and read them back."""
    reactions = build_reaction_fact(
        read_events(spark, data_dir), read_songs(spark, data_dir)
    )
    return (
        Lake.temporary(spark)
        .store(FACT_SONG_REACTIONS, reactions)
        .drop(*DATE_PARTITION_COLUMNS)
    )
