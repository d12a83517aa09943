"""Individual steps of the star schema build, for inspecting intermediate results on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, dayofweek, length, lit

from playlake.functions import calendar
from playlake.functions.events import is_play
from playlake.operators.joins import filter_non_null
from playlake.operators.partitioning import union_all
from playlake.plans import star
from playlake.plans.folder import read_events, read_plays, read_songs
from playlake.schemas import DATASETS, DIM_ARTIST, DIM_SONG, DIM_USER
from playlake.sources.inputs import read_input


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all catalog records to the song dimension's columns."""
    return DIM_SONG.conform(read_songs(spark, data_dir))


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log with the raw user id renamed to ``userIdString``."""
    return star.rename_raw_user_id(read_input(spark, data_dir, "log_data"))


def filter_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw log to play events."""
    return read_input(spark, data_dir, "log_data").where(is_play())


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog records with non-null song and artist ids. Empty-string ids are kept."""
    return filter_non_null(read_songs(spark, data_dir), "song_id", "artist_id")


def filter_valid_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user attributes of plays with a non-null user id, before deduplication."""
    return filter_non_null(read_plays(spark, data_dir), "userId").select(
        *DIM_USER.columns
    )


def join_inner_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join plays to the catalog on title, adding the ids of each matching record."""
    matches = star.match_titles(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    return matches.select(
        "sessionId", "itemInSession", "ts", "song", "song_id", "artist_id"
    )


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's distinct artist rows, including those with a null id."""
    return read_songs(spark, data_dir).select(*DIM_ARTIST.columns).distinct()


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct play timestamps with their time keys."""
    return star.get_distinct_play_timestamps(read_plays(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each input dataset."""
    return union_all(
        read_input(spark, data_dir, name).agg(
            lit(name).alias("dataset"), count("*").alias("records")
        )
        for name in DATASETS
    )


def cast_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw and parsed user id."""
    return read_events(spark, data_dir).select("userIdString", "userId")


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw epoch milliseconds and parsed timestamp."""
    return read_events(spark, data_dir).select("ts", "startTs")


def format_time_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time key."""
    return read_events(spark, data_dir).select(
        "ts", calendar.time_id("startTs").alias("time_id")
    )


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's date partition columns."""
    return star.with_time_keys(read_events(spark, data_dir)).select(
        "ts", "year", "month", "day"
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's UTC hour."""
    return read_events(spark, data_dir).select(
        "ts", calendar.utc_hour("startTs").alias("hour")
    )


def extract_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's UTC day of week, from 1 (Sunday) to 7 (Saturday)."""
    return read_events(spark, data_dir).select(
        "ts", dayofweek(calendar.utc_date("startTs")).alias("day_of_week")
    )


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed length of each user id. The lengths differ for padded ids."""
    return read_events(spark, data_dir).select(
        "userIdString",
        length("userIdString").alias("sent_length"),
        length(col("userId").cast("string")).alias("read_length"),
    )


def null_fallback(
    spark: SparkSession, data_dir: str, fallback: str = "unknown"
) -> DataFrame:
    """Return matched plays with null catalog ids replaced by ``fallback``, for tools that can't display nulls."""
    matches = star.match_titles(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    id_columns = (
        coalesce(name, lit(fallback)).alias(name) for name in ("song_id", "artist_id")
    )
    return matches.select("ts", "song", *id_columns)
