"""Transformations that build the five star schema tables from the raw catalog and the event log.

Dimensions are deduplicated on all columns rather than by id, so an id with conflicting attributes
has multiple rows. See ``playlake.plans.conformed`` for versions with one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playlake.functions import calendar
from playlake.functions.events import is_play, user_id
from playlake.operators.broadcasts import broadcast_if_small, lookup_with_broadcast
from playlake.operators.joins import lookup, filter_non_null
from playlake.schemas import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_TIME_LEGACY,
    DIM_USER,
    FACT_SONGPLAYS,
    PENDING_PLAYS,
    Table,
)


def rename_raw_user_id(log: DataFrame) -> DataFrame:
    """Rename the raw ``userId`` to ``userIdString``, which frees the name for the typed column."""
    return log.withColumnRenamed("userId", "userIdString")


def parse_events(log: DataFrame) -> DataFrame:
    """Add an integer ``userId`` and a ``startTs`` timestamp to each log row. Unparseable values become null."""
    typed_columns = {
        "userId": user_id(col("userIdString")),
        "startTs": calendar.to_instant(col("ts")),
    }
    return rename_raw_user_id(log).withColumns(typed_columns)


def with_time_keys(df: DataFrame) -> DataFrame:
    """Add ``time_id``, ``year``, ``month`` and ``day`` derived from ``startTs``."""
    return df.withColumns(
        {"time_id": calendar.time_id("startTs"), **calendar.date_parts("startTs")}
    )


def extract_plays(log: DataFrame) -> DataFrame:
    """Return typed play events, including duplicates and plays with a null user or timestamp."""
    return parse_events(log.where(is_play()))


def build_dimension(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and deduplicate, dropping rows whose id (the first column) is null."""
    return filter_non_null(df, table.columns[0]).select(*table.columns).distinct()


def build_song_dimension(songs: DataFrame) -> DataFrame:
    return build_dimension(songs, DIM_SONG)


def build_artist_dimension(songs: DataFrame) -> DataFrame:
    return build_dimension(songs, DIM_ARTIST)


def build_user_dimension(plays: DataFrame) -> DataFrame:
    return build_dimension(plays, DIM_USER)


def get_distinct_play_timestamps(plays: DataFrame) -> DataFrame:
    """Return each distinct ``startTs`` with its time keys. Only the timestamp column is shuffled."""
    return with_time_keys(plays.select("startTs").distinct())


def build_time_dimension(
    plays: DataFrame, *, legacy_weekend: bool = False
) -> DataFrame:
    """Build one row per distinct play timestamp. Plays without a timestamp share a single all-null row.

    ``startTs`` is the key, since ``time_id`` drops the milliseconds. With ``legacy_weekend``,
    ``isWeekend`` is the legacy string flag that marks Fridays.
    """
    weekend_fn = calendar.legacy_weekend if legacy_weekend else calendar.is_weekend
    attributes = {
        "hour": calendar.utc_hour("startTs"),
        "isWeekend": weekend_fn(calendar.utc_date("startTs")),
    }
    return (
        get_distinct_play_timestamps(plays)
        .withColumns(attributes)
        .select(*DIM_TIME.columns)
    )


def match_titles(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Join catalog ids to plays on exact title, returning one row per play and matching raw catalog record."""
    return lookup_with_broadcast(
        plays, songs.select(col("title").alias("song"), "song_id", "artist_id"), "song"
    )


def build_songplay_fact(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the songplay fact table. Unmatched plays are dropped, and others fan out to one row per catalog match."""
    return with_time_keys(match_titles(plays, songs)).select(*FACT_SONGPLAYS.columns)


def build_fact_with_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the ``build_songplay_fact`` rows plus the ``song`` title, to distinguish rows from different plays."""
    return with_time_keys(match_titles(plays, songs)).select(
        *FACT_SONGPLAYS.columns, "song"
    )


def count_fact_rows(plays: DataFrame, songs: DataFrame) -> int:
    """Compute the row count of ``build_songplay_fact`` from per-title play and catalog record counts."""
    title_counts = lookup(
        plays.groupBy("song").count(), count_records_by_title(songs), "song"
    )
    return title_counts.agg(F.sum(col("count") * col("records"))).first()[0] or 0


def build_catalog_tables(songs: DataFrame) -> dict[Table, DataFrame]:
    """Build the song and artist dimensions, which depend only on the raw catalog."""
    return {
        DIM_SONG: build_song_dimension(songs),
        DIM_ARTIST: build_artist_dimension(songs),
    }


def build_event_tables(
    plays: DataFrame, songs: DataFrame, time_table: Table = DIM_TIME
) -> dict[Table, DataFrame]:
    """Build the user and time dimensions and the fact table. ``time_table`` may also be ``DIM_TIME_LEGACY``."""
    return {
        DIM_USER: build_user_dimension(plays),
        time_table: build_time_dimension(
            plays, legacy_weekend=time_table is DIM_TIME_LEGACY
        ),
        FACT_SONGPLAYS: build_fact_with_title(plays, songs),
    }


def pending_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the plays excluded from the fact table because their title is not in the catalog."""
    unmatched = lookup_with_broadcast(
        plays, count_records_by_title(songs).select("song"), "song", "left_anti"
    )
    return with_time_keys(unmatched).select(*PENDING_PLAYS.columns)


def join_catalog_ids(df: DataFrame, songs: DataFrame, id_column: str) -> DataFrame:
    """Join each row to every non-null ``song_id`` or ``artist_id`` for its title, adding the ``records`` count."""
    return join_on_title(
        df, count_records_by_title(filter_non_null(songs, id_column), id_column)
    )


def join_on_title(
    df: DataFrame, title_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow DataFrame on ``song`` to a catalog-derived lookup table, which is broadcast if small."""
    return lookup(df, broadcast_if_small(title_lookup), "song", how)


def count_records_by_title(songs: DataFrame, *id_columns: str) -> DataFrame:
    """Count catalog records by title and ``id_columns``, returning ``(song, *id_columns, records)``.

    Each play fans out to ``records`` fact rows, so a report can aggregate plays first and multiply,
    without building the fact table.
    """
    by_title = filter_non_null(songs, "title").groupBy(
        col("title").alias("song"), *id_columns
    )
    return by_title.agg(count("*").alias("records"))
