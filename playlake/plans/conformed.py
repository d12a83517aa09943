"""Conformed star schema tables that can be joined without duplicating or dropping plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from playlake.errors import VerificationError
from playlake.functions import calendar
from playlake.functions.events import is_finite
from playlake.functions.geo import is_valid_position
from playlake.functions.text import fold
from playlake.operators.broadcasts import broadcast_if_small, lookup_with_broadcast
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import union_all
from playlake.operators.sequences import WindowScan, scan_in_order
from playlake.plans.star import count_fact_rows
from playlake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, Table, schema_of
from playlake.session import map_concurrently, run_concurrently
from playlake.sources.changes import changing
from playlake.sources.lake import Lake
from playlake.sources.scratch import materialize

FACT_SONGPLAYS_WIDE = Table(
    "fact_songplays_wide",
    schema_of(
        startTs=TIMESTAMP,
        hour=INT,
        isWeekend=BOOLEAN,
        userId=INT,
        gender=STRING,
        level=STRING,
        song_id=STRING,
        title=STRING,
        release_year=LONG,
        artist_id=STRING,
        artist_name=STRING,
    ),
)


def deduplicate_artists(songs: DataFrame) -> DataFrame:
    """Return one row per artist, using the most frequent value of each attribute.

    Name, location and coordinates are resolved independently. Empty strings and invalid coordinates
    are ignored, and ties go to the smallest value.
    """
    records = filter_non_null(songs, "artist_id")

    def get_most_frequent(is_valid: Column, *columns: str) -> DataFrame:
        counts = records.where(is_valid).groupBy("artist_id", *columns).count()
        mode = F.min(struct((-col("count")).alias("fewest_against"), *columns)).alias(
            "winner"
        )
        return (
            counts.groupBy("artist_id")
            .agg(mode)
            .select("artist_id", *(f"winner.{name}" for name in columns))
        )

    coordinate_columns = ("artist_latitude", "artist_longitude")
    return (
        records.groupBy("artist_id")
        .agg(count_distinct("song_id").alias("songs"))
        .join(
            get_most_frequent(col("artist_name") != "", "artist_name"),
            "artist_id",
            "left",
        )
        .join(
            get_most_frequent(col("artist_location") != "", "artist_location"),
            "artist_id",
            "left",
        )
        .join(
            get_most_frequent(
                is_valid_position(*coordinate_columns), *coordinate_columns
            ),
            "artist_id",
            "left",
        )
        .select(
            "artist_id", "artist_name", "artist_location", *coordinate_columns, "songs"
        )
    )


def build_level_history(plays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, with no gaps or overlaps.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the
    current version. If several levels share a timestamp, the maximum is used.
    """
    level_changed = ~col("level").eqNullSafe(col("earlier_level"))
    candidates = scan_in_order(
        materialize(_find_level_change_candidates(plays)),
        WindowScan(previous={"earlier_level": col("level")}),
        WindowScan(
            following={"valid_to": when(level_changed, col("startTs"))},
            running={"version": level_changed.cast("int")},
        ),
        keys=["userId"],
        order=["startTs"],
    )
    return candidates.where(level_changed).select(
        "userId",
        col("version").cast("int"),
        "level",
        col("startTs").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _find_level_change_candidates(plays: DataFrame) -> DataFrame:
    """Return ``(userId, startTs, level)`` for each timestamp at which the level may have changed.

    Levels rarely change, so most of a user's days are reduced to their first play. Only days with
    multiple levels are shuffled at play granularity.
    """
    user_day_keys = ["userId", "day"]
    valid_plays = filter_non_null(plays, "userId", "startTs", "level").withColumn(
        "day", calendar.utc_date("startTs")
    )
    min_ts = F.min("startTs").alias("startTs")
    max_level = F.max("level").alias("level")
    daily_levels = valid_plays.groupBy(*user_day_keys, "level").agg(min_ts)
    days = materialize(
        daily_levels.groupBy(*user_day_keys).agg(
            min_ts, max_level, (count("*") > 1).alias("mixed")
        )
    )
    mixed_day_plays = lookup(
        valid_plays,
        days.where("mixed").select(*user_day_keys),
        user_day_keys,
        "left_semi",
    )
    candidates = mixed_day_plays.groupBy("userId", "startTs").agg(max_level)
    return candidates.unionByName(days.where(~col("mixed")).select(*candidates.columns))


def build_play_grain_fact(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a fact table with exactly one row per play, keyed by a unique ``songplay_id``.

    Candidate matches are catalog songs with the same title and artist, ignoring case and whitespace.
    The candidate whose duration is closest to the play's length is selected, with ties going to the
    smallest ids. Matching runs once per distinct track, so the plays are joined only once.
    """
    track_keys = ["song", "artist", "length"]
    # Assign ids directly after the scan so that a retried task gives the same rows the same ids.
    plays_with_id = plays.select(
        monotonically_increasing_id().alias("songplay_id"),
        "startTs",
        "userId",
        "sessionId",
        "itemInSession",
        *track_keys,
    )
    tracks = filter_non_null(plays, "song", "artist").select(*track_keys).distinct()
    best_matches = broadcast_if_small(
        materialize(_select_best_candidates(tracks, songs))
    )
    joined = lookup(plays_with_id, best_matches, track_keys, "left", match_nulls=True)
    return joined.drop("length").withColumn(
        "candidates", coalesce("candidates", lit(0))
    )


def _select_best_candidates(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the best match's ids and the candidate count for each track with at least one candidate.

    Tracks and catalog durations are sorted together within each title and artist, so a track is
    compared only with the two adjacent durations rather than with every candidate.
    """
    match_keys = ["title_key", "artist_key"]
    ids = struct(
        "song_id", col("artist_id").isNull().alias("lacks_artist"), "artist_id"
    )
    records = filter_non_null(songs, "song_id", "title", "artist_name").select(
        fold("title").alias("title_key"),
        fold("artist_name").alias("artist_key"),
        "duration",
        ids.alias("ids"),
    )
    candidate_stats = records.groupBy(*match_keys).agg(
        count_distinct("ids.song_id").alias("candidates"),
        F.min("ids").alias("smallest_ids"),
    )
    durations = (
        records.where(is_finite(col("duration")))
        .groupBy(*match_keys, col("duration").alias("seconds"))
        .agg(F.min(struct("duration", "ids")).alias("recording"))
    )
    length = col("length")
    keyed_tracks = tracks.withColumns(
        {
            "title_key": fold("song"),
            "artist_key": fold("artist"),
            "seconds": when(is_finite(length), length),
        }
    )
    neighbor_scan = WindowScan(
        previous={"shorter": col("recording")}, following={"longer": col("recording")}
    )
    with_neighbors = scan_in_order(
        materialize(union_all([keyed_tracks, durations])),
        neighbor_scan,
        keys=match_keys,
        order=["seconds"],
    )

    def score_match(recording: Column) -> Column:
        duration_diff = F.abs(recording["duration"] - length)
        return when(
            is_finite(duration_diff),
            struct(duration_diff.alias("gap"), recording["ids"].alias("ids")),
        )

    best_ids = coalesce(
        least(score_match(col("shorter")), score_match(col("longer")))["ids"],
        "smallest_ids",
    )
    return lookup(
        with_neighbors.where(col("recording").isNull()), candidate_stats, match_keys
    ).select(
        *tracks.columns,
        best_ids["song_id"].alias("song_id"),
        best_ids["artist_id"].alias("artist_id"),
        "candidates",
    )


def wide_fact(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Denormalize the fact table with attributes from all four dimensions, preserving its grain.

    If an id has multiple dimension rows, the maximum of each attribute is used. Song and artist
    attributes are joined to the catalog first and time attributes are derived from ``startTs``, so the
    plays are joined only on title and user.
    """
    by_song = songs.groupBy("song_id").agg(
        F.max("title").alias("title"), F.max("year").alias("release_year")
    )
    by_artist = songs.groupBy("artist_id").agg(
        F.max("artist_name").alias("artist_name")
    )
    records = songs.select(col("title").alias("song"), "song_id", "artist_id")
    catalog = lookup(
        lookup(records, by_song, "song_id", "left"), by_artist, "artist_id", "left"
    )
    users = (
        plays.select("userId", "gender")
        .distinct()
        .groupBy("userId")
        .agg(F.max("gender").alias("gender"))
    )
    catalog, users = map_concurrently(plays.sparkSession, materialize, (catalog, users))

    matched = lookup_with_broadcast(
        plays.select("startTs", "userId", "level", "song"), catalog, "song"
    )
    time_columns = {
        "hour": calendar.utc_hour("startTs"),
        "isWeekend": calendar.is_weekend(calendar.utc_date("startTs")),
    }
    wide_df = lookup(matched, broadcast_if_small(users), "userId", "left").withColumns(
        time_columns
    )
    return wide_df.select(*FACT_SONGPLAYS_WIDE.columns)


def write_wide_fact(lake: Lake, plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Overwrite ``fact_songplays_wide``, committing only if its row count matches the fact table's."""
    table, plays = FACT_SONGPLAYS_WIDE, lake.without_erased(plays)
    with changing(lake, table) as change:
        wide_count, fact_count = run_concurrently(
            lake.spark,
            lambda: change.rewrite(table, wide_fact(plays, songs), lake.folders(table)),
            lambda: count_fact_rows(plays, songs),
        )
        if wide_count != fact_count:
            raise VerificationError(
                f"the fact has {fact_count} rows but its wide form {wide_count}"
            )
    return lake.read_or_empty(table)
