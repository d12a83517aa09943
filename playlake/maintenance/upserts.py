"""Incremental upserts of new batches into dimension tables, without rereading earlier inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, struct, when

from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import union_all
from playlake.plans import star
from playlake.schemas import DIM_SONG, INT, STRING, TIMESTAMP, Table, schema_of
from playlake.sources.changes import changing
from playlake.sources.lake import Lake
from playlake.sources.scratch import materialize, materialize_with_count

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

USER_PROFILES = Table(
    "user_profiles",
    schema_of(
        userId=INT,
        firstName=STRING,
        lastName=STRING,
        gender=STRING,
        level=STRING,
        last_play=TIMESTAMP,
        user_range=INT,
    ),
    ("user_range",),
)

# Tie-break order for plays with the same timestamp: the profile with the greatest values is selected.
_PROFILE_COLUMNS = ("level", "lastName", "firstName", "gender")


def user_range_partition() -> Column:
    """Return the partition key for tables with one row per user. Each range spans about a million IDs."""
    return shiftright("userId", 20)


def get_latest_profiles(plays: DataFrame) -> DataFrame:
    """Return each user's profile as of their latest play, with the ``user_profiles`` columns."""
    # max() over a struct requires a sort, so pre-aggregate plays to the few distinct profiles per user.
    valid_plays = filter_non_null(plays, "userId", "startTs")
    profiles = valid_plays.groupBy("userId", *_PROFILE_COLUMNS).agg(
        F.max("startTs").alias("last_play")
    )
    latest = profiles.groupBy("userId").agg(
        F.max(struct("last_play", *_PROFILE_COLUMNS)).alias("row")
    )
    return latest.select("userId", "row.*", user_range_partition().alias("user_range"))


def upsert_profiles(lake: Lake, plays: DataFrame) -> DataFrame:
    """Upsert each user's latest profile into ``user_profiles``, creating the table if needed.

    A late-arriving play never overwrites a newer profile, so batches can be replayed or arrive out of order.
    Returns ``(userId, change)`` for the users whose row was written.
    """
    version = struct("last_play", *_PROFILE_COLUMNS)
    incoming = get_latest_profiles(plays).withColumn("new", version)
    old, new = col("old"), col("new")
    is_unchanged = old.dropFields("last_play") == new.dropFields("last_play")
    change_type = (
        when(old.isNull(), INSERTED).when(is_unchanged, UNCHANGED).otherwise(UPDATED)
    )

    with changing(lake, USER_PROFILES) as txn:
        existing = lake.read_or_empty(USER_PROFILES).select(
            "userId", version.alias("old")
        )
        newer = incoming.join(existing, "userId", "left").where(
            old.isNull() | (new > old)
        )
        upserts = materialize(
            newer.select(*USER_PROFILES.columns, change_type.alias("change"))
        )
        txn.upsert(USER_PROFILES, upserts, ["userId"])
    return upserts.select("userId", "change")


def upsert_songs(lake: Lake, incoming_songs: DataFrame) -> DataFrame:
    """Upsert songs into ``dim_song``, replacing all existing rows for each incoming song ID.

    Only year partitions containing a changed song's old or new rows are rewritten. Returns
    ``(song_id, change)`` for the IDs that were inserted or updated.
    """
    incoming = star.build_song_dimension(incoming_songs)
    with changing(lake, DIM_SONG) as txn:
        existing = lake.read_or_empty(DIM_SONG)
        changes, change_count = materialize_with_count(
            _detect_song_changes(existing, incoming)
        )
        new_rows = lookup(incoming, changes, "song_id", "left_semi")
        old_rows = lookup(existing, changes, "song_id", "left_semi")
        if change_count:
            partitions = lake.folders_for(DIM_SONG, new_rows.unionByName(old_rows))
            unchanged_rows = lookup(
                lake.read_folders(DIM_SONG, partitions), changes, "song_id", "left_anti"
            )
            txn.rewrite(DIM_SONG, unchanged_rows.unionByName(new_rows), partitions)
    return changes


def _detect_song_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``(song_id, change)`` for incoming IDs whose set of rows differs from the existing one."""
    matched = lookup(
        existing, incoming.select("song_id").distinct(), "song_id", "left_semi"
    )
    combined = union_all(
        [
            matched.withColumn("stored", lit(True)),
            incoming.withColumn("stored", lit(False)),
        ]
    )
    per_row = combined.groupBy(*DIM_SONG.columns).agg(
        F.max("stored").alias("stored"), count("*").alias("sides")
    )
    per_song = per_row.groupBy("song_id").agg(
        F.max("stored").alias("stored"), F.min("sides").alias("sides")
    )
    change_type = when(col("stored"), UPDATED).otherwise(INSERTED)
    return per_song.where(col("sides") == 1).select(
        "song_id", change_type.alias("change")
    )


def with_change_type(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add a ``change`` column marking each row's key as inserted, updated or unchanged by the merge."""
    return lookup(df, changes, key, "left").fillna({"change": UNCHANGED})
