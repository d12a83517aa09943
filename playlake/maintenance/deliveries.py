"""Idempotent daily loads that apply a new delivery to every affected table.

A play is matched once, against the catalog as of the first time its title is found. Redelivering it adds
no rows, and later records for that title apply only to later plays. ``playlake.maintenance.audit`` audits
and repairs a lake by the same rule, whereas a full refresh rematches every play.

The loads read their inputs several times, so staged JSON should be read through ``parsed_once``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlake.maintenance.incremental import append_new, backfill_plays
from playlake.maintenance.upserts import USER_PROFILES, upsert_profiles, upsert_songs
from playlake.plans import star
from playlake.plans.jobs import event_contents
from playlake.schemas import DIM_ARTIST, DIM_SONG, FACT_SONGPLAYS, PENDING_PLAYS
from playlake.sources.lake import Lake

# Deduplication keys: a play is loaded once, with the ids it matches at load time; a song keeps its latest versions.
LOAD_UNITS = {
    FACT_SONGPLAYS: (
        "song",
        "startTs",
        "userId",
        "level",
        "sessionId",
        "location",
        "userAgent",
    ),
    DIM_SONG: ("song_id",),
}


def load_catalog_delivery(lake: Lake, incoming_songs: DataFrame) -> dict[str, int]:
    """Upsert new and corrected songs, append their artists, and backfill matching pending plays.

    Returns counts by table name: changed song ids for the song dimension, and added rows for other tables.
    """
    change_counts = {DIM_SONG.name: upsert_songs(lake, incoming_songs).count()}
    change_counts |= append_new(
        lake, {DIM_ARTIST: star.build_artist_dimension(incoming_songs)}
    )
    if lake.exists(PENDING_PLAYS):
        change_counts[FACT_SONGPLAYS.name] = backfill_plays(
            lake, incoming_songs
        ).count()
    return change_counts


def load_log_delivery(
    lake: Lake, incoming_log: DataFrame, songs: DataFrame
) -> dict[str, int]:
    """Append a log delivery's new users, timestamps and plays. ``songs`` is the full raw catalog.

    Also updates the pending plays and user profiles tables if they exist. Returns the number of
    rows added, by table name.
    """
    plays = star.extract_plays(incoming_log)
    if lake.exists(USER_PROFILES):
        upsert_profiles(lake, plays)
    return append_new(lake, event_contents(lake, plays, songs), LOAD_UNITS)
