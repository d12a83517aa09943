"""Reaction fact table: likes, dislikes and playlist adds, each attributed to the preceding play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, struct, when

from playlake.functions.calendar import date_parts
from playlake.functions.events import PLAY, REACTIONS, is_play
from playlake.operators.joins import filter_non_null
from playlake.operators.sequences import (
    LARGE_GROUP_THRESHOLD,
    WindowScan,
    scan_in_order,
)
from playlake.plans.star import join_on_title
from playlake.schemas import (
    DATE_PARTITION_COLUMNS,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    Table,
    schema_of,
)

FACT_SONG_REACTIONS = Table(
    "fact_song_reactions",
    schema_of(
        userId=INT,
        sessionId=LONG,
        itemInSession=LONG,
        page=STRING,
        reacted_at=TIMESTAMP,
        song=STRING,
        played_at=TIMESTAMP,
        song_id=STRING,
        year=INT,
        month=INT,
        day=INT,
    ),
    DATE_PARTITION_COLUMNS,
)


def build_reaction_fact(
    events: DataFrame, songs: DataFrame, *, long_session: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Build one row per deduplicated reaction, keeping its earliest timestamp.

    Each reaction is attributed to the session's last play with a lower ``itemInSession``, regardless of
    timestamps. Ties go to the earliest play, then the first title in sort order. A title with multiple ids
    uses the smallest. Sessions with more than ``long_session`` events are sorted in chunks across tasks.
    """
    session_keys = ["userId", "sessionId"]
    valid_events = filter_non_null(
        events.where(col("page").isin(PLAY, *REACTIONS)),
        *session_keys,
        "itemInSession",
        "startTs",
    )
    # Sort by descending itemInSession, plays first on ties, so the next play is the one that preceded the reaction.
    sort_columns = {
        "backwards": bitwise_not("itemInSession"),
        "reacts": ~is_play(),
        "untitled": isnull("song"),
    }
    session_events = valid_events.select(
        *session_keys, "itemInSession", "page", "startTs", "song"
    ).withColumns(sort_columns)
    attributed = scan_in_order(
        session_events,
        WindowScan(
            following={
                "play": when(
                    is_play(), struct("song", col("startTs").alias("played_at"))
                )
            }
        ),
        keys=session_keys,
        order=["backwards", "reacts", "startTs", "untitled", "song"],
        distinct=True,
        large_group=long_session,
    )
    by_reaction = attributed.where("reacts").groupBy(
        *session_keys, "itemInSession", "page", "play.song", "play.played_at"
    )
    song_ids = songs.groupBy(col("title").alias("song")).agg(
        F.min("song_id").alias("song_id")
    )
    reactions = join_on_title(
        by_reaction.agg(F.min("startTs").alias("reacted_at")), song_ids, "left"
    )
    return reactions.withColumns(date_parts("reacted_at")).select(
        *FACT_SONG_REACTIONS.columns
    )
