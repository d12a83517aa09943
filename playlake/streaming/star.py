"""Incrementally load the fact table and time dimension from a log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playlake.maintenance.incremental import filter_new_rows
from playlake.operators.broadcasts import try_broadcast, lookup_with_hot_key_broadcast
from playlake.operators.joins import lookup
from playlake.plans import star
from playlake.schemas import (
    DIM_TIME,
    DIM_TIME_LEGACY,
    FACT_SONGPLAYS,
    PENDING_PLAYS,
    Table,
)
from playlake.sources.changes import Transaction
from playlake.sources.scratch import Workspace, scratch_table
from playlake.streaming.sink import StreamJob


def grow_fact(log: DataFrame, songs: DataFrame) -> StreamJob:
    """Build a job that joins plays to the static raw catalog ``songs`` and appends matches to the fact table.

    If the lake has a pending plays table, unmatched plays are appended to it for a later backfill. The
    catalog size is checked once, and each micro-batch is read and joined only once.
    """
    plays = star.extract_plays(log).select(
        "startTs", "userId", "level", "song", "sessionId", "location", "userAgent"
    )
    catalog = songs.select(
        col("title").alias("song"), "song_id", "artist_id", lit(True).alias("listed")
    )
    broadcast_catalog = try_broadcast(catalog)

    # Join per micro-batch, because a streaming join cannot split the skewed keys of popular titles.
    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        has_pending_table = txn.lake.exists(PENDING_PLAYS)
        join_type = "left" if has_pending_table else "inner"
        with Workspace(txn.lake.spark) as workspace:
            if broadcast_catalog is None:
                joined_plays = lookup_with_hot_key_broadcast(
                    workspace.store(batch), catalog, "song", join_type
                )
            else:
                joined_plays = lookup(batch, broadcast_catalog, "song", join_type)
            if has_pending_table:
                joined_plays = workspace.store(joined_plays)
                txn.append(
                    PENDING_PLAYS,
                    star.with_time_keys(joined_plays.where("listed IS NULL")),
                )
            txn.append(
                FACT_SONGPLAYS, star.with_time_keys(joined_plays.where("listed"))
            )

    return StreamJob(plays, (FACT_SONGPLAYS, PENDING_PLAYS), merge_batch)


def grow_time_dimension(log: DataFrame, table: Table = DIM_TIME) -> StreamJob:
    """Build a job that appends play timestamps to the time dimension, deduplicating against its existing rows."""

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        time_rows = star.build_time_dimension(
            batch, legacy_weekend=table is DIM_TIME_LEGACY
        )
        with scratch_table(txn.lake.spark, time_rows) as materialized_df:
            txn.append(
                table, filter_new_rows(txn.lake, table, materialized_df, table.columns)
            )

    return StreamJob(star.extract_plays(log).select("startTs"), (table,), merge_batch)
