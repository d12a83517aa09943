"""Incremental fact table loads: append new log deliveries and backfill plays for late-arriving songs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from playlake.functions.digests import row_digest
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup
from playlake.plans import star
from playlake.schemas import FACT_SONGPLAYS, PENDING_PLAYS, Table
from playlake.session import map_concurrently
from playlake.sources.changes import changing
from playlake.sources.lake import Lake
from playlake.sources.parquet import partition_path
from playlake.sources.scratch import materialize, scratch_table


def filter_new_rows(
    lake: Lake, table: Table, df: DataFrame, dedup_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``dedup_cols`` key has no stored row yet, preserving duplicates within ``df``.

    Only the target partitions are scanned. Stored rows are prefiltered by a 64-bit hash, so only
    candidate duplicates are compared in full. ``df`` is read several times.
    """
    if not (folders := lake.folders_for(table, df)):
        return df
    digest = row_digest(table.columns).alias("digest")
    in_existing_partitions = df.where(partition_path(lake.layout(table)).isin(folders))
    stored = lake.read_folders(table, folders).select("*", digest)
    duplicate_candidates = lookup(
        stored,
        broadcast_if_small(in_existing_partitions.select(digest).distinct()),
        "digest",
        "left_semi",
    )
    if set(dedup_cols) != set(table.columns):
        duplicate_candidates = lookup(
            in_existing_partitions,
            duplicate_candidates.distinct(),
            table.columns,
            "left_semi",
            match_nulls=True,
        )
    return lookup(
        df,
        duplicate_candidates.select(*dedup_cols).distinct(),
        dedup_cols,
        "left_anti",
        match_nulls=True,
    )


def append_new(
    lake: Lake,
    dfs_by_table: Mapping[Table, DataFrame],
    dedup_keys: Mapping[Table, Sequence[str]] | None = None,
) -> dict[str, int]:
    """Append the rows not already stored in each table and return the appended counts by table name.

    Rows that share a table's ``dedup_keys`` values are appended together or not at all. All tables commit
    together, and no existing file is rewritten. The load is idempotent and safe to retry after an interruption.
    """

    def stage_new_rows(table: Table) -> int:
        dedup_cols = (dedup_keys or {}).get(table, table.columns)
        with scratch_table(lake.spark, dfs_by_table[table]) as df:
            return change.append(table, filter_new_rows(lake, table, df, dedup_cols))

    with changing(lake, *dfs_by_table) as change:
        appended_counts = map_concurrently(lake.spark, stage_new_rows, dfs_by_table)
    return {
        table.name: row_count for table, row_count in zip(dfs_by_table, appended_counts)
    }


def merge_plays(lake: Lake, plays: DataFrame, songs: DataFrame) -> int:
    """Append a log delivery's new fact rows, including late-arriving ones, and return the number appended."""
    return append_new(lake, {FACT_SONGPLAYS: star.build_songplay_fact(plays, songs)})[
        FACT_SONGPLAYS.name
    ]


def backfill_plays(lake: Lake, incoming_songs: DataFrame) -> DataFrame:
    """Move pending plays that match a catalog delivery into the fact table and return the new fact rows.

    Both tables commit together, so a play is never backfilled twice.
    """
    with changing(lake, FACT_SONGPLAYS, PENDING_PLAYS) as change:
        backfilled = materialize(
            star.build_songplay_fact(lake.read(PENDING_PLAYS), incoming_songs)
        )
        if folders := lake.folders_for(PENDING_PLAYS, backfilled):
            still_pending = star.pending_plays(
                lake.read_folders(PENDING_PLAYS, folders), incoming_songs
            )
            rewrites = [
                (FACT_SONGPLAYS, backfilled, []),
                (PENDING_PLAYS, still_pending, folders),
            ]
            map_concurrently(
                lake.spark, lambda rewrite_args: change.rewrite(*rewrite_args), rewrites
            )
    return backfilled
