"""Queries that run the maintenance jobs against a temporary lake built from a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.calendar import partition_date
from playlake.maintenance import (
    deliveries,
    erasure,
    export,
    extract,
    incremental,
    reconciliation,
    retention,
    upserts,
)
from playlake.operators.partitioning import union_all
from playlake.plans import star
from playlake.plans.folder import (
    derive_fact,
    create_temp_lake,
    read_events,
    read_plays,
    read_songs,
)
from playlake.schemas import (
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAYS,
    PENDING_PLAYS,
    STAR_TABLES,
    Table,
)
from playlake.session import map_concurrently, create_local_df
from playlake.sources.inputs import read_input
from playlake.sources.lake import Lake
from playlake.sources.scratch import create_scratch_folder


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next log delivery into the fact table and return the updated table."""
    lake = create_temp_lake(spark, {FACT_SONGPLAYS: derive_fact(spark, data_dir)})
    incremental.merge_plays(
        lake, read_plays(spark, data_dir, "log_delta"), read_songs(spark, data_dir)
    )
    return lake.read(FACT_SONGPLAYS)


def fact_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pending plays from the next catalog delivery and return the new fact rows."""
    pending = star.pending_plays(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )
    lake = create_temp_lake(
        spark, {FACT_SONGPLAYS: derive_fact(spark, data_dir), PENDING_PLAYS: pending}
    )
    return incremental.backfill_plays(lake, read_input(spark, data_dir, "song_delta"))


def dim_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles from the next log delivery and return each user's current profile with its change type."""
    lake = create_temp_lake(
        spark,
        {
            upserts.USER_PROFILES: upserts.get_latest_profiles(
                read_plays(spark, data_dir)
            )
        },
    )
    changes = upserts.upsert_profiles(lake, read_plays(spark, data_dir, "log_delta"))
    return upserts.with_change_type(
        lake.read(upserts.USER_PROFILES).drop("user_range"), changes, "userId"
    )


def dim_song_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next catalog delivery and return the song dimension with each song's change type."""
    lake = create_temp_lake(
        spark, {DIM_SONG: star.build_song_dimension(read_songs(spark, data_dir))}
    )
    changes = upserts.upsert_songs(lake, read_input(spark, data_dir, "song_delta"))
    return upserts.with_change_type(lake.read(DIM_SONG), changes, "song_id")


def scan_parquet_verify(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Reconcile fact row counts by date to show which partitions are stale after the next log delivery."""
    lake = create_temp_lake(spark, {FACT_SONGPLAYS: derive_fact(spark, data_dir)})
    expected = derive_fact(spark, data_dir, "log_data", "log_delta")
    return reconciliation.reconcile(lake, FACT_SONGPLAYS, expected, strict=strict)


def fact_repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the fact partitions missing rows from the next log delivery and return a report per partition."""
    lake = create_temp_lake(spark, {FACT_SONGPLAYS: derive_fact(spark, data_dir)})
    return reconciliation.repair_partitions(
        lake, FACT_SONGPLAYS, derive_fact(spark, data_dir, "log_data", "log_delta")
    )


def lake_refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and partitions per table that a full refresh with the next deliveries would change."""

    def build_tables(
        catalog_inputs: list[str], log_inputs: list[str]
    ) -> dict[Table, DataFrame]:
        songs = read_input(spark, data_dir, *catalog_inputs)
        return star.build_catalog_tables(songs) | star.build_event_tables(
            read_plays(spark, data_dir, *log_inputs), songs
        )

    old_tables = build_tables(["song_data"], ["log_data"])
    new_tables = build_tables(["song_data", "song_delta"], ["log_data", "log_delta"])
    return union_all(
        map_concurrently(
            spark,
            lambda table: reconciliation.summarize_diff(
                table, old_tables[table], new_tables[table]
            ),
            old_tables,
        )
    )


def lake_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the user dimension and fact table and return deletion counts by table and date."""
    users = star.build_user_dimension(read_plays(spark, data_dir))
    lake = create_temp_lake(
        spark, {DIM_USER: users, FACT_SONGPLAYS: derive_fact(spark, data_dir)}
    )
    closed_accounts = erasure.get_closed_accounts(read_events(spark, data_dir))
    report = erasure.erase_users(lake, closed_accounts, [DIM_USER, FACT_SONGPLAYS])
    return report.select(
        "table_name",
        partition_date().alias("play_date"),
        "rows_before",
        "rows_deleted",
        "rows_after",
    )


def lake_expire_history(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 12, 23)
) -> DataFrame:
    """Roll up plays before ``cutoff`` into daily totals, delete the detail rows, and return the full play history."""
    time_dimension = star.build_time_dimension(read_plays(spark, data_dir))
    lake = create_temp_lake(
        spark, {FACT_SONGPLAYS: derive_fact(spark, data_dir), DIM_TIME: time_dimension}
    )
    retention.expire_plays(lake, cutoff)
    return retention.read_play_history(lake)


def job_export_pseudonymised(
    spark: SparkSession,
    data_dir: str,
    secret: str = "example-secret",
    least_listeners: int = export.MIN_LISTENERS,
) -> DataFrame:
    """Export the pseudonymised fact table for external analysts. The default secret is insecure; pass your own."""
    return export.export_pseudonymised(
        derive_fact(spark, data_dir), Lake.temporary(spark), secret, least_listeners
    )
