"""CLI commands. Each function implements one command, and its docstring is the help text."""

from __future__ import annotations

import datetime as dt
import inspect
import textwrap
from collections.abc import Mapping
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playlake.maintenance import (
    audit,
    compaction,
    deliveries,
    erasure,
    reconciliation,
    retention,
)
from playlake.maintenance.export import MIN_LISTENERS, export_pseudonymised
from playlake.maintenance.extract import write_extract
from playlake.maintenance.upserts import upsert_profiles
from playlake.operators.partitioning import union_all
from playlake.plans import star
from playlake.plans.jobs import (
    JobReport,
    event_contents,
    load_catalog,
    load_events,
    staged_inputs,
    stored_time_table,
    without_expired,
)
from playlake.plans.reactions import FACT_SONG_REACTIONS, build_reaction_fact
from playlake.plans.refresh import build_star_schema, is_consistent
from playlake.plans.views import register_input_views
from playlake.quality import quarantine as bad_records
from playlake.quality.drift import profile_json_fields
from playlake.registry import QUERIES, TABLES, get_query_parameters, stored_tables
from playlake.schemas import DATASETS, ERASED_USERS, FACT_SONGPLAYS
from playlake.sources.lake import Lake
from playlake.sources.packing import pack_sources
from playlake.sources.staging import load_staged, parsed_once, read_staged, staged_lines
from playlake.streaming import totals
from playlake.streaming.attribution import advert_upgrades
from playlake.streaming.ingest import build_log_ingest_job
from playlake.streaming.sessions import listening_sessions
from playlake.streaming.sources import (
    get_archive_options,
    read_staged_line_stream,
    read_staged_log_stream,
)
from playlake.streaming.star import grow_fact, grow_time_dimension
from playlake.streaming.trending import trending_titles

Choice = TypeVar("Choice")


class UsageError(ValueError):
    """Raised when a command-line argument refers to something unknown or cannot be parsed."""


def stage(
    spark: SparkSession, sources: str, staging: str, *, bundle_mb: int = 128
) -> DataFrame:
    """Pack the small files under SOURCES into a few compressed bundles, overwriting STAGING."""
    manifest_df = pack_sources(spark, sources, staging, bundle_mb * 1024 * 1024)
    return manifest_df.groupBy("dataset", "bundle").agg(
        count("*").alias("files"), F.sum("lines").alias("lines")
    )


def refresh(
    spark: SparkSession,
    staging: str,
    lake: str,
    *,
    partitioned: bool = True,
    verify: bool = True,
    fixed_depth: bool = False,
    legacy_weekend: bool = False,
    keep_pending: bool = False,
) -> JobReport:
    """Rebuild all five tables from the staged JSON, resuming any interrupted refresh."""
    return build_star_schema(
        spark,
        staging,
        lake,
        partitioned=partitioned,
        verify=verify,
        fixed_depth=fixed_depth,
        legacy_weekend=legacy_weekend,
        keep_pending=keep_pending,
    )


def catalog(
    spark: SparkSession,
    staging: str,
    lake: str,
    *,
    partitioned: bool = True,
    verify: bool = True,
    fixed_depth: bool = False,
) -> JobReport:
    """Rebuild only dim_song and dim_artist."""
    with parsed_once(
        read_staged(spark, staging, "song_data", fixed_depth=fixed_depth)
    ) as (songs_df,):
        return load_catalog(
            Lake(spark, lake, partitioned=partitioned, verify=verify), songs_df
        )


def events(
    spark: SparkSession,
    staging: str,
    lake: str,
    *,
    partitioned: bool = True,
    verify: bool = True,
    fixed_depth: bool = False,
    legacy_weekend: bool = False,
) -> JobReport:
    """Rebuild only dim_user, dim_time and fact_songplays."""
    data_lake = Lake(spark, lake, partitioned=partitioned, verify=verify)
    with staged_inputs(spark, staging, fixed_depth=fixed_depth) as (songs_df, log_df):
        return load_events(data_lake, log_df, songs_df, legacy_weekend=legacy_weekend)


def reactions(spark: SparkSession, staging: str, lake: str) -> dict:
    """Rebuild fact_song_reactions, which attributes likes, dislikes and playlist adds to songs."""
    with parsed_once(_log(spark, staging), _read_staged_songs(spark, staging)) as (
        log_df,
        songs_df,
    ):
        (report,) = Lake(spark, lake).replace(
            {
                FACT_SONG_REACTIONS: build_reaction_fact(
                    star.parse_events(log_df), songs_df
                )
            }
        )
    return {report.table_name: report.rows_written}


def status(spark: SparkSession, lake: str) -> dict:
    """Show the last refresh's status, partially published tables, leftover folders and complete tables' row counts."""
    data_lake = Lake(spark, lake)
    unfinished_tables = data_lake.journal.unfinished_tables()
    readable_tables = [
        table
        for table in TABLES
        if table.name not in unfinished_tables and data_lake.exists(table)
    ]
    return {
        "refresh_finished": is_consistent(data_lake),
        "half_published": sorted(unfinished_tables),
        "leftover_folders": data_lake.journal.leftovers(),
        "rows": data_lake.row_counts(readable_tables) if readable_tables else {},
    }


def recover(spark: SparkSession, lake: str) -> dict:
    """Finish publishing the changes left incomplete by interrupted jobs. No other job may be writing."""
    Lake(spark, lake).journal.recover(TABLES)
    return status(spark, lake)


def load_songs(spark: SparkSession, delivery: str, lake: str) -> dict:
    """Merge the song_data under DELIVERY into the lake, and backfill the pending plays that match it."""
    with parsed_once(_read_staged_songs(spark, delivery)) as (songs_df,):
        return deliveries.load_catalog_delivery(Lake(spark, lake), songs_df)


def load_log(spark: SparkSession, delivery: str, staging: str, lake: str) -> dict:
    """Load the log_data under DELIVERY into the lake, matched against the full catalog under STAGING."""
    with parsed_once(_log(spark, delivery), _read_staged_songs(spark, staging)) as (
        log_df,
        songs_df,
    ):
        return deliveries.load_log_delivery(Lake(spark, lake), log_df, songs_df)


def profiles(spark: SparkSession, staging: str, lake: str) -> DataFrame:
    """Create or update user_profiles, which has one current row per user."""
    return (
        upsert_profiles(Lake(spark, lake), star.extract_plays(_log(spark, staging)))
        .groupBy("change")
        .count()
    )


def compact(
    spark: SparkSession, lake: str, table: str, *, target_mb: int = 128
) -> list[str]:
    """Compact the table partitions that have many small files into fewer, larger files."""
    data_lake = Lake(spark, lake)
    return compaction.compact(
        data_lake,
        _resolve_choice(stored_tables(data_lake), table),
        target_mb * 1024 * 1024,
    ).rewritten


def erase(spark: SparkSession, staging: str, lake: str) -> DataFrame:
    """Delete users with an account closure in the staged log from every table derived from the log.

    Erased users are recorded in the lake so that no load, stream, repair or refresh reinserts them.
    """
    data_lake = Lake(spark, lake)
    tables = (
        table
        for table in stored_tables(data_lake).values()
        if table is not ERASED_USERS
    )
    user_tables = [table for table in tables if "userId" in table.columns]
    if not user_tables:
        raise UsageError(f"{lake} holds no table with users")
    closed_accounts_df = erasure.get_closed_accounts(
        star.parse_events(_log(spark, staging))
    )
    return erasure.erase_users(
        data_lake,
        erasure.record_erased_users(data_lake, closed_accounts_df),
        user_tables,
    )


def expire(spark: SparkSession, lake: str, cutoff: str) -> dict:
    """Aggregate plays before the CUTOFF date into play_archive, which has no user ids, then delete them."""
    return {
        "plays_archived": retention.expire_plays(
            Lake(spark, lake), _parse_argument("cutoff", cutoff, dt.date)
        )
    }


def export(
    spark: SparkSession,
    lake: str,
    target: str,
    secret_file: str,
    *,
    least_listeners: int = MIN_LISTENERS,
) -> dict:
    """Export fact_songplays to TARGET for external analysts, pseudonymised with the key in SECRET_FILE."""
    fact_df = Lake(spark, lake).read(FACT_SONGPLAYS)
    secret = Path(secret_file).read_text(encoding="utf-8").strip()
    if not secret:
        raise UsageError(f"{secret_file} is empty")
    return {
        "rows": export_pseudonymised(
            fact_df, Lake(spark, target), secret, least_listeners
        ).count()
    }


def reconcile(
    spark: SparkSession, staging: str, lake: str, *, strict: bool = False
) -> DataFrame:
    """Check, per date, that the fact table has every staged play that matches a song, and no extra rows."""
    data_lake = Lake(spark, lake)
    with staged_inputs(spark, staging) as (songs_df, log_df):
        expected = without_expired(
            data_lake,
            {
                FACT_SONGPLAYS: star.build_fact_with_title(
                    star.extract_plays(log_df), songs_df
                )
            },
        )
        return audit.audit_table(
            data_lake, FACT_SONGPLAYS, expected[FACT_SONGPLAYS], strict=strict
        )


def repair(spark: SparkSession, staging: str, lake: str) -> DataFrame:
    """Insert missing rows and delete extra rows to match the staged inputs, in affected partitions only."""
    data_lake = Lake(spark, lake)
    with staged_inputs(spark, staging) as (songs_df, log_df):
        expected = star.build_catalog_tables(songs_df) | event_contents(
            data_lake, star.extract_plays(log_df), songs_df
        )
        return union_all(
            audit.repair_table(data_lake, table, expected_df).select(
                lit(table.name).alias("table_name"), "*"
            )
            for table, expected_df in without_expired(data_lake, expected).items()
        ).where(col("verdict") != reconciliation.OK)


def diff(spark: SparkSession, old_lake: str, new_lake: str) -> DataFrame:
    """Count the rows that differ between two lakes, for each table with the same definition in both."""
    old = Lake(spark, old_lake)
    new = Lake(spark, new_lake)
    new_tables = stored_tables(new).values()
    common_tables = [
        table for table in stored_tables(old).values() if table in new_tables
    ]
    if not common_tables:
        raise UsageError(f"{old_lake} and {new_lake} have no table in common")
    return union_all(
        reconciliation.summarize_diff(table, old.read(table), new.read(table))
        for table in common_tables
    )


def quarantine(spark: SparkSession, staging: str, data_dir: str) -> DataFrame:
    """Write valid staged records to a data folder, and quarantine malformed lines alongside them."""
    lines_by_dataset = {name: staged_lines(spark, staging, name) for name in DATASETS}
    return bad_records.quarantine_lines(Lake(spark, data_dir), lines_by_dataset)


def drift(spark: SparkSession, staging: str) -> DataFrame:
    """List the fields and JSON types observed in the staged files to reveal schema drift."""
    return union_all(
        profile_json_fields(staged_lines(spark, staging, name), name)
        for name in DATASETS
    )


def extract(
    spark: SparkSession, staging: str, target: str, *, share: float = 0.1, seed: int = 0
) -> None:
    """Write a small staging area with a random sample of the users."""
    write_extract(
        _read_staged_songs(spark, staging),
        _log(spark, staging),
        target,
        share=share,
        seed=seed,
    )


def stream(
    spark: SparkSession,
    job: str,
    staging: str,
    lake: str,
    *,
    every: str = "",
    archive: str = "",
) -> None:
    """Run a streaming JOB on the staged log: ingest, fact, time, users, hourly, trending, sessions or adverts.

    The job stops once it has caught up, unless --every sets a trigger interval such as "5 minutes". If no other
    job needs the processed files, use --archive to move them to another folder, which keeps file listing fast.
    """
    options = get_archive_options(archive) if archive else {}
    data_lake = Lake(spark, lake)
    log_df = read_staged_log_stream(spark, staging, **options)
    job_builders = {
        "ingest": lambda: build_log_ingest_job(
            read_staged_line_stream(spark, staging, **options)
        ),
        "fact": lambda: grow_fact(log_df, load_staged(spark, staging, "song_data")),
        "time": lambda: grow_time_dimension(log_df, stored_time_table(data_lake)),
        "users": lambda: totals.user_totals(log_df),
        "hourly": lambda: totals.hourly_activity(log_df),
        "trending": lambda: trending_titles(log_df),
        "sessions": lambda: listening_sessions(log_df),
        "adverts": lambda: advert_upgrades(log_df),
    }
    _resolve_choice(job_builders, job)().run(data_lake, every=every)


def sql(
    spark: SparkSession, statement: str, *, staging: str = "", lake: str = ""
) -> DataFrame:
    """Run Spark SQL over a lake's tables, or over a staging area as song_data_table and log_data_table."""
    if staging:
        register_input_views(_read_staged_songs(spark, staging), _log(spark, staging))
    if lake:
        data_lake = Lake(spark, lake)
        for name, table in stored_tables(data_lake).items():
            table_df = (
                totals.current_user_totals(data_lake)
                if table is totals.USER_TOTALS
                else data_lake.read(table)
            )
            table_df.createOrReplaceTempView(name)
    return spark.sql(statement)


def query(spark: SparkSession, name: str, data_dir: str, *parameters: str) -> DataFrame:
    """Run a named query on a data folder, with any PARAMETERS such as size=20 or cutoff=2025-01-06."""
    query_fn = _resolve_choice(QUERIES, name)
    query_kwargs = {
        key: _parse_argument(
            key, raw_value, type(_resolve_choice(get_query_parameters(query_fn), key))
        )
        for key, _, raw_value in (parameter.partition("=") for parameter in parameters)
    }
    return query_fn(spark, data_dir, **query_kwargs)


def queries() -> str:
    """List the named queries with their descriptions and parameters."""
    lines = []
    for name, query_fn in sorted(QUERIES.items()):
        defaults = (
            f"{key}={textwrap.shorten(str(value), 40)}"
            for key, value in get_query_parameters(query_fn).items()
        )
        lines += [
            " ".join([name, *defaults]),
            f"    {inspect.getdoc(query_fn).splitlines()[0]}",
        ]
    return "\n".join(lines)


COMMANDS = (
    stage,
    refresh,
    catalog,
    events,
    reactions,
    status,
    recover,
    load_songs,
    load_log,
    profiles,
    compact,
    erase,
    expire,
    export,
    reconcile,
    repair,
    diff,
    quarantine,
    drift,
    extract,
    stream,
    sql,
    query,
    queries,
)


def _read_staged_songs(spark: SparkSession, staging: str) -> DataFrame:
    return read_staged(spark, staging, "song_data")


def _log(spark: SparkSession, staging: str) -> DataFrame:
    return read_staged(spark, staging, "log_data")


def _parse_argument(name: str, raw_value: str, target_type: type) -> object:
    parsers = {
        dt.date: dt.date.fromisoformat,
        bool: lambda value: _resolve_choice({"true": True, "false": False}, value),
    }
    try:
        return parsers.get(target_type, target_type)(raw_value)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from error


def _resolve_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise UsageError(
            f"{name!r} is not one of: {', '.join(sorted(choices)) or '(none)'}"
        )
    return choices[name]
