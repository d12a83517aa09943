"""Retention enforcement: replace expired plays with daily aggregates that contain no user IDs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, trunc

from playlake.errors import VerificationError
from playlake.functions.calendar import partition_date
from playlake.plans.jobs import stored_time_table
from playlake.schemas import (
    DATE,
    DIM_TIME,
    FACT_SONGPLAYS,
    LONG,
    PENDING_PLAYS,
    RETENTION_CUTOFFS,
    STRING,
    Table,
    schema_of,
)
from playlake.session import map_concurrently, create_local_df
from playlake.sources.changes import Transaction, changing
from playlake.sources.lake import Lake

PLAY_ARCHIVE = Table(
    "play_archive",
    schema_of(
        play_date=DATE,
        song_id=STRING,
        artist_id=STRING,
        level=STRING,
        plays=LONG,
        listeners=LONG,
        month=DATE,
    ),
    ("month",),
)
EXPIRING_TABLES = (FACT_SONGPLAYS, DIM_TIME, PENDING_PLAYS)

_ARCHIVE_KEYS = ("play_date", "song_id", "artist_id", "level")


def expire_plays(lake: Lake, cutoff: dt.date) -> int:
    """Aggregate plays before ``cutoff`` into ``play_archive``, delete those dates, and return the expired play count.

    Plays without a date are retained. Archived counts are reconciled per date before deleting, and all
    tables are updated in one transaction, so an interruption or rerun cannot lose or duplicate data.
    The cutoff is persisted so that later refreshes and repairs do not restore expired rows.
    """
    with changing(lake, PLAY_ARCHIVE, RETENTION_CUTOFFS, *EXPIRING_TABLES) as txn:
        end_date = cutoff - dt.timedelta(days=1)
        expired = lake.read_dates(FACT_SONGPLAYS, dt.date.min, end_date)
        txn.append(
            PLAY_ARCHIVE,
            _aggregate_daily_totals(expired).withColumn(
                "month", trunc("play_date", "month")
            ),
        )
        archived_counts = dict(
            txn.staged(PLAY_ARCHIVE).groupBy("play_date").sum("plays").collect()
        )
        if archived_counts != dict(expired.groupBy(partition_date()).count().collect()):
            raise VerificationError(
                "the archive's plays differ from the fact rows that they are to replace"
            )

        txn.append(
            RETENTION_CUTOFFS,
            create_local_df(lake.spark, [(cutoff,)], RETENTION_CUTOFFS.schema),
        )
        map_concurrently(
            lake.spark,
            lambda table: _delete_until(txn, table, end_date),
            EXPIRING_TABLES,
        )
    return sum(archived_counts.values())


def read_play_history(lake: Lake) -> DataFrame:
    """Return play and listener counts per date, song, artist and level, tagged with their ``source``.

    Plays that arrive after their date has expired are archived separately. Their listener counts are
    added to the earlier ones and may double-count, since the archive has no user IDs to deduplicate on.
    """
    archived = lake.read_or_empty(PLAY_ARCHIVE).groupBy(*_ARCHIVE_KEYS)
    archived = archived.agg(
        F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners")
    )
    live = _aggregate_daily_totals(lake.read_or_empty(FACT_SONGPLAYS))
    return archived.withColumn("source", lit("archive")).unionByName(
        live.withColumn("source", lit("fact"))
    )


def _aggregate_daily_totals(fact: DataFrame) -> DataFrame:
    grouped = fact.withColumn("play_date", partition_date()).groupBy(*_ARCHIVE_KEYS)
    return grouped.agg(
        count("*").alias("plays"), count_distinct("userId").alias("listeners")
    )


def _delete_until(txn: Transaction, table: Table, end_date: dt.date) -> None:
    lake = txn.lake
    table = stored_time_table(lake) if table is DIM_TIME else table
    if partitions := lake.folders_for(
        table, lake.read_dates(table, dt.date.min, end_date)
    ):
        # Only an unpartitioned table has rows to retain in these directories.
        retained = lake.read_folders(table, partitions).where(
            coalesce(partition_date() > end_date, lit(True))
        )
        txn.rewrite(table, retained, partitions)
