"""Erase user data from the lake's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit

from playlake.errors import VerificationError
from playlake.functions.events import CLOSE_ACCOUNT, parse_user_id
from playlake.maintenance.incremental import append_new
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import union_all
from playlake.schemas import ERASED_USERS, LONG, STRING, Table, schema_of
from playlake.session import map_concurrently, create_local_df
from playlake.sources.changes import changing
from playlake.sources.lake import Lake
from playlake.sources.parquet import partition_path
from playlake.sources.scratch import materialize


def get_closed_accounts(events: DataFrame) -> DataFrame:
    """Return each distinct ``userId`` that has an account closure event at any time."""
    return (
        filter_non_null(events.where(col("page") == CLOSE_ACCOUNT), "userId")
        .select("userId")
        .distinct()
    )


def record_erased_users(lake: Lake, users: DataFrame) -> DataFrame:
    """Add ``users`` to the suppression list of ids that no job may write again, and return the full list."""
    append_new(lake, {ERASED_USERS: users})
    return lake.read_or_empty(ERASED_USERS)


def erase_users(lake: Lake, users: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Delete all rows belonging to ``users`` from ``tables``, rewriting only the affected partitions.

    Each table is read back, and ``VerificationError`` is raised if any of these rows remain or the count of
    other rows has changed. Returns ``rows_before``, ``rows_deleted`` and ``rows_after`` by ``table_name``
    and partition columns.
    """
    flagged_users = users.select(col("userId").alias("user"), lit(True).alias("erased"))
    erased_users = broadcast_if_small(materialize(flagged_users.distinct()))
    return union_all(
        map_concurrently(
            lake.spark,
            lambda table: _erase_from_table(lake, table, erased_users),
            tables,
        )
    )


def _erase_from_table(lake: Lake, table: Table, erased_users: DataFrame) -> DataFrame:
    with changing(lake, table) as change:
        counts_before = _count_rows_by_partition(lake, table, erased_users)
        if folders := {
            partition.folder for partition in counts_before.values() if partition.erased
        }:
            retained_rows = lookup(
                _with_user_column(lake.read_folders(table, folders)),
                erased_users,
                "user",
                "left_anti",
            )
            change.rewrite(table, retained_rows, folders)

    counts_after = _count_rows_by_partition(lake, table, erased_users)
    if any(partition.erased for partition in counts_after.values()):
        raise VerificationError(f"{table.name} still holds rows of erased users")
    report_rows = []
    for partition_key, partition in counts_before.items():
        rows_after = (
            counts_after[partition_key].rows if partition_key in counts_after else 0
        )
        if rows_after != partition.rows - partition.erased:
            raise VerificationError(
                f"{table.name}/{partition.folder}: rows of other users were lost or doubled"
            )
        report_rows.append(
            (table.name, *partition_key, partition.rows, partition.erased, rows_after)
        )

    partition_types = {name: table.schema[name].dataType for name in table.partition_by}
    report_schema = schema_of(
        table_name=STRING,
        **partition_types,
        rows_before=LONG,
        rows_deleted=LONG,
        rows_after=LONG,
    )
    return create_local_df(lake.spark, report_rows, report_schema)


def _count_rows_by_partition(
    lake: Lake, table: Table, erased_users: DataFrame
) -> dict[tuple, Row]:
    """Return each partition's ``folder``, total ``rows`` and ``erased`` row count. Only ``userId`` is decoded."""
    flagged_rows = lookup(
        _with_user_column(lake.read(table)), erased_users, "user", "left"
    )
    counts = flagged_rows.groupBy(*table.partition_by).agg(
        count("*").alias("rows"), count("erased").alias("erased")
    )
    partitions = counts.withColumn(
        "folder", partition_path(lake.layout(table))
    ).collect()
    return {
        tuple(partition[name] for name in table.partition_by): partition
        for partition in partitions
    }


def _with_user_column(df: DataFrame) -> DataFrame:
    return df.withColumn("user", parse_user_id(df))
