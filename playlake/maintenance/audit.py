"""Audit and repair incrementally loaded tables using the same rules as the daily loads.

These tables can legitimately have fewer rows than a full rebuild: redelivered events and superseded songs
are deduplicated, and old plays are not rematched to later catalog records. A table is consistent if no row
is stored more often than the inputs produce it, and every ``LOAD_UNITS`` key in the inputs has a stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from playlake.errors import VerificationError
from playlake.functions.digests import row_digest
from playlake.maintenance.deliveries import LOAD_UNITS
from playlake.maintenance.reconciliation import (
    DIFFERS,
    MISSING,
    OK,
    require_partitions_ok,
)
from playlake.operators.joins import lookup
from playlake.operators.partitioning import union_all
from playlake.schemas import Table
from playlake.sources.changes import changing
from playlake.sources.lake import Lake
from playlake.sources.parquet import partition_path
from playlake.sources.scratch import Workspace, materialize


def audit_table(
    lake: Lake, table: Table, rebuilt: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return ``stored_rows``, ``missing_rows``, ``surplus_rows`` and a ``verdict`` for each partition.

    ``rebuilt`` is the output of a full refresh and must include the table's ``LOAD_UNITS`` columns. Only row
    digests are shuffled. With ``strict``, any verdict other than ``ok`` raises ``VerificationError``.
    """
    with Workspace(lake.spark) as workspace:
        report = _summarize_by_partition(
            _compare_row_counts(lake, table, rebuilt, workspace), table.partition_by
        )
    return require_partitions_ok(table, report) if strict else report


def repair_table(lake: Lake, table: Table, rebuilt: DataFrame) -> DataFrame:
    """Add missing rows and drop surplus rows, rewriting only affected partitions. Return the pre-repair audit."""
    with changing(lake, table) as change, Workspace(lake.spark) as workspace:
        partition_cols = lake.layout(table)
        row_counts = workspace.store(
            _compare_row_counts(lake, table, rebuilt, workspace)
        )
        report = _summarize_by_partition(row_counts, table.partition_by)
        failed_partitions = (
            report.where(col("verdict") != OK)
            .select(partition_path(partition_cols))
            .distinct()
        )
        if folders := [folder for (folder,) in failed_partitions.collect()]:
            needs_repair = partition_path(partition_cols).isin(folders)
            distinct_rows = (
                table.conform(rebuilt)
                .where(needs_repair)
                .distinct()
                .withColumn("digest", row_digest(table.columns))
            )
            expected = lookup(
                distinct_rows,
                row_counts.where(needs_repair).select("digest", "due"),
                "digest",
            )
            written_count = change.rewrite(
                table,
                expected.select("*", expr("explode(array_repeat(0, int(due)))")),
                folders,
            )
            if written_count != (
                row_counts.where(needs_repair).agg(F.sum("due")).first()[0] or 0
            ):
                raise VerificationError(
                    f"{table.name}: its sources changed during the repair"
                )
    return report


def _compare_row_counts(
    lake: Lake, table: Table, rebuilt: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return actual (``stored``) and expected (``due``) counts for each partition and row ``digest`` on either side."""
    group_cols = [*table.partition_by, row_digest(table.columns).alias("digest")]
    dedup_key = row_digest(LOAD_UNITS.get(table, table.columns)).alias("unit")
    stored_counts = workspace.store(
        lake.read_or_empty(table).groupBy(*group_cols).agg(count("*").alias("stored"))
    )
    source_counts = (
        lake.without_erased(rebuilt)
        .groupBy(*group_cols, dedup_key)
        .agg(count("*").alias("given"))
    )
    source_counts = workspace.store(
        lookup(
            source_counts,
            stored_counts.select("digest", lit(True).alias("found")),
            "digest",
            "left",
        )
    )
    loaded_keys = (
        source_counts.where("found")
        .select("unit", lit(True).alias("loaded"))
        .distinct()
    )
    grouped = union_all(
        [stored_counts, lookup(source_counts, loaded_keys, "unit", "left")]
    ).groupBy(*table.partition_by, "digest")
    retained_count = least(zeroifnull(F.sum("stored")), zeroifnull(F.sum("given")))
    missing_count = zeroifnull(F.sum(when(col("loaded").isNull(), col("given"))))
    return grouped.agg(
        zeroifnull(F.sum("stored")).alias("stored"),
        (retained_count + missing_count).alias("due"),
    )


def _summarize_by_partition(
    row_counts: DataFrame, partition_cols: tuple[str, ...]
) -> DataFrame:
    count_diff = col("due") - col("stored")
    partitions = row_counts.groupBy(*partition_cols).agg(
        zeroifnull(F.sum("stored")).alias("stored_rows"),
        zeroifnull(F.sum(greatest(count_diff, lit(0)))).alias("missing_rows"),
        zeroifnull(F.sum(greatest(-count_diff, lit(0)))).alias("surplus_rows"),
    )
    verdict = when(col("missing_rows") + col("surplus_rows") == 0, OK).when(
        col("stored_rows") == 0, MISSING
    )
    return materialize(partitions.withColumn("verdict", verdict.otherwise(DIFFERS)))
