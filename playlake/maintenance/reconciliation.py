"""Reconcile a stored table against its expected contents and rebuild only the mismatched partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from playlake.errors import VerificationError
from playlake.functions.digests import digest_sum, row_digest
from playlake.schemas import Table
from playlake.sources.changes import changing
from playlake.sources.lake import Lake
from playlake.sources.parquet import partition_path
from playlake.sources.scratch import materialize

OK, MISSING, DIFFERS = "ok", "missing", "differs"


def reconcile(
    lake: Lake, table: Table, expected: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return ``expected_rows``, ``stored_rows`` and a ``verdict`` for each partition present on either side.

    Only row counts are compared; stored counts come from the Parquet footers. With ``strict``, any verdict
    other than ``ok`` raises ``VerificationError``.
    """
    partition_cols = table.partition_by
    counts = _count_by_source(
        _union_with_source_flag(
            lake.read_or_empty(table), lake.without_erased(expected), partition_cols
        ),
        partition_cols,
    )
    verdict = when(col("expected_rows") == col("stored_rows"), OK).when(
        col("stored_rows") == 0, MISSING
    )
    report = counts.withColumn("verdict", verdict.otherwise(DIFFERS))
    return require_partitions_ok(table, materialize(report)) if strict else report


def require_partitions_ok(table: Table, report: DataFrame) -> DataFrame:
    """Return the already materialized ``report``, or raise ``VerificationError`` if any ``verdict`` is not ``ok``."""
    failed_partitions = report.where(col("verdict") != OK)
    if example := failed_partitions.first():
        raise VerificationError(
            f"{table.name}: {failed_partitions.count()} partitions disagree, such as {example.asDict()}"
        )
    return report


def repair_partitions(lake: Lake, table: Table, expected: DataFrame) -> DataFrame:
    """Update the stored table to match ``expected``, rewriting only the partitions whose contents differ.

    Contents are compared by digest, so matching partitions are neither shuffled nor rewritten.
    ``expected`` is read twice. Returns each partition's ``rows_before`` and ``rows_after``, and
    whether it was ``rewritten``.
    """
    expected = lake.without_erased(expected)
    with changing(lake, table) as change:
        partition_cols = lake.layout(table)
        partitions = _compare_partitions(
            lake.read_or_empty(table), table.conform(expected), partition_cols
        )
        if stale_partitions := dict(
            partitions.where("differs")
            .select(partition_path(partition_cols), "expected_rows")
            .collect()
        ):
            written_count = change.rewrite(
                table,
                expected.where(partition_path(partition_cols).isin(*stale_partitions)),
                stale_partitions,
            )
            if written_count != sum(stale_partitions.values()):
                raise VerificationError(
                    f"{table.name}: its sources changed during the repair"
                )
    column_renames = {
        "stored_rows": "rows_before",
        "expected_rows": "rows_after",
        "differs": "rewritten",
    }
    return partitions.select(*partition_cols, *column_renames).withColumnsRenamed(
        column_renames
    )


def summarize_diff(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the rows retained, removed and added, and the partitions changed, between ``old_df`` and ``new_df``.

    Duplicate rows are counted individually. Only row digests are shuffled.
    """
    partition_cols = table.partition_by
    combined = _union_with_source_flag(
        table.conform(old_df), table.conform(new_df), table.columns
    )
    row_counts = _count_by_source(
        combined.withColumn("digest", row_digest(table.columns)),
        [*partition_cols, "digest"],
    )
    old_count = col("stored_rows")
    new_count = col("expected_rows")
    retained_count = least(old_count, new_count)
    metrics = {
        "rows_kept": retained_count,
        "rows_removed": old_count - retained_count,
        "rows_added": new_count - retained_count,
    }
    partitions = row_counts.groupBy(*partition_cols).agg(
        *(F.sum(count).alias(name) for name, count in metrics.items())
    )
    return partitions.agg(
        lit(table.name).alias("table_name"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics),
        count_if(col("rows_removed") + col("rows_added") > 0).alias(
            "partitions_changed"
        ),
    )


def _compare_partitions(
    stored: DataFrame, expected: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return each partition's ``stored_rows`` and ``expected_rows``, and whether its content ``differs``."""
    digest = row_digest(stored.columns)
    is_stored = col("is_stored")
    differs = digest_sum(when(is_stored, digest)) != digest_sum(
        when(~is_stored, digest)
    )
    return materialize(
        _count_by_source(
            _union_with_source_flag(stored, expected, stored.columns),
            partition_cols,
            differs.alias("differs"),
        )
    )


def _union_with_source_flag(
    stored: DataFrame, expected: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return stored.select(*columns, lit(True).alias("is_stored")).union(
        expected.select(*columns, lit(False))
    )


def _count_by_source(
    combined: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_stored = col("is_stored")
    return combined.groupBy(*keys).agg(
        count_if(~is_stored).alias("expected_rows"),
        count_if(is_stored).alias("stored_rows"),
        *extra_aggs,
    )
