"""Lag, lead and running totals over ordered groups, including groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from playlake.operators.joins import lookup
from playlake.sources.scratch import materialize, materialize_with_count

LARGE_GROUP_THRESHOLD = 50_000
_SECTION_COLUMN = "_section"


@dataclass(frozen=True)
class WindowScan:
    """Window columns to add in one pass over an ordered group, as mappings of name to input expression.

    ``previous`` and ``following`` take the nearest non-null value before or after the row.
    ``running`` sums the value up to and including the row.
    """

    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)
    running: Mapping[str, Column] = field(default_factory=dict)

    def start(self, df: DataFrame) -> DataFrame:
        """Initialize the output columns with each row's input values."""
        return df.withColumns({**self.previous, **self.following, **self.running})

    def over(self, keys: Sequence[str], order: Sequence[str]) -> dict[str, Column]:
        """Return the output expressions over a plain window, which sorts each group in one task."""
        window = Window.partitionBy(*keys).orderBy(*order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in self.previous
            },
            **{
                name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                for name in self.following
            },
            **{name: F.sum(name).over(running_window) for name in self.running},
        }


def scan_in_order(
    df: DataFrame,
    *scans: WindowScan,
    keys: Sequence[str],
    order: Sequence[str],
    distinct: bool = False,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Apply ``scans`` sequentially to each group of ``keys`` sorted by ``order``.

    Group sizes are counted first, so ``df`` should be cheap to re-read. Groups with more than
    ``large_group`` rows are range-partitioned for ``scan_in_sections``, and all others use a plain
    window. ``distinct`` deduplicates rows, reusing the shuffle that the window already needs.
    """
    sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    large_keys, large_key_count = materialize_with_count(
        sizes.where(col("_size") > large_group).select(*keys)
    )

    small_groups = (
        lookup(df, large_keys, keys, "left_anti", match_nulls=True)
        if large_key_count
        else df
    )
    if distinct:
        small_groups = small_groups.repartition(*keys).distinct()
    for scan in scans:
        small_groups = scan.start(small_groups).withColumns(scan.over(keys, order))
    if not large_key_count:
        return small_groups

    large_groups = lookup(df, large_keys, keys, "left_semi", match_nulls=True)
    range_partitioned = (
        large_groups.distinct() if distinct else large_groups
    ).repartitionByRange(*keys, *order)
    # Materialize, since re-evaluating could sample different range boundaries.
    large_groups = materialize(
        range_partitioned.withColumn("_range", spark_partition_id())
    )
    for scan in scans:
        large_groups = scan_in_sections(
            large_groups, scan, keys=keys, order=order, section=col("_range")
        )
    return small_groups.unionByName(large_groups.drop("_range"))


def scan_in_sections(
    df: DataFrame,
    scan: WindowScan,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    section: Column,
) -> DataFrame:
    """Apply ``scan`` to each group of ``keys`` sorted by ``order``, without moving a whole group to one task.

    ``section`` must be non-decreasing in ``order``. It splits each group into sections that are
    sorted independently. Only one summary row per section is shuffled by group, to carry values
    across section boundaries. ``df`` is read twice.
    """
    sections = scan.start(df).withColumn(_SECTION_COLUMN, section)
    # Joining and windowing on the same struct needs only one shuffle, and lets null keys match.
    joined = sections.withColumn("_piece", struct(*keys, _SECTION_COLUMN)).join(
        _compute_carry_over(sections, scan, keys, order), "_piece"
    )

    def apply_carry_over(name: str, local_value: Column) -> Column:
        carry_over = col("_carried")[name]
        return (
            local_value + carry_over
            if name in scan.running
            else coalesce(local_value, carry_over)
        ).alias(name)

    return joined.select(
        *df.columns,
        *(apply_carry_over(*entry) for entry in scan.over(["_piece"], order).items()),
    )


def _compute_carry_over(
    sections: DataFrame, scan: WindowScan, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each section's key ``_piece`` and a ``_carried`` struct of values from its group's other sections."""

    def get_sort_key(column: str) -> Column:
        return when(col(column).isNotNull(), struct(*order))

    summaries = sections.groupBy(*keys, _SECTION_COLUMN).agg(
        *(max_by(name, get_sort_key(name)).alias(name) for name in scan.previous),
        *(min_by(name, get_sort_key(name)).alias(name) for name in scan.following),
        *(F.sum(name).alias(name) for name in scan.running),
    )
    carry_over_cols = scan.over(keys, [_SECTION_COLUMN])
    carry_over_cols |= {
        name: carry_over_cols[name] - col(name) for name in scan.running
    }
    carry_over = struct(*(value.alias(name) for name, value in carry_over_cols.items()))
    return summaries.select(
        struct(*keys, _SECTION_COLUMN).alias("_piece"), carry_over.alias("_carried")
    )
