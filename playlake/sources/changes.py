"""Transactional appends, partition overwrites and upserts across one or more lake tables."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from playlake.operators.joins import lookup
from playlake.schemas import Table
from playlake.sources.lake import Lake
from playlake.sources.parquet import read_table, write_table


class Transaction:
    """Staged writes to one or more tables. Each table can be staged only once.

    Writes are not visible until the ``changing`` block exits, so the input DataFrames can safely
    be derived from the tables being modified.
    """

    def __init__(self, lake: Lake, staging_dir: str):
        self.lake = lake
        self.outdated: dict[Table, list[str]] = {}
        self._stage = staging_dir

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` as new files, leaving existing files untouched, and return the number of rows written."""
        return self.rewrite(table, df, ())

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str],
        *,
        resize: bool = True,
    ) -> int:
        """Overwrite the given partition directories with ``df`` and return the number of rows written.

        Rows belonging to other partitions are appended to them, and rows of erased users are dropped. Use
        ``resize=False`` to move existing data: all rows are written, keeping the caller's DataFrame partitioning.
        """
        partition_cols = self.lake.layout(table)
        stale_partitions = self.lake.stored_among(table, partitions)
        output_df = (
            self.lake.without_erased(table.conform(df)) if resize else table.conform(df)
        )
        rows_written = write_table(
            output_df, f"{self._stage}/{table.name}", partition_cols, resize=resize
        )
        if rows_written or stale_partitions:
            self.outdated[dataclasses.replace(table, partition_by=partition_cols)] = (
                stale_partitions
            )
        return rows_written

    def upsert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df`` on ``key_cols``, rewriting only the affected partitions.

        A key must always map to the same partition. ``df`` is evaluated three times.
        """
        partitions = self.lake.folders_for(table, df)
        existing_df = self.lake.read_folders(table, partitions)
        unchanged_df = lookup(
            existing_df, df.select(*key_cols), key_cols, "left_anti", match_nulls=True
        )
        self.rewrite(
            table, unchanged_df.unionByName(df.select(*table.columns)), partitions
        )

    def staged(self, table: Table) -> DataFrame:
        """Read the data staged for ``table``, so it can be validated before existing files are replaced."""
        return read_table(self.lake.spark, table, f"{self._stage}/{table.name}")


@contextmanager
def changing(
    lake: Lake, *tables: Table, name: str | None = None
) -> Iterator[Transaction]:
    """Stage changes to ``tables`` and commit them together when the block exits.

    Commits left incomplete by an interrupted run are recovered first, so read the tables inside
    the block. If the block raises, nothing is committed. ``name`` lets the caller check the journal
    later to see whether this transaction was applied.
    """
    with lake.journal.staging(tables) as staging_dir:
        transaction = Transaction(lake, staging_dir)
        yield transaction
    if transaction.outdated:
        lake.journal.commit(staging_dir, name or uuid.uuid4().hex, transaction.outdated)
    else:
        lake.files.discard(staging_dir)
