"""A data lake of plain Parquet tables under one root, readable by any tool without a metastore."""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playlake.errors import UnfinishedChangeError, VerificationError
from playlake.functions.calendar import partition_date
from playlake.functions.events import parse_user_id
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup
from playlake.operators.partitioning import union_all
from playlake.schemas import ERASED_USERS, Table
from playlake.session import map_concurrently
from playlake.sources.files import FileSystem
from playlake.sources.journal import Journal
from playlake.sources.parquet import (
    NULL_PARTITION,
    partition_path,
    read_table,
    write_table,
)
from playlake.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class WriteReport:
    """Metrics from overwriting one table. ``rows_read_back`` is None if verification is disabled."""

    table_name: str
    rows_written: int
    rows_read_back: int | None
    partitions: int


class Lake:
    """Read and write access to the tables under ``root``. Each table supports one writer at a time.

    ``partitioned=False`` writes unpartitioned tables, and ``verify=False`` skips the read-back
    row count check when tables are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        partitioned: bool = True,
        verify: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitioned = partitioned
        self.verify = verify
        self.files = FileSystem(spark, self.root)
        self.journal = Journal(spark, self.files, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession, **options: bool) -> Lake:
        """Create an empty lake in shared scratch space that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"), **options)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        return self.files.exists(self.path(table))

    def layout(self, table: Table) -> tuple[str, ...]:
        """Return the table's current partition columns, or those it would be created with."""
        if not table.partition_by or self.files.has_match(
            self.path(table), "*.parquet"
        ):
            return ()
        if self.partitioned or self.files.has_match(self.path(table), "*=*"):
            return table.partition_by
        return ()

    def folders(self, table: Table) -> list[str]:
        """List the table's partition directories. An unpartitioned table has a single entry, ``""``."""
        return self.files.partition_folders(self.path(table), self.layout(table))

    def stored_among(self, table: Table, partitions: Collection[str]) -> list[str]:
        """Filter the given partition directories to those that exist in the table."""
        return [
            folder
            for folder in sorted(set(partitions))
            if self.files.exists(f"{self.path(table)}/{folder}")
        ]

    def folders_for(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` map to. Collects one path per partition to the driver."""
        if not self.exists(table):
            return []
        partition_cols = self.layout(table)
        partitions = (
            rows.select(*partition_cols)
            .distinct()
            .select(partition_path(partition_cols))
            .collect()
        )
        return self.stored_among(table, [folder for (folder,) in partitions])

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared types and column order, even if it is empty.

        Like all reads, this raises ``UnfinishedChangeError`` if a commit to the table is only partially applied.
        """
        self._require_whole(table)
        return read_table(self.spark, table, self.path(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet, as on a job's first run."""
        return self.read_folders(table, [""])

    def read_folders(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partition directories, skipping missing ones. No other partitions are listed or scanned."""
        self._require_whole(table)
        return read_table(
            self.spark, table, self.path(table), self.stored_among(table, partitions)
        )

    def read_dates(self, table: Table, first: dt.date, last: dt.date) -> DataFrame:
        """Read a date-partitioned table from ``first`` to ``last`` inclusive, pruning all other partitions."""
        return self.read_folders(table, self.folders_between(table, first, last)).where(
            partition_date().between(first.isoformat(), last.isoformat())
        )

    def folders_between(self, table: Table, first: dt.date, last: dt.date) -> list[str]:
        """List the existing partitions that may contain rows dated from ``first`` to ``last`` inclusive."""
        partitions = (
            folder for folder in self.folders(table) if NULL_PARTITION not in folder
        )
        return [
            folder
            for folder in partitions
            if not folder or first <= _parse_partition_date(folder) <= last
        ]

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """Filter out rows whose ``userId`` is in this lake's erased users table. Applied on every write."""
        if "userId" not in rows.columns or not self.exists(ERASED_USERS):
            return rows
        erased_users = broadcast_if_small(self.read(ERASED_USERS).toDF("_user"))
        return lookup(
            rows.withColumn("_user", parse_user_id(rows)),
            erased_users,
            "_user",
            "left_anti",
        ).drop("_user")

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> list[WriteReport]:
        """Fully overwrite tables in a single transaction, removing all their previous rows and partitions.

        The new tables are staged concurrently, and the row counts observed during the write are checked
        against the staged files. A mismatch raises ``VerificationError``. If verification or any write
        fails, the existing tables are left unchanged.
        """
        with self.journal.staging(list(table_dfs)) as staging_dir:
            reports = map_concurrently(
                self.spark,
                lambda t: self._write(staging_dir, t, table_dfs[t]),
                table_dfs,
            )
            if self.verify:
                staged_dfs = {
                    t.name: read_table(self.spark, t, f"{staging_dir}/{t.name}")
                    for t in table_dfs
                }
                staged_counts = _count_table_rows(staged_dfs)
                reports = [
                    _verify_write(report, staged_counts[report.table_name])
                    for report in reports
                ]
        self.journal.commit_whole(staging_dir, list(table_dfs))
        logger.info("replaced in %s: %s", self.root, reports)
        return reports

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.replace({table: rows})
        return self.read(table)

    def row_counts(self, tables: Sequence[Table]) -> dict[str, int]:
        """Return row counts by table name, computed from Parquet footers in a single Spark action."""
        return _count_table_rows({table.name: self.read(table) for table in tables})

    def _write(self, staging_dir: str, table: Table, rows: DataFrame) -> WriteReport:
        path = f"{staging_dir}/{table.name}"
        layout = table.partition_by if self.partitioned else ()
        count = write_table(self.without_erased(table.conform(rows)), path, layout)
        return WriteReport(
            table.name,
            count,
            None,
            len(self.files.partition_folders(path, layout)) if layout else 0,
        )

    def _require_whole(self, table: Table) -> None:
        if table.name in self.journal.unfinished_tables():
            raise UnfinishedChangeError(
                f"{self.path(table)} is being changed; if its writer has stopped, run recover"
            )


def _count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    counts = (
        df.agg(lit(name).alias("name"), F.count("*")) for name, df in tables.items()
    )
    return dict(union_all(counts).collect())


def _verify_write(report: WriteReport, rows_read: int) -> WriteReport:
    if rows_read != report.rows_written:
        raise VerificationError(
            f"{report.table_name}: wrote {report.rows_written} rows but read back {rows_read}"
        )
    return dataclasses.replace(report, rows_read_back=rows_read)


def _parse_partition_date(folder: str) -> dt.date:
    return dt.date(*(int(segment.partition("=")[2]) for segment in folder.split("/")))
