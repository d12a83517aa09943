"""Small-file compaction for partitions fragmented by incremental loads."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pmod, xxhash64

from playlake.errors import VerificationError
from playlake.operators.partitioning import get_shuffle_partitions
from playlake.schemas import FACT_SONGPLAYS, Table
from playlake.session import create_local_df
from playlake.sources.changes import changing
from playlake.sources.lake import Lake
from playlake.sources.parquet import partition_path

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class CompactionResult:
    """File counts per partition folder before compaction, and the folders that were rewritten."""

    files_before: dict[str, int]
    rewritten: list[str]


def compact(
    lake: Lake, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite each partition that has more files than needed at the target file size.

    A partition smaller than ``target_bytes`` is compacted to one file. Staged row counts are verified before
    the old files are removed, and the table's next writer completes an interrupted compaction.
    """
    if target_bytes < 1:
        raise ValueError(f"target_bytes must be positive, got {target_bytes}")
    with changing(lake, table) as change:
        partitions = get_partition_sizes(lake, table).collect()
        target_files = {
            partition.folder: math.ceil(partition.bytes / target_bytes)
            for partition in partitions
        }
        fragmented_row_counts = {
            partition.folder: partition.rows
            for partition in partitions
            if partition.files > target_files[partition.folder]
        }
        if fragmented_row_counts:
            repartitioned = _one_task_per_file(
                lake,
                table,
                {folder: target_files[folder] for folder in fragmented_row_counts},
            )
            change.rewrite(table, repartitioned, fragmented_row_counts, resize=False)
            staged_row_counts = (
                change.staged(table).groupBy(partition_path(lake.layout(table))).count()
            )
            if dict(staged_row_counts.collect()) != fragmented_row_counts:
                raise VerificationError(
                    f"{table.name}: the compacted partitions differ in size from the stored ones"
                )
    return CompactionResult(
        {partition.folder: partition.files for partition in partitions},
        sorted(fragmented_row_counts),
    )


def compact_fact(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the fact table and return row, session, song and before/after file counts per partition."""
    files_before = compact(lake, FACT_SONGPLAYS, target_bytes).files_before
    partition_cols = lake.layout(FACT_SONGPLAYS)
    stats_before = create_local_df(
        lake.spark, list(files_before.items()), "folder string, files_before long"
    )
    partitions = lake.read(FACT_SONGPLAYS).groupBy(*partition_cols)
    stats_after = partitions.agg(
        count("*").alias("row_count"),
        count_distinct("sessionId").alias("sessions"),
        count_distinct("song_id").alias("songs"),
        count_distinct("_metadata.file_name").alias("files_after"),
    )
    report = stats_after.withColumn("folder", partition_path(partition_cols)).join(
        stats_before, "folder"
    )
    return report.select(
        *partition_cols, "row_count", "sessions", "songs", "files_before", "files_after"
    )


def get_partition_sizes(lake: Lake, table: Table) -> DataFrame:
    """Return ``rows``, ``files`` and ``bytes`` for each non-empty partition ``folder`` without decoding rows."""
    partition_cols = lake.layout(table)
    file_stats = (
        lake.read(table)
        .groupBy(*partition_cols, "_metadata.file_name", "_metadata.file_size")
        .count()
    )
    return file_stats.groupBy(partition_path(partition_cols).alias("folder")).agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def _one_task_per_file(
    lake: Lake, table: Table, files_wanted: dict[str, int]
) -> DataFrame:
    """Repartition the folders' rows evenly so that each output file in a folder is written by a separate task.

    Rows are hashed by source file name and row index, which spreads duplicates and is deterministic on retry.
    """
    file_ranges, total_files = [], 0
    for folder, num_files in files_wanted.items():
        file_ranges.append((folder, total_files, num_files))
        total_files += num_files
    df = lake.read_folders(table, files_wanted).select(
        "*",
        partition_path(lake.layout(table)).alias("_folder"),
        xxhash64("_metadata.file_name", "_metadata.row_index").alias("_origin"),
    )
    with_file_ranges = df.join(
        create_local_df(
            lake.spark, file_ranges, "_folder string, _first_file int, _files int"
        ),
        "_folder",
    )
    num_tasks = min(
        total_files, max(get_shuffle_partitions(df), *files_wanted.values())
    )
    return with_file_ranges.repartitionById(
        num_tasks,
        ((col("_first_file") + pmod("_origin", "_files")) % num_tasks).cast("int"),
    )
