"""Write-ahead journal for committing staged table changes without losing or duplicating rows after a crash.

Parquet directories are not transactional, so a change is first written in full to a staging directory,
then recorded in a manifest, and only then applied. Applying is idempotent, so the next writer to those
tables can roll forward any commit that an interrupted run left incomplete::

    _changes/staged/change-<id>/<table>/...          new data files, partitioned like the table
    _changes/staged/change-<id>/manifest.json        commit point: the change will be applied
    _changes/staged/change-<id>/<table>.overwritten  marker: the table's stale rows have been removed
    _changes/applied/<name>                          marker: the change has been applied

Spark overwrites each stale partition with a copy of one of its staged files, and truncates a table that
is being fully replaced. All other files are moved, so a large rewrite writes its rows only once. A run
deletes only its own staging directories. Those left by earlier runs are marked as applied and listed by
``leftovers`` for an operator to delete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from playlake.operators.partitioning import get_shuffle_partitions
from playlake.schemas import Table
from playlake.session import map_concurrently, create_local_df
from playlake.sources.files import FileSystem
from playlake.sources.parquet import read_table
from playlake.sources.tuning import tune_timestamp_writes

logger = logging.getLogger(__name__)

MAX_CONCURRENT_MOVES = 8
_MANIFEST = "manifest.json"


class Journal:
    """Transaction log of staged and applied changes to the lake at ``lake_root``."""

    def __init__(self, spark: SparkSession, files: FileSystem, lake_root: str):
        self._spark = spark
        self._files = files
        self._lake_root = lake_root
        self._staged = f"{lake_root}/_changes/staged"
        self._applied = f"{lake_root}/_changes/applied"

    def is_applied(self, name: str) -> bool:
        return self._files.exists(f"{self._applied}/{name}")

    @contextmanager
    def staging(self, tables: Sequence[Table]) -> Iterator[str]:
        """Recover pending commits to ``tables``, then yield a new staging directory, deleted if the block raises."""
        self.recover(tables)
        staging_dir = self._files.new_folder(self._staged, "change")
        try:
            yield staging_dir
        except Exception:
            self._files.discard(staging_dir)
            raise

    def commit(
        self,
        staging_dir: str,
        name: str,
        stale_partitions: Mapping[Table, Sequence[str]],
    ) -> None:
        """Commit and apply the staged change. ``stale_partitions`` maps each table to the partitions to overwrite."""
        entries = [
            {
                "name": table.name,
                "schema": table.schema.jsonValue(),
                "layout": table.partition_by,
                "copies": {
                    folder: self._first_file(f"{staging_dir}/{table.name}/{folder}")
                    for folder in folders
                },
            }
            for table, folders in stale_partitions.items()
        ]
        self._publish(staging_dir, {"name": name, "tables": entries})

    def commit_whole(self, staging_dir: str, tables: Sequence[Table]) -> None:
        """Commit and apply a full overwrite of ``tables``, regardless of their current partitioning."""
        entries = [{"name": table.name, "whole": True} for table in tables]
        self._publish(
            staging_dir, {"name": staging_dir.rpartition("/")[2], "tables": entries}
        )

    def recover(self, tables: Sequence[Table]) -> None:
        """Roll forward interrupted commits that affect any of ``tables``."""
        table_names = {table.name for table in tables}
        for staging_dir, manifest in self._unfinished().items():
            if any(entry["name"] in table_names for entry in manifest["tables"]):
                self._apply(staging_dir, manifest)
                logger.warning("finished the interrupted change in %s", staging_dir)
                if self._files.owns(staging_dir):
                    self._files.discard(staging_dir)

    def unfinished_tables(self) -> set[str]:
        """Return the names of tables that may be inconsistent because a commit is in progress or was interrupted."""
        return {
            entry["name"]
            for manifest in self._unfinished().values()
            for entry in manifest["tables"]
        }

    def leftovers(self) -> list[str]:
        """List the staging directories that no pending commit needs. Safe to delete only while no job is writing."""
        staging_dirs = {
            f"{self._staged}/{name}" for name in self._files.glob(self._staged, "*")
        }
        return sorted(staging_dirs - set(self._unfinished()))

    def _publish(self, staging_dir: str, manifest: dict) -> None:
        self._files.create_json(f"{staging_dir}/{_MANIFEST}", manifest)
        self._apply(staging_dir, manifest)
        self._files.discard(staging_dir)

    def _unfinished(self) -> dict[str, dict]:
        manifest_paths = self._files.glob(self._staged, f"*/{_MANIFEST}")
        staging_dirs = [
            f"{self._staged}/{path.partition('/')[0]}" for path in manifest_paths
        ]
        # A concurrent writer to another table may finish and delete its staging directory at any time.
        manifests = {
            path: self._files.read_json(f"{path}/{_MANIFEST}") for path in staging_dirs
        }
        return {
            path: commit
            for path, commit in manifests.items()
            if commit and not self.is_applied(commit["name"])
        }

    def _first_file(self, folder: str) -> str | None:
        return min(self._files.glob(folder, "*.parquet"), default=None)

    def _apply(self, staging_dir: str, manifest: dict) -> None:
        def apply_entry(entry: dict) -> None:
            source = f"{staging_dir}/{entry['name']}"
            target = f"{self._lake_root}/{entry['name']}"
            if entry.get("whole"):
                self._once(source, lambda: self._empty_table(target))
                self._files.move_data_files(source, target, pattern="{*=*,*.parquet}")
                return
            table = Table(
                entry["name"],
                StructType.fromJson(entry["schema"]),
                tuple(entry["layout"]),
            )
            if entry["copies"]:
                self._once(
                    source,
                    lambda: self._overwrite_folders(
                        table, source, target, entry["copies"]
                    ),
                )
            self._move_files(table, source, target, entry["copies"])

        map_concurrently(self._spark, apply_entry, manifest["tables"])
        self._files.create_json(
            f"{self._applied}/{manifest['name']}",
            [entry["name"] for entry in manifest["tables"]],
        )

    def _once(self, source: str, overwrite: Callable[[], None]) -> None:
        """Run ``overwrite`` unless its marker exists. Rerunning it would delete files that were already moved."""
        if not self._files.exists(f"{source}.overwritten"):
            overwrite()
            self._files.create_json(f"{source}.overwritten", True)

    def _empty_table(self, target: str) -> None:
        if self._files.exists(target):
            # A partitioned write of an empty DataFrame produces no data files.
            writer = create_local_df(
                self._spark, [], "value int, part int"
            ).write.partitionBy("part")
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                target
            )

    def _overwrite_folders(
        self, table: Table, source: str, target: str, copies: Mapping[str, str | None]
    ) -> None:
        """Overwrite each partition with a copy of the staged file named in ``copies``, or truncate it if None."""
        partition_cols = table.partition_by
        if files := [f"{folder}/{name}" for folder, name in copies.items() if name]:
            df = read_table(self._spark, table, source, files)
            num_tasks = min(len(files), get_shuffle_partitions(df))
            repartitioned_df = (
                df.repartition(num_tasks, *partition_cols)
                if num_tasks > 1
                else df.coalesce(1)
            )
            writer = repartitioned_df.write.partitionBy(*partition_cols).mode(
                "overwrite"
            )
            with tune_timestamp_writes(self._spark):
                writer.option("partitionOverwriteMode", "dynamic").parquet(target)

        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        if to_truncate := [
            f"{target}/{folder}" for folder, name in copies.items() if not name
        ]:
            empty_df = create_local_df(self._spark, [], table.schema).drop(
                *partition_cols
            )
            map_concurrently(
                self._spark,
                lambda folder: empty_df.write.mode("overwrite").parquet(folder),
                to_truncate,
            )

    def _move_files(
        self, table: Table, source: str, target: str, copies: Mapping[str, str | None]
    ) -> None:
        def move_partition(folder: str) -> None:
            self._files.move_data_files(
                f"{source}/{folder}", f"{target}/{folder}", leaving=copies.get(folder)
            )

        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    move_partition,
                    self._files.partition_folders(source, table.partition_by),
                )
            )
