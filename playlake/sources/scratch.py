"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from playlake.sources.files import FileSystem
from playlake.sources.tuning import tune_materialization, tune_timestamp_writes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Small row groups limit writer and reader memory usage, even with multi-megabyte rows.
_ROW_GROUPS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "4",
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    root = get_shared_root(spark)
    fs = FileSystem(spark, root)
    return fs.new_folder(fs.qualified(root), f"playlake-{label}", until_exit=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives the planner
    accurate size statistics, so downstream joins broadcast the result only if it is small.
    """
    return _write_and_read_back(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, "rows")
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the global aggregates observed during the write."""
    return _store_with_metrics(materialize, rows, aggregates)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, total=count(lit(1)))
    return materialized_df, metrics["total"]


class Workspace(AbstractContextManager):
    """Context manager for a job's intermediate tables, which are deleted on exit.

    The job's result must not depend on these tables, so ``materialize`` it inside the ``with`` block.
    Pass ``dictionaries=False`` to disable Parquet dictionary encoding, which speeds up writing hashes.
    """

    def __init__(self, spark: SparkSession, *, dictionaries: bool = True):
        self._spark = spark
        self._options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
        self._root = get_shared_root(spark)
        self._files = FileSystem(spark, self._root)
        self._folders: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a table that is deleted when the workspace exits."""
        path = self._files.new_folder(self._root, "playlake-step")
        try:
            materialized_df = _write_and_read_back(
                self._spark, rows, path, **self._options
            )
        except Exception:
            self._files.discard(path)
            raise
        self._folders[materialized_df] = path
        return materialized_df

    def store_measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``materialize_with_metrics``, but the table is deleted when the workspace exits."""
        return _store_with_metrics(self.store, rows, aggregates)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._files.discard(self._folders.pop(table))

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table returned by ``store`` until the application exits."""
        self._files.discard_at_exit(self._folders.pop(table))
        return table

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the table when the context exits. Intended for long-running applications.

    The table is read back through ``spark`` because a micro-batch's own session may have AQE disabled.
    """
    with Workspace(spark) as workspace:
        yield workspace.store(rows)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: Mapping[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    materialized_df = store_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, path: str, **options: str
) -> DataFrame:
    with tune_timestamp_writes(rows.sparkSession), tune_materialization(
        rows.sparkSession
    ):
        rows.write.mode("append").options(**_ROW_GROUPS, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
