"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials.

    Handles only paths and small marker files; table data is always read and written by Spark.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI, as other libraries expect."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to ``folder``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(f"{folder}/{pattern}")) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def has_match(self, folder: str, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(f"{folder}/{pattern}")))

    def partition_folders(self, root: str, partition_cols: Sequence[str]) -> list[str]:
        """List the ``name=value`` partition directories under ``root``. An unpartitioned root is listed as ``""``."""
        if partition_cols:
            return self.glob(root, "/".join(f"{name}=*" for name in partition_cols))
        return [""] if self.exists(root) else []

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        try:
            stream = self._fs.open(self._path(path))
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, value: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self._rename(temp_path, path)

    def move_data_files(
        self,
        source: str,
        target: str,
        pattern: str = "*.parquet",
        leaving: str | None = None,
    ) -> None:
        """Move entries matching ``pattern`` from ``source`` to ``target``, skipping the file named ``leaving``.

        Existing files are never overwritten, and an interrupted call is safe to retry.
        """
        if not self.exists(target):
            self.ensure_folder(target.rstrip("/").rpartition("/")[0])
            self._rename(source, target)
            return
        for name in self.glob(source, pattern):
            if name != leaving and not self.exists(f"{target}/{name}"):
                self._rename(f"{source}/{name}", f"{target}/{name}")

    def ensure_folder(self, folder: str) -> None:
        if not self.exists(folder) and not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def new_folder(self, parent: str, prefix: str, *, until_exit: bool = False) -> str:
        """Create a uniquely named directory. With ``until_exit``, it is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.ensure_folder(folder)
        self._own_folders.add(folder)
        if until_exit:
            self.discard_at_exit(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a directory created by this instance's ``new_folder``. Any other path raises ``ValueError``."""
        self._fs.delete(self._own_path(folder), True)
        self._own_folders.remove(folder)

    def discard_at_exit(self, folder: str) -> None:
        """Like ``discard``, but defer the deletion until the application exits."""
        self._fs.deleteOnExit(self._own_path(folder))

    def owns(self, folder: str) -> bool:
        return folder in self._own_folders

    def _own_path(self, folder: str) -> Any:
        if not self.owns(folder):
            raise ValueError(f"{folder} was not created by this run")
        return self._path(folder)

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")
