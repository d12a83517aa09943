"""A commit log that makes batch appends to a table atomic and safe to retry."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from playlake.sources.files import FileSystem


class CommitLog:
    """Track the batches committed under ``root``. Supports only one writer at a time.

    Each attempt writes to a new folder under ``data``. It becomes visible only once the marker file
    ``commits/<number>-<batch id>.json`` points to that folder, so interrupted attempts are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.data = f"{self.root}/data"
        self._markers = f"{self.root}/commits"

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return list(self._marker_names())

    def folders(self, batch_ids: list[str]) -> list[str]:
        """Return the data folder paths of the given committed batches."""
        marker_names = self._marker_names()
        return [
            f"{self.data}/{self.files.read_json(f'{self._markers}/{marker_names[batch_id]}')}"
            for batch_id in batch_ids
        ]

    @contextmanager
    def committing(self, batch_id: str) -> Iterator[str]:
        """Yield a new folder for a batch's files. Commit it on exit, or delete it if the block raises."""
        initial_batches = self.batches()
        folder = self.files.new_folder(self.data, "batch")
        try:
            yield folder
            if self.batches() != initial_batches:
                raise RuntimeError(
                    f"another writer committed to {self.root} while {batch_id!r} was being written"
                )
        except Exception:
            self.files.discard(folder)
            raise
        marker_path = f"{self._markers}/{len(initial_batches):09d}-{quote(batch_id, safe='')}.json"
        self.files.create_json(marker_path, folder.rpartition("/")[2])

    def _marker_names(self) -> dict[str, str]:
        names = self.files.glob(self._markers, "*.json")
        return {
            unquote(name.partition("-")[2].removesuffix(".json")): name
            for name in names
        }
