"""Fault injection helpers that crash a job at critical points of a table commit."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest

from playlake.schemas import Table
from playlake.sources.files import FileSystem
from playlake.sources.journal import Journal

CRASH_POINTS = (
    "before_recording",
    "before_applying",
    "while_applying",
    "before_marking_applied",
)
# Only commits that rewrite existing rows reach these crash points.
REWRITE_CRASH_POINTS = ("while_overwriting", "before_marking_overwritten")

_MARKER_FILES = {
    "before_recording": "manifest.json",
    "before_marking_overwritten": ".overwritten",
    "before_marking_applied": "/applied/",
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped(moment: str) -> Iterator[None]:
    """Inject a crash at ``moment`` in the block's first table commit and assert that it is raised."""
    original_create_json = FileSystem.create_json

    def crash_before_marker_write(fs: FileSystem, path: str, value: object) -> None:
        if _MARKER_FILES[moment] in path:
            raise SimulatedCrash(moment)
        original_create_json(fs, path, value)

    def crash_immediately(*args: object) -> None:
        raise SimulatedCrash(moment)

    def crash_after_corrupting_partition(
        journal: Journal, table: Table, source: str, target: str, copies: Mapping
    ) -> None:
        for path in Path(target, min(copies)).glob("part-*.parquet"):
            path.write_bytes(b"")
        raise SimulatedCrash(moment)

    def crash_after_moving_one_file(
        journal: Journal, table: Table, source: str, target: str, copies: Mapping
    ) -> None:
        staged_files = {
            path.relative_to(source) for path in Path(source).rglob("part-*.parquet")
        }
        for path in sorted(
            staged_files
            - {
                Path(partition_dir, name)
                for partition_dir, name in copies.items()
                if name
            }
        )[:1]:
            Path(target, path).parent.mkdir(parents=True, exist_ok=True)
            Path(source, path).rename(Path(target, path))
        raise SimulatedCrash(moment)

    crash_patches = {
        "before_applying": (Journal, "_apply", crash_immediately),
        "while_overwriting": (
            Journal,
            "_overwrite_folders",
            crash_after_corrupting_partition,
        ),
        "while_applying": (Journal, "_move_files", crash_after_moving_one_file),
    }
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=moment):
        patch.setattr(
            *crash_patches.get(
                moment, (FileSystem, "create_json", crash_before_marker_write)
            )
        )
        yield
