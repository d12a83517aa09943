"""Common readers and setup helpers for queries on a data folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playlake.plans import star
from playlake.schemas import Table
from playlake.sources.bundles import unpack_bundle
from playlake.sources.inputs import read_bundles, read_input
from playlake.sources.lake import Lake
from playlake.sources.scratch import create_scratch_folder


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw song catalog from a data folder."""
    return read_input(spark, data_dir, "song_data")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data folder's log as typed events."""
    return star.parse_events(read_input(spark, data_dir, "log_data"))


def read_plays(
    spark: SparkSession, data_dir: str, name: str = "log_data", *extra_names: str
) -> DataFrame:
    """Read typed play events from a data folder's log, or from the named batches."""
    return star.extract_plays(read_input(spark, data_dir, name, *extra_names))


def derive_fact(spark: SparkSession, data_dir: str, *batches: str) -> DataFrame:
    """Build fact rows by joining a data folder's log, or the named log batches, to its catalog."""
    return star.build_songplay_fact(
        read_plays(spark, data_dir, *batches), read_songs(spark, data_dir)
    )


def create_temp_lake(spark: SparkSession, tables: Mapping[Table, DataFrame]) -> Lake:
    """Create a temporary lake populated with ``tables``, for jobs that operate on stored tables."""
    lake = Lake.temporary(spark, verify=False)
    lake.replace(tables)
    return lake


def unpack_staging(spark: SparkSession, data_dir: str, *datasets: str) -> str:
    """Unpack the datasets' bundled files into a temporary staging area, and return its root."""
    root = create_scratch_folder(spark, "staging")
    unpack_bundle(read_bundles(spark, data_dir, *datasets), root)
    return root
