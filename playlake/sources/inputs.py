"""Readers for raw Parquet inputs. A data directory holds one ``<name>.parquet`` file or directory per input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.schemas import LOG_DATA, SONG_DATA
from playlake.sources.bundles import BUNDLE_SCHEMA

# ``*_data`` is the data delivered so far, ``*_delta`` the next incremental batch, ``*_files`` unparsed files.
INPUT_SCHEMAS = {
    "song_data": SONG_DATA.schema,
    "song_delta": SONG_DATA.schema,
    "song_files": BUNDLE_SCHEMA,
    "log_data": LOG_DATA.schema,
    "log_delta": LOG_DATA.schema,
    "log_files": BUNDLE_SCHEMA,
}
_BUNDLES = {SONG_DATA.name: "song_files", LOG_DATA.name: "log_files"}


def read_input(
    spark: SparkSession, data_dir: str, name: str, *other_names: str
) -> DataFrame:
    """Read one input, or the union of several with the same schema, without deduplicating."""
    paths = [f"{data_dir}/{input_name}.parquet" for input_name in (name, *other_names)]
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(*paths)


def read_bundles(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read the unparsed files of the given datasets as ``(path, body)`` rows."""
    return read_input(spark, data_dir, *(_BUNDLES[name] for name in datasets))
