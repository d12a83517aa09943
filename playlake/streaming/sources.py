"""Streaming file sources for log data. Processed files are tracked in Spark's checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from playlake.schemas import LOG_DATA
from playlake.sources.json_lines import JSON_OPTIONS

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
_BATCH_SIZE_OPTIONS = {"maxBytesPerTrigger": str(256 * 1024**3)}
# By default Spark skips files modified over a week before the newest file, which can include copied files.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def get_archive_options(archive_dir: str) -> dict[str, str]:
    """Return source options that move processed files to ``archive_dir`` to keep file listings small."""
    return {"cleanSource": "archive", "sourceArchiveDir": archive_dir}


def read_parquet_log_stream(
    spark: SparkSession, path: str, **options: str
) -> DataFrame:
    """Stream raw log rows from a Parquet file or directory. ``options`` are passed to Spark's file source."""
    # The file source only monitors directories. A single-alternative glob lets it read one file as well.
    parent_dir, _, basename = path.rstrip("/").rpartition("/")
    return (
        _create_stream_reader(spark, options)
        .schema(LOG_DATA.schema)
        .parquet(f"{parent_dir or '.'}/{{{basename}}}")
    )


def read_staged_log_stream(
    spark: SparkSession, staging_root: str, **options: str
) -> DataFrame:
    """Stream raw log rows from JSON files under ``<staging_root>/log_data``, including subdirectories."""
    reader = (
        _create_stream_reader(spark, options)
        .schema(LOG_DATA.schema)
        .options(recursiveFileLookup=True, **JSON_OPTIONS)
    )
    return reader.json(f"{staging_root}/{LOG_DATA.name}")


def read_staged_line_stream(
    spark: SparkSession, staging_root: str, **options: str
) -> DataFrame:
    """Stream ``(path, line)`` rows from files under ``<staging_root>/log_data``, including subdirectories."""
    lines = _create_stream_reader(spark, options).text(
        f"{staging_root}/{LOG_DATA.name}", recursiveFileLookup=True
    )
    return lines.select(
        col("_metadata.file_path").alias("path"), col("value").alias("line")
    )


def _create_stream_reader(
    spark: SparkSession, options: dict[str, str]
) -> DataStreamReader:
    batch_size_options = {} if "maxFilesPerTrigger" in options else _BATCH_SIZE_OPTIONS
    return spark.readStream.options(
        **(_MAX_FILE_AGE_OPTIONS | batch_size_options | options)
    )
