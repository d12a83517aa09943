"""Bundles pack staged files into ``(path, body)`` rows to avoid the overhead of transferring many small files."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, posexplode

from playlake.operators.partitioning import repartition_if_few_splits
from playlake.schemas import DATASETS, STRING, schema_of
from playlake.sources.files import FileSystem
from playlake.sources.json_lines import lines_of

BUNDLE_SCHEMA = schema_of(path=STRING, body=STRING)
_LINES_PER_CHUNK = 256


def explode_bundle_lines(bundle: DataFrame) -> DataFrame:
    """Explode each file into one row per line, including blank lines, with the same columns as ``staged_lines``.

    A file is a single value of at most 2 GB, so it can only cause skew in a bundle with few input splits.
    In that case, lines are repartitioned across all cores before parsing.
    """
    numbered_lines = posexplode(lines_of(col("body"))).alias("position", "line")
    lines = bundle.select("path", lit(0).alias("split"), numbered_lines)
    return repartition_if_few_splits(
        lines, "path", floor(col("position") / _LINES_PER_CHUNK)
    )


def unpack_bundle(bundle: DataFrame, staging_root: str) -> int:
    """Write each bundled file to its path under ``staging_root`` and return the file count.

    Writes run on the executors and are idempotent, so task retries are safe. A path that would
    escape the root fails the job.
    """
    fs = FileSystem(bundle.sparkSession, staging_root)
    for dataset in DATASETS:
        fs.ensure_folder(f"{staging_root}/{dataset}")
    # Arrow supports the s3 scheme but not s3a.
    root_uri = re.sub("^s3a:", "s3:", fs.uri(staging_root))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = arrow_fs.FileSystem.from_uri(root_uri)
        created_folders = set()
        for batch in batches:
            for path, body in zip(batch["path"].to_pylist(), batch["body"]):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"bundled path {path!r} leaves the staging root")
                target = posixpath.join(root, path)
                folder = posixpath.dirname(target)
                if folder not in created_folders:
                    target_fs.create_dir(folder)
                    created_folders.add(folder)
                with target_fs.open_output_stream(target, compression=None) as stream:
                    stream.write(body.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = repartition_if_few_splits(bundle, "path").mapInArrow(
        write_files, "files long"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0
