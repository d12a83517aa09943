"""Builders for small test inputs. All names, IDs and user agents are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.plans import star
from playlake.schemas import LOG_DATA, SONG_DATA
from playlake.sources.inputs import INPUT_SCHEMAS


def epoch_millis(timestamp: str) -> int:
    """Epoch milliseconds of a UTC time such as ``2025-01-03 12:00:00.250``."""
    return (
        dt.datetime.fromisoformat(timestamp) - dt.datetime(1970, 1, 1)
    ) // dt.timedelta(milliseconds=1)


def make_song(title: str | None = "Tune", **fields: object) -> dict:
    defaults = {
        "song_id": f"SO-{title}",
        "artist_id": "AR1",
        "artist_name": "Band",
        "year": 2001,
        "duration": 200.0,
    }
    return {"title": title, **defaults, **fields}


def event(at: str | int | None = "2025-01-03 12:00", **fields: object) -> dict:
    """Build a log event: a play of "Tune" by user 1, unless overridden by ``fields``."""
    defaults = {
        "page": "NextSong",
        "song": "Tune",
        "userId": "1",
        "level": "free",
        "sessionId": 1,
        "itemInSession": 0,
    }
    return {"ts": epoch_millis(at) if isinstance(at, str) else at, **defaults, **fields}


def make_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_catalog_df(spark: SparkSession, *records: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(records, SONG_DATA.schema), SONG_DATA.schema
    )


def make_log_df(spark: SparkSession, *records: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(records, LOG_DATA.schema), LOG_DATA.schema
    )


def make_plays_df(spark: SparkSession, *records: dict) -> DataFrame:
    return star.extract_plays(make_log_df(spark, *records))


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns or expressions as sorted tuples, or as scalars if only one is given. Nulls sort first."""
    rows = [tuple(row) for row in df.selectExpr(*columns or ["*"]).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_data_folder(data_dir: Path, **inputs: list[dict]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted inputs are written as empty tables."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(inputs.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_staging(root: Path, files: Mapping[str, str | list[dict]]) -> str:
    """Write each file as the given text, or as one JSON line per record."""
    for path, content in files.items():
        text = (
            content if isinstance(content, str) else "\n".join(map(json.dumps, content))
        )
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def list_data_files(directory: str) -> set[str]:
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
