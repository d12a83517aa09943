"""Extract a small, referentially consistent sample of the staging data for running jobs locally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from playlake.functions.events import is_play, user_id
from playlake.operators.joins import lookup
from playlake.plans import star
from playlake.schemas import LOG_DATA, SONG_DATA, Dataset


def sample_users(log: DataFrame, share: float, seed: int) -> DataFrame:
    """Return all log rows for a sampled ``share`` of users. Sampling depends only on the user id and ``seed``."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    parsed_user_id = user_id(col("userId"))
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed).cast("long"), parsed_user_id), 11)
        / 2.0**53
    )
    return log.where(parsed_user_id.isNotNull() & (normalized_hash < share))


def write_extract(
    songs: DataFrame,
    log: DataFrame,
    staging_root: str,
    *,
    share: float = 0.1,
    seed: int = 0,
) -> None:
    """Write the sampled users' events and the catalog records they reference to a staging area.

    Raises an error rather than overwriting an existing dataset under ``staging_root``.
    """
    events = sample_users(log, share, seed)
    titles = events.select(col("song").alias("title")).distinct()
    _write_dataset(events, staging_root, LOG_DATA)
    _write_dataset(lookup(songs, titles, "title", "left_semi"), staging_root, SONG_DATA)


def _write_dataset(df: DataFrame, staging_root: str, dataset: Dataset) -> None:
    """Write JSON Lines at the dataset's expected directory depth so that both scan modes discover the files."""
    partition_cols = {f"level_{level}": lit(0) for level in range(dataset.depth)}
    partitioned = df.hint("rebalance").withColumns(partition_cols)
    partitioned.write.partitionBy(*partition_cols).json(
        f"{staging_root}/{dataset.name}"
    )


def count_rows_by_user(songs: DataFrame, log: DataFrame) -> DataFrame:
    """Count ``events``, ``plays`` and ``fact_rows`` per user. An extract must preserve these counts."""
    grouped_events = star.parse_events(log).groupBy("userId", "song")
    counts = grouped_events.agg(
        count("*").alias("events"), count_if(is_play()).alias("plays")
    )
    matched = lookup(counts, star.count_records_by_title(songs), "song", "left").fillna(
        {"records": 0}
    )
    return matched.groupBy("userId").agg(
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        F.sum(col("plays") * col("records")).alias("fact_rows"),
    )
