"""Quality checks on how well played titles match the catalog. Title is the fact table's only join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playlake.functions.calendar import utc_date
from playlake.functions.text import compose, fold
from playlake.operators.edit_distance import find_nearest_entries
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import get_shuffle_partitions
from playlake.plans.star import join_on_title, count_records_by_title
from playlake.session import create_local_df
from playlake.sources.scratch import materialize


def audit_title_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count, per date, the plays that the title join drops, matches once or fans out, and the resulting fact rows."""
    play_counts = plays.groupBy(utc_date("startTs").alias("play_date"), "song").count()
    joined = join_on_title(play_counts, count_records_by_title(songs), "left").fillna(
        {"records": 0}
    )
    song = col("song")
    record_count = col("records")

    def count_plays_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return joined.groupBy("play_date").agg(
        F.sum("count").alias("plays"),
        count_plays_where(song.isNull()).alias("no_song"),
        count_plays_where(song.isNotNull() & (record_count == 0)).alias("unmatched"),
        count_plays_where(record_count == 1).alias("matched_once"),
        count_plays_where(record_count > 1).alias("matched_many"),
        F.sum(col("count") * record_count).alias("fact_rows"),
    )


def fuzzy_match_missing_titles(
    plays: DataFrame, songs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each played title missing from the catalog to the closest catalog title within ``max_distance`` edits.

    Unicode normalization form, case and whitespace are ignored. A title with a close match is probably
    a misspelling; one without is a real gap in the catalog.
    """
    # Find missing titles in one aggregation. Spark would push an anti-join below it and shuffle every play.
    all_titles = plays.select("song", lit(False).alias("listed")).union(
        songs.select("title", lit(True))
    )
    titles = filter_non_null(all_titles, "song").groupBy("song")
    titles = titles.agg(F.count("*").alias("plays"), F.max("listed").alias("listed"))
    titles = materialize(titles.withColumn("text", fold(compose("song"))))

    unmatched = titles.where(~col("listed"))
    catalog_titles = titles.where("listed").select(
        col("text").alias("entry"), col("song").alias("label")
    )
    matches = lookup(
        unmatched,
        find_nearest_entries(unmatched, catalog_titles, max_distance),
        "text",
        "left",
    )
    return matches.select("song", "plays", col("label").alias("best_title"), "distance")


def find_heavy_hitter_titles(
    plays: DataFrame, threshold: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return the titles that account for at least a ``threshold`` fraction of plays and so skew title joins.

    The first pass keeps ``1 / error`` Misra-Gries counters per task, which guarantees no false negatives
    above the threshold. The second pass counts only those candidates, so the reported counts are exact
    and memory use is independent of title cardinality.
    """
    if not 1e-4 <= error < threshold <= 1:
        raise ValueError("expected 0.0001 <= error < threshold <= 1")
    titles = filter_non_null(plays, "song").select("song")
    # A single task merges all counters, so their number must scale with the cluster size, not the log size.
    candidates = (
        titles.coalesce(get_shuffle_partitions(titles))
        .stat.freqItems(["song"], error)
        .first()[0]
    )
    counts = dict(
        titles.groupBy(when(col("song").isin(candidates), col("song")))
        .count()
        .collect()
    )
    total = sum(counts.values())
    rows = [
        (song, count, total)
        for song, count in counts.items()
        if song is not None and count / total >= threshold
    ]
    return create_local_df(
        plays.sparkSession, rows, "song string, estimated_plays long, total_plays long"
    )
