"""Exact nearest-entry dictionary lookup by edit distance, without a cross join.

If an entry is split into ``k + 1`` segments, ``k`` edits must leave one segment intact and near its
original position (Li et al., "Pass-Join"). A text is therefore compared only with entries in the
buckets of its own substrings. An oversized bucket, such as when thousands of titles end in "(Live)",
is not compared directly: the shared segment is removed on both sides and the remainder is split again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from playlake.operators.joins import lookup
from playlake.operators.partitioning import get_shuffle_partitions, union_all
from playlake.sources.scratch import materialize, materialize_with_count

BUCKET_SIZE = 200


def find_nearest_entries(
    texts: DataFrame,
    dictionary: DataFrame,
    max_distance: int,
    *,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(text, label, distance)`` for each ``text`` with an entry within ``max_distance`` edits.

    ``dictionary`` has ``(entry, label)``. Ties are broken by the smallest label. An edit inserts,
    deletes or replaces one code point. ``bucket_size`` affects only performance.
    """
    if max_distance < 0:
        raise ValueError(f"max_distance must not be negative, got {max_distance}")
    entries = materialize(
        dictionary.groupBy("entry").agg(F.min("label").alias("label"))
    )
    entries = entries.withColumns(
        {"rest": col("entry"), "size": F.length("entry"), "bucket": F.length("entry")}
    )

    length = F.length("text")
    sizes = sequence(greatest(length - max_distance, lit(0)), length + max_distance)
    probes = materialize(texts.select("text").distinct()).repartition(
        get_shuffle_partitions(texts), "text"
    )
    probes = probes.withColumn("size", explode(sizes)).withColumns(
        {"rest": col("text"), "bucket": col("size")}
    )

    candidates = []
    while True:
        entries = _bucket_entries(entries, max_distance)
        probes = _bucket_probes(probes, max_distance)
        counts = entries.groupBy("bucket").count()
        oversized, oversized_count = materialize_with_count(
            counts.where(col("count") > bucket_size).select("bucket")
        )
        small_bucket_entries = lookup(entries, oversized, "bucket", "left_anti").select(
            "bucket", "entry", "label"
        )
        candidates.append(
            lookup(probes.select("bucket", "text"), small_bucket_entries, "bucket")
        )
        if not oversized_count:
            break
        probes = materialize(
            lookup(probes, oversized, "bucket", "left_semi").distinct()
        )
        entries = materialize(
            lookup(entries, probes.select("bucket").distinct(), "bucket", "left_semi")
        )

    scored = union_all(candidates).withColumn(
        "distance", levenshtein("text", "entry", max_distance)
    )
    matches = scored.where(col("distance") >= 0)
    best_matches = matches.groupBy("text").agg(
        F.min(struct("distance", "label")).alias("best")
    )
    return best_matches.select("text", "best.label", "best.distance")


def _with_segments(df: DataFrame, max_distance: int) -> DataFrame:
    """Explode a remainder of ``size`` code points into one row per segment, with ``part``, ``start`` and ``width``."""

    def get_offset(part: Column) -> Column:
        return floor(part * col("size") / (max_distance + 1)).cast("int")

    part = col("part")
    segments = df.withColumn("part", explode(sequence(lit(0), lit(max_distance))))
    return segments.withColumns(
        {"start": get_offset(part), "width": get_offset(part + 1) - get_offset(part)}
    )


def _remove_segment(start: Column) -> list[Column]:
    """Return the new ``bucket``, ``rest`` and ``size`` after removing the segment at ``start`` from ``rest``."""
    remainder, width = col("rest"), col("width")
    return [
        xxhash64("bucket", "part", substring(remainder, start + 1, width)).alias(
            "bucket"
        ),
        concat(left(remainder, start), substr(remainder, start + width + 1)).alias(
            "rest"
        ),
        (col("size") - width).alias("size"),
    ]


def _bucket_entries(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one bucket per segment of its remainder.

    A remainder too short to fill every segment can be edited away entirely. Entries that differ only
    in that remainder are then equidistant, so the bucket of an empty segment needs only the smallest label.
    """
    bucketed = _with_segments(entries, max_distance).select(
        "entry", "label", "width", *_remove_segment(col("start"))
    )
    min_entry = F.min(struct("label", "entry", "rest", "size")).alias("smallest")
    deduped = (
        bucketed.where(col("width") == 0)
        .groupBy("bucket")
        .agg(min_entry)
        .select("bucket", "smallest.*")
    )
    return bucketed.where(col("width") > 0).drop("width").unionByName(deduped)


def _bucket_probes(probes: DataFrame, max_distance: int) -> DataFrame:
    """Assign each text to the bucket of every substring that could be an entry's intact segment."""
    shifts = explode(sequence(lit(-max_distance), lit(max_distance)))
    shifted = _with_segments(probes, max_distance).withColumn("shift", shifts)
    start = col("start") + col("shift")
    part = col("part")
    edits_before = F.abs("shift")
    edits_after = F.abs(F.length("rest") - col("size") - col("shift"))

    in_bounds = (start >= 0) & (start + col("width") <= F.length("rest"))
    within_distance = edits_before + edits_after <= max_distance
    # If no segment is empty, some intact segment has at most one edit per segment on either side of it.
    within_side_limits = (edits_before <= part) & (edits_after <= max_distance - part)
    is_candidate = (
        in_bounds
        & within_distance
        & (within_side_limits | (col("size") <= max_distance))
    )
    return shifted.where(is_candidate).select("text", *_remove_segment(start))
