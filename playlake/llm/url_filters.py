"""Point-in-time filtering of URL captures against the blocklists and allowlists in effect at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode_outer,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    xxhash64,
    zeroifnull,
)

from playlake.llm.tables import annotate
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.sequences import WindowScan, scan_in_order
from playlake.sources.scratch import Workspace, materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Scheme and credentials are optional. Group 1 captures the host and group 2 the path.
_URL_PATTERN = (
    r"\A\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9a-f:.]++\]|[^/\\?#:\s]++)(?::\d*+)?(?=[/\\?#]|\s*+\z)([^?#\s]*+)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into validity intervals.

    Takes ``(list_name, pattern, action, listed_at)`` and returns
    ``(list_name, host, path, action, valid_from, valid_to)``.

    A pattern is a host, which also matches its subdomains, plus an optional path, which also matches its
    subpaths. A ``block`` or ``allow`` entry is valid from its timestamp (inclusive) until the next entry for
    the same list and pattern (exclusive); ``valid_to`` is null if there is none. A ``remove`` entry only
    closes the previous interval.

    Timestamp ties resolve to ``block``, then ``allow``. Entries with no host, no timestamp or an unknown
    action are ignored. A null ``list_name`` is treated as its own list.
    """
    actions = array(*map(lit, (REMOVE, ALLOW, BLOCK)))
    parsed = entries.select(
        "list_name",
        _extract_host(col("pattern")).alias("host"),
        array_join(_extract_path_segments(col("pattern")), "/").alias("path"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        nullif(array_position(actions, col("action")), lit(0))
        .cast("int")
        .alias("rank"),
    )
    keys = ["list_name", "host", "path"]
    grouped = filter_non_null(parsed, "host", "valid_from", "rank").groupBy(
        *keys, "valid_from"
    )
    deduplicated = grouped.agg(element_at(actions, F.max("rank")).alias("action"))
    intervals = scan_in_order(
        deduplicated,
        WindowScan(following={"valid_to": col("valid_from")}),
        keys=keys,
        order=["valid_from"],
    )
    return intervals.where(col("action") != REMOVE).select(
        *keys, "action", "valid_from", "valid_to"
    )


def apply_url_filters(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate ``captures`` by matching each ``url`` against the ``entries`` active at ``fetched_at``.

    Adds ``host``, ``blocked``, and the ``list_name``, ``pattern``, ``action`` and ``listed_at`` of the
    highest-priority match. The longest host takes priority, then the longest path, then ``allow`` over
    ``block``, then the first list by name. Matching ignores case, scheme, port, query, fragment and
    percent-encoding in the path.

    A capture with no parseable host or no timestamp matches nothing and is not blocked. Duplicate rows
    are preserved.
    """
    url = col("url")
    fetched_at = col("fetched_at").cast("timestamp")
    capture_key = struct(url, fetched_at.alias("fetched_at"))
    with Workspace(captures.sparkSession) as workspace:
        intervals, max_depths = workspace.store_measured(
            build_validity_intervals(
                workspace.store(
                    entries.select("list_name", "pattern", "action", "listed_at")
                )
            ),
            labels=zeroifnull(F.max(size(split("host", r"\.")))),
            segments=zeroifnull(F.max(size(split("path", "/")))),
        )
        fetches = filter_non_null(
            captures.select(capture_key.alias("capture")),
            "capture.url",
            "capture.fetched_at",
        )
        listed_patterns = broadcast_if_small(
            intervals.select("list_name", "host", "path").distinct()
        )
        matches = workspace.store(
            lookup(
                _generate_candidate_patterns(fetches, **max_depths),
                listed_patterns,
                ["host", "path"],
            )
        )
        verdicts = materialize(
            _select_highest_priority_entries(_join_as_of_fetch(matches, intervals))
        )

    def build_verdict_columns(match: Column) -> dict[str, Column]:
        entry = {
            name: match["entry"][name]
            for name in ("list_name", "pattern", "action", "listed_at")
        }
        return {
            "host": _extract_host(url),
            "blocked": entry["action"].eqNullSafe(BLOCK),
            **entry,
        }

    return annotate(captures, verdicts, capture_key, build_verdict_columns)


def _extract_host(url: Column) -> Column:
    return nullif(
        btrim(regexp_extract(lower(url), _URL_PATTERN, 1), lit(".*")), lit("")
    )


def _extract_path_segments(url: Column) -> Column:
    path = regexp_extract(lower(url), _URL_PATTERN, 2)
    decoded = lower(try_url_decode(replace(path, lit("+"), lit("%2b"))))
    return array_remove(split(coalesce(decoded, path), r"[/\\]"), "")


def _generate_candidate_patterns(
    fetches: DataFrame, labels: int, segments: int
) -> DataFrame:
    """Return ``(capture, host, path)`` for each host suffix and path prefix, up to the maximum listed depths."""
    url = col("capture.url")
    url_parts = fetches.select(
        "capture",
        split(_extract_host(url), r"\.").alias("labels"),
        _extract_path_segments(url).alias("segments"),
    )
    host_suffixes = transform(
        sequence(lit(1), least(size("labels"), lit(max(labels, 1)))),
        lambda depth: array_join(F.slice("labels", -depth, depth), "."),
    )
    path_prefixes = transform(
        sequence(lit(0), least(size("segments"), lit(segments))),
        lambda depth: array_join(F.slice("segments", 1, depth), "/"),
    )
    candidates = url_parts.select(
        "capture", host_suffixes.alias("host"), path_prefixes.alias("path")
    )
    return candidates.withColumn("host", explode_outer("host")).withColumn(
        "path", explode_outer("path")
    )


def _join_as_of_fetch(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each match to the interval active at its fetch time, dropping matches that have none.

    Both inputs are unioned into one timeline per pattern, which is range-partitioned if large. This avoids
    join fan-out between a hot host's captures and the versions of its entry.
    """
    keys = ["list_name", "host", "path"]
    interval = struct("action", "valid_from", "valid_to").alias("interval")
    interval_starts = intervals.select(
        *keys, col("valid_from").alias("time"), lit(0).alias("turn"), interval
    )
    fetches = matches.withColumns({"time": col("capture.fetched_at"), "turn": lit(1)})
    # The tiebreaker lets captures with the same timestamp be split across range partitions.
    timeline = interval_starts.unionByName(
        fetches, allowMissingColumns=True
    ).withColumn("tie", xxhash64("capture"))
    latest_interval_scan = WindowScan(previous={"latest": col("interval")})
    joined = scan_in_order(
        timeline,
        latest_interval_scan,
        keys=keys,
        order=["time", "turn", "tie"],
        distinct=True,
    )
    is_active = coalesce(
        col("time") < col("latest.valid_to"), col("latest").isNotNull()
    )
    return joined.where(col("capture").isNotNull() & is_active).select(
        "capture", *keys, "latest.*"
    )


def _select_highest_priority_entries(active_matches: DataFrame) -> DataFrame:
    entry = struct(
        (-length("host")).alias("by_host"),
        (-length("path")).alias("by_path"),
        (col("action") != ALLOW).alias("by_action"),
        "list_name",
        concat_ws("/", "host", nullif("path", lit(""))).alias("pattern"),
        "action",
        col("valid_from").alias("listed_at"),
    )
    return active_matches.groupBy("capture").agg(F.min(entry).alias("entry"))
