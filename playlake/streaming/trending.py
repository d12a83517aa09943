"""Streaming top-N ranking of the most played titles over a sliding window."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
)

from playlake.functions import calendar
from playlake.operators.joins import filter_non_null
from playlake.operators.partitioning import repartition_by_row_count
from playlake.operators.ranking import top_per_group
from playlake.plans import star
from playlake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, Table, schema_of
from playlake.session import run_concurrently, create_local_df
from playlake.sources.changes import Transaction
from playlake.sources.scratch import scratch_table
from playlake.streaming.sink import StreamJob

TRENDING_TITLES = Table(
    "trending_titles",
    schema_of(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        rank=INT,
        song=STRING,
        plays=LONG,
        month=DATE,
    ),
    ("month",),
)
# Play counts per title and slot. A slot is the largest time bucket that never crosses a window boundary.
TRENDING_TITLE_SLOTS = Table(
    "trending_title_slots",
    schema_of(slot=TIMESTAMP, song=STRING, plays=LONG, date=DATE),
    ("date",),
)
# Target number of count rows for each task to aggregate and rank in memory.
COUNTS_PER_TASK = 400_000


@dataclass(frozen=True)
class _TrendingRanker:
    length_ms: int
    step_ms: int
    size: int

    def windows_of_slot(self) -> Column:
        """Explode ``slot`` into one row per window containing it, with the window ``start`` in epoch milliseconds."""
        slot_ms = unix_millis("slot")
        step = lit(self.step_ms).cast("long")
        first_index = floor((slot_ms - self.length_ms) / step) + 1
        last_index = floor(slot_ms / step)
        return explode(sequence(first_index * step, last_index * step, step)).alias(
            "start"
        )

    def ranked(self, slot_counts: DataFrame, window_starts: list[int]) -> DataFrame:
        """Return the top-ranked titles for each window in ``window_starts``."""
        # Shuffle by title before exploding into windows. Popular titles cause no skew, as they have one row per slot.
        by_title = repartition_by_row_count(
            slot_counts,
            math.ceil(COUNTS_PER_TASK * self.step_ms / self.length_ms),
            "song",
        )
        windowed = by_title.select("song", "plays", self.windows_of_slot()).where(
            col("start").isin(window_starts)
        )
        totals = windowed.groupBy("start", "song").agg(F.sum("plays").alias("plays"))
        start = timestamp_millis("start")
        end = timestamp_millis(col("start") + self.length_ms)
        return top_per_group(
            totals, ["start"], [desc("plays"), "song"], self.size
        ).withColumns(
            {
                "window_start": start,
                "window_end": end,
                "month": calendar.utc_month(start),
            }
        )


def trending_titles(
    log: DataFrame,
    *,
    length: dt.timedelta = dt.timedelta(hours=24),
    step: dt.timedelta = dt.timedelta(hours=6),
    size: int = 10,
) -> StreamJob:
    """Build a job that ranks the ``size`` most played titles in windows of ``length`` that slide by ``step``.

    Each micro-batch adds its plays to the stored slot counts and re-ranks only the affected windows.
    """
    ranker = _TrendingRanker(
        calendar.duration_ms(length), calendar.duration_ms(step), size
    )
    if ranker.step_ms > ranker.length_ms:
        raise ValueError("a step longer than the window would leave plays out")
    slot_start = calendar.period_start(
        "startTs", math.gcd(ranker.length_ms, ranker.step_ms)
    )
    plays = filter_non_null(star.extract_plays(log), "song", "startTs").select(
        slot_start.alias("slot"), "song"
    )

    def merge_batch(change: Transaction, batch: DataFrame) -> None:
        spark = change.lake.spark
        counts = batch.groupBy("slot", "song").agg(count("*").alias("plays"))
        with scratch_table(
            spark, counts.withColumn("date", calendar.utc_date("slot"))
        ) as new_counts:
            run_concurrently(
                spark,
                lambda: _recompute_rankings(change, ranker, new_counts),
                lambda: _merge_slot_counts(change, new_counts),
            )

    return StreamJob(
        plays,
        (TRENDING_TITLES, TRENDING_TITLE_SLOTS),
        merge_batch,
        parameters=asdict(ranker),
    )


def _recompute_rankings(
    change: Transaction, ranker: _TrendingRanker, new_counts: DataFrame
) -> None:
    lake = change.lake
    # Safe to collect: the number of windows is bounded by the time range.
    affected_windows = new_counts.select(ranker.windows_of_slot()).distinct().collect()
    dates = explode(
        calendar.dates_spanned(col("start"), 0, ranker.length_ms - 1)
    ).alias("date")
    partitions = lake.folders_for(
        TRENDING_TITLE_SLOTS,
        create_local_df(lake.spark, affected_windows, "start long").select(dates),
    )
    slot_counts = lake.read_folders(TRENDING_TITLE_SLOTS, partitions).unionByName(
        new_counts
    )
    with scratch_table(
        lake.spark,
        ranker.ranked(slot_counts, [window.start for window in affected_windows]),
    ) as rankings:
        change.upsert(TRENDING_TITLES, rankings, ["window_start", "rank"])


def _merge_slot_counts(change: Transaction, new_counts: DataFrame) -> None:
    partitions = change.lake.folders_for(TRENDING_TITLE_SLOTS, new_counts)
    slot_counts = change.lake.read_folders(
        TRENDING_TITLE_SLOTS, partitions
    ).unionByName(new_counts)
    grouped = repartition_by_row_count(
        slot_counts, COUNTS_PER_TASK, "slot", "song"
    ).groupBy("date", "slot", "song")
    change.rewrite(
        TRENDING_TITLE_SLOTS, grouped.agg(F.sum("plays").alias("plays")), partitions
    )
