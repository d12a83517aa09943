"""Attribute upgrades to preceding adverts, regardless of event arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from playlake.functions import calendar
from playlake.functions.events import ADVERT, SUBMIT_UPGRADE
from playlake.maintenance.incremental import filter_new_rows
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.partitioning import union_all
from playlake.operators.sequences import WindowScan, scan_in_sections
from playlake.plans import star
from playlake.schemas import DATE, INT, LONG, TIMESTAMP, Table, schema_of
from playlake.session import run_concurrently
from playlake.sources.changes import Transaction
from playlake.sources.scratch import scratch_table
from playlake.streaming.sink import StreamJob

UPGRADE_ATTRIBUTIONS = Table(
    "upgrade_attributions",
    schema_of(
        userId=INT,
        upgraded_at=TIMESTAMP,
        adverts=LONG,
        last_advert_at=TIMESTAMP,
        date=DATE,
    ),
    ("date",),
)
ADVERTS_HEARD = Table(
    "adverts_heard", schema_of(userId=INT, at=TIMESTAMP, date=DATE), ("date",)
)

_EVENT_KEYS = ("userId", "at")
# Timestamp ties sort as window start, advert, window end, so both lookback bounds are inclusive.
_OPENS, _ADVERT, _CLOSES = -1, 0, 1
# Limits skew: a five-minute bucket has at most 300,000 distinct timestamps, however active the user is.
_SECTION_MS = 5 * calendar.MINUTE_MS


def advert_upgrades(
    log: DataFrame, *, lookback: dt.timedelta = dt.timedelta(hours=1)
) -> StreamJob:
    """Build a job that counts the adverts a user heard in the ``lookback`` window before each upgrade.

    Each micro-batch recomputes the attributions for the dates its events can affect.
    """
    lookback_ms = calendar.duration_ms(lookback)
    events = filter_non_null(
        star.parse_events(log.where(col("page").isin(ADVERT, SUBMIT_UPGRADE))),
        "userId",
        "startTs",
    )
    stream = events.select(
        "page",
        "userId",
        col("startTs").alias("at"),
        calendar.utc_date("startTs").alias("date"),
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        spark = txn.lake.spark
        with scratch_table(spark, batch.distinct()) as new_events:
            run_concurrently(
                spark,
                lambda: _append_new_adverts(txn, new_events),
                lambda: _recompute_attributions(txn, new_events, lookback_ms),
            )

    return StreamJob(
        stream,
        (UPGRADE_ATTRIBUTIONS, ADVERTS_HEARD),
        merge_batch,
        parameters={"lookback_ms": lookback_ms},
    )


def _append_new_adverts(txn: Transaction, new_events: DataFrame) -> None:
    adverts = new_events.where(col("page") == ADVERT)
    txn.append(
        ADVERTS_HEARD, filter_new_rows(txn.lake, ADVERTS_HEARD, adverts, _EVENT_KEYS)
    )


def _recompute_attributions(
    txn: Transaction, new_events: DataFrame, lookback_ms: int
) -> None:
    """Rewrite the date partitions up to ``lookback_ms`` after the new events, using stored and new events."""
    lake = txn.lake

    def get_dates_in_range(df: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
        return df.select(
            explode(
                calendar.dates_spanned(unix_millis("at"), before_ms, after_ms)
            ).alias("date")
        )

    def union_new_events(stored_events: DataFrame, page: str) -> DataFrame:
        return (
            new_events.where(col("page") == page)
            .select(*_EVENT_KEYS)
            .union(stored_events)
        )

    affected_partitions = lake.folders_for(
        UPGRADE_ATTRIBUTIONS, get_dates_in_range(new_events, 0, lookback_ms)
    )
    stored_upgrades = lake.read_folders(
        UPGRADE_ATTRIBUTIONS, affected_partitions
    ).select("userId", "upgraded_at")
    upgrades = union_new_events(stored_upgrades, SUBMIT_UPGRADE).distinct()
    advert_partitions = lake.folders_for(
        ADVERTS_HEARD, get_dates_in_range(upgrades, lookback_ms, 0)
    )
    adverts = union_new_events(
        lake.read_folders(ADVERTS_HEARD, advert_partitions).select(*_EVENT_KEYS), ADVERT
    )
    txn.rewrite(
        UPGRADE_ATTRIBUTIONS,
        attribute_adverts_to_upgrades(upgrades, adverts, lookback_ms),
        affected_partitions,
    )


def attribute_adverts_to_upgrades(
    upgrades: DataFrame, adverts: DataFrame, lookback_ms: int
) -> DataFrame:
    """Count distinct adverts in each distinct upgrade's lookback window. Both inputs are ``(userId, at)`` rows.

    The count is the user's running advert total at the upgrade minus the total at the start of the
    window, which avoids a range join between upgrades and adverts.
    """
    candidate_adverts = lookup(
        adverts, upgrades.select("userId").distinct(), "userId", "left_semi"
    ).distinct()
    window_bounds = array(
        struct(
            timestamp_millis(unix_millis("at") - lookback_ms).alias("at"),
            lit(_OPENS).alias("kind"),
        ),
        struct("at", lit(_CLOSES).alias("kind")),
    )
    timeline = union_all(
        [
            candidate_adverts.select("userId", "at", lit(_ADVERT).alias("kind")),
            upgrades.select(
                "userId", col("at").alias("upgraded_at"), inline(window_bounds)
            ),
        ]
    )
    is_advert = col("kind") == _ADVERT
    advert_at = when(is_advert, col("at"))
    scan = WindowScan(
        previous={"latest_advert": advert_at},
        running={"heard_so_far": is_advert.cast("int")},
    )
    time_bucket = calendar.period_index("at", _SECTION_MS)
    running_totals = scan_in_sections(
        timeline, scan, keys=["userId"], order=["at", "kind"], section=time_bucket
    )
    bounds_by_upgrade = running_totals.where(~is_advert).groupBy(
        "userId", "upgraded_at"
    )
    advert_counts = bounds_by_upgrade.agg(
        (F.max("heard_so_far") - F.min("heard_so_far")).alias("adverts"),
        F.max("latest_advert").alias("latest_advert"),
    )
    return advert_counts.select(
        "userId",
        "upgraded_at",
        "adverts",
        when(col("adverts") > 0, col("latest_advert")).alias("last_advert_at"),
        calendar.utc_date("upgraded_at").alias("date"),
    )
