"""Detect anomalies in hourly event volume, which indicate a missing or duplicated log delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    median,
    sequence,
    sqrt,
    timestamp_millis,
    when,
)

from playlake.functions.calendar import HOUR_MS, midnight_ms, period_index
from playlake.functions.digests import row_digest

UNJUDGED = "unjudged"
MISSING = "missing"
LOW = "low"
USUAL = "usual"
HIGH = "high"
DOUBLED = "doubled"
HOURS_PER_WEEK = 7 * 24
# An hour is flagged as doubled when its duplicate rows reach both this fraction and this count.
REPEATED_SHARE, LEAST_REPEATS = 0.25, 5

# Ratio of the standard deviation to the median absolute deviation (MAD) for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
# Noise floor for any real log: the standard deviation of the difference between square roots of two Poisson counts.
_MIN_SPREAD = 0.7
# Counts are bounded below by zero, so only this fraction of the tolerance applies to an empty hour.
_EMPTY_SHARE = 0.75
_EVENT_KEYS = ("startTs", "sessionId", "itemInSession", "userId", "page")


def check_hourly_volume(
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    *,
    weeks: int = 4,
    tolerance: float = 3.5,
) -> DataFrame:
    """Return ``(hour_start, events, repeats, usual_events, deviation, verdict)`` per hour from ``first`` to ``last``.

    An hour's baseline is the median count for the same hour of the week over ``weeks`` weeks on either side,
    using only non-empty hours in the date range; with no baseline it is ``unjudged``. Events cluster in sessions,
    so noise is estimated from the data: ``deviation`` is the residual from the baseline on a square-root scale,
    divided by the range's MAD-based spread. Beyond ``tolerance`` an hour is ``low``, ``high`` or, if it has no
    events, ``missing``. An hour with many duplicate rows is ``doubled`` regardless of volume.
    Rows outside the date range are ignored.
    """
    if weeks < 1 or tolerance <= 0 or last < first:
        raise ValueError(
            "weeks must be at least 1, tolerance positive, and last no earlier than first"
        )
    start = midnight_ms(first) // HOUR_MS
    stop = midnight_ms(last) // HOUR_MS + 24
    hour = col("hour")
    count = col("events")
    baseline = col("usual_events")
    offset = col("offset")

    hashed = events.select(
        period_index("startTs", HOUR_MS).alias("hour"),
        row_digest(_EVENT_KEYS).alias("event"),
    )
    hourly = hashed.where(hour.between(start, stop - 1)).groupBy("hour")
    hourly = hourly.agg(
        F.count("*").alias("events"),
        (F.count("*") - count_distinct("event")).alias("repeats"),
    )
    # Replicate each count to the same hour of neighboring weeks. The time spine fills in hours with no events.
    exploded = hourly.withColumn("offset", explode(sequence(lit(-weeks), lit(weeks))))
    time_spine = events.sparkSession.range(start, stop, numPartitions=1).select(
        "id", lit(0), lit(0), lit(0)
    )
    with_baseline = (
        exploded.union(time_spine)
        .groupBy((hour + offset * HOURS_PER_WEEK).alias("hour"))
        .agg(
            F.sum(when(offset == 0, count)).alias("events"),
            F.sum(when(offset == 0, col("repeats"))).alias("repeats"),
            median(when(offset != 0, count)).alias("usual_events"),
        )
    )

    # The unpartitioned window runs in a single task, but there is only one row per hour.
    residual = sqrt(count) - sqrt(baseline)
    spread = greatest(
        _MAD_SCALE_FACTOR * median(F.abs(residual)).over(Window.partitionBy()),
        lit(_MIN_SPREAD),
    )
    deviation = col("deviation")
    verdict = (
        when(
            col("repeats") >= greatest(REPEATED_SHARE * count, lit(LEAST_REPEATS)),
            DOUBLED,
        )
        .when(baseline.isNull(), UNJUDGED)
        .when((count == 0) & (deviation < -_EMPTY_SHARE * tolerance), MISSING)
        .when(F.abs(deviation) <= tolerance, USUAL)
        .when(deviation < 0, LOW)
        .otherwise(HIGH)
    )
    scored = with_baseline.where(hour.between(start, stop - 1)).withColumn(
        "deviation", residual / spread
    )
    hour_start = timestamp_millis(hour * HOUR_MS).alias("hour_start")
    return scored.select(
        hour_start, count, "repeats", baseline, deviation, verdict.alias("verdict")
    )
