"""UTC date and time helpers.

Spark's built-in date functions depend on the session time zone. These use epoch arithmetic instead,
so keys and partitions are identical across environments without changing any session setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    floor,
    format_string,
    lit,
    lpad,
    make_date,
    month,
    pmod,
    sequence,
    timestamp_millis,
    transform,
    trunc,
    unix_millis,
    weekday,
    when,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Epoch milliseconds of 0001-01-01 and of 10000-01-01.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS_EXCLUSIVE = 253_402_300_800_000

# Day numbers as returned by Spark's ``dayofweek``.
SUNDAY, FRIDAY, SATURDAY = 1, 6, 7


def midnight_ms(date: dt.date) -> int:
    """Return midnight UTC on ``date`` in epoch milliseconds."""
    return (date - dt.date(1970, 1, 1)).days * DAY_MS


def duration_ms(duration: dt.timedelta) -> int:
    """Convert a duration to whole milliseconds, raising ``ValueError`` if it is under 1 ms."""
    millis = duration // dt.timedelta(milliseconds=1)
    if millis <= 0:
        raise ValueError(
            f"expected a duration of at least a millisecond, got {duration}"
        )
    return millis


def valid_millis(millis: Column) -> Column:
    """Return the epoch milliseconds if they fall in the years 1 to 9999, otherwise null."""
    return when((millis >= MIN_EPOCH_MS) & (millis < MAX_EPOCH_MS_EXCLUSIVE), millis)


def to_instant(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp losslessly, or to null outside the years 1 to 9999."""
    return timestamp_millis(valid_millis(millis))


def period_index(timestamp: Column | str, period_ms: int) -> Column:
    """Return the index of the ``period_ms``-long period containing the timestamp, counted from the epoch."""
    return floor(unix_millis(timestamp) / period_ms)


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate the timestamp to the start of its ``period_ms``-long period."""
    return timestamp_millis(period_index(timestamp, period_ms) * period_ms)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def dates_spanned(millis: Column, before_ms: int, after_ms: int) -> Column:
    """Return the array of UTC dates from ``millis - before_ms`` to ``millis + after_ms``, inclusive."""
    first_day, last_day = (
        floor(bound / DAY_MS).cast("int")
        for bound in (millis - before_ms, millis + after_ms)
    )
    return transform(
        sequence(first_day, last_day), lambda day: date_from_unix_date(day)
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR_MS), lit(24)).cast("int")


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` partition columns for date-partitioned tables."""
    date = utc_date(timestamp)
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def partition_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns. Filters on it prune partitions."""
    return make_date("year", "month", "day")


def time_id(timestamp: Column | str) -> Column:
    """Return the ``yyyyMMddHHmmss`` time key. Timestamps in the same second share a key."""
    parts = date_parts(timestamp)
    minute = pmod(period_index(timestamp, MINUTE_MS), lit(60))
    second = pmod(period_index(timestamp, SECOND_MS), lit(60))
    numeric_key = parts["year"].cast("long")
    for part in (parts["month"], parts["day"], utc_hour(timestamp), minute, second):
        numeric_key = numeric_key * 100 + part
    return lpad(numeric_key.cast("string"), 14, "0")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return format_string("%04d-%02d", year(date), month(date))


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday, or null for a null date."""
    return dayofweek(date).isin(SATURDAY, SUNDAY)


def legacy_weekend(date: Column | str) -> Column:
    """Return the weekend flag used by older lakes: the string ``true`` on Fridays, otherwise ``false``."""
    return dayofweek(date).eqNullSafe(FRIDAY).cast("string")
