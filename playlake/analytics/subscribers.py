"""The daily balance of paying subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, pmod, unix_millis, when

from playlake.functions.calendar import utc_date
from playlake.functions.events import CLOSE_ACCOUNT, FREE, is_paid
from playlake.operators.joins import filter_non_null

# If a user has several states at the same timestamp, the highest value takes precedence.
_FREE, _PAID, _CLOSED = _STATES = range(3)


def compute_daily_balance(events: DataFrame) -> DataFrame:
    """Compute opening and closing paid user counts, with gains and losses, for each date with events.

    A user's latest state carries forward indefinitely. Only end-of-day states are compared, and new
    users are treated as if their previous state were closed.
    """
    state = (
        when(col("page") == CLOSE_ACCOUNT, _CLOSED)
        .when(is_paid(), _PAID)
        .when(col("level") == FREE, _FREE)
    )
    # Pack timestamp and state into one integer so each task can aggregate a user's day without sorting.
    packed_state = unix_millis("startTs") * len(_STATES) + state
    state_events = filter_non_null(
        events.withColumn("stamp", packed_state), "userId", "stamp"
    )
    daily_states = state_events.groupBy(
        "userId", utc_date("startTs").alias("balance_date")
    )
    daily_states = daily_states.agg(pmod(F.max("stamp"), len(_STATES)).alias("after"))

    # Each window partition has at most one row per date.
    before, after = col("before"), col("after")
    user_window = Window.partitionBy("userId").orderBy("balance_date")
    counts = (
        daily_states.withColumn("before", lag(after, 1, _CLOSED).over(user_window))
        .groupBy("balance_date")
        .agg(
            count_if((before == _CLOSED) & (after == _PAID)).alias("new_paid"),
            count_if((before == _FREE) & (after == _PAID)).alias("upgraded"),
            count_if((before == _PAID) & (after == _FREE)).alias("downgraded"),
            count_if((before == _PAID) & (after == _CLOSED)).alias("cancelled"),
        )
    )
    net = col("new_paid") + col("upgraded") - col("downgraded") - col("cancelled")
    closing = F.sum(net).over(Window.orderBy("balance_date"))
    return counts.select(
        "balance_date",
        (closing - net).alias("opening"),
        *counts.columns[1:],
        closing.alias("closing"),
    )
