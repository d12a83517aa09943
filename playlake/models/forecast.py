"""Forecasts of next week's daily plays per location.

A forecast is a weighted sum of the location's historical daily counts. Small locations are noisy, and
do best with slow decay and global weekly seasonality. Large ones can use their own seasonality and
favour recent weeks. Parameters are selected by backtesting on the last week of history.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from itertools import product
from statistics import median_low

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, lit, when

from playlake.functions.calendar import DAY_MS, midnight_ms
from playlake.operators.joins import lookup, filter_non_null
from playlake.session import create_local_df
from playlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
HISTORY_DAYS = 5 * DAYS_PER_WEEK
OUTLIER_FACTOR = 1.75


@dataclass(frozen=True)
class ForecastParams:
    """Weekly decay factor (``memory``) and weight of local versus global seasonality (``own_shape``)."""

    memory: float
    own_shape: float


PARAM_GRID = [
    ForecastParams(*parameters)
    for parameters in product((1.0, 0.7, 0.4, 0.1), (0.0, 0.5, 1.0))
]


def forecast_next_week(plays: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return ``forecast`` plays per location for each of the seven days starting at ``cutoff``.

    Only the five weeks before the cutoff are used for fitting. ``actual`` and ``last_week`` are
    included for evaluation.
    """
    start_ms = midnight_ms(cutoff) - HISTORY_DAYS * DAY_MS
    ts = col("ts")
    day = col("day")
    period_plays = filter_non_null(plays, "location").where(
        (ts >= start_ms) & (ts < start_ms + (HISTORY_DAYS + DAYS_PER_WEEK) * DAY_MS)
    )
    daily_counts = materialize(
        period_plays.groupBy(
            "location", floor((ts - start_ms) / DAY_MS).cast("int").alias("day")
        ).count()
    )
    history = daily_counts.where(day < HISTORY_DAYS)
    totals_by_day = dict(history.groupBy("day").sum("count").collect())
    totals = np.array(
        [totals_by_day.get(day_index, 0) for day_index in range(HISTORY_DAYS)],
        dtype=float,
    )

    params = _select_best_params(history, totals)
    logger.info("forecasting with %s", params)
    weights = np.hstack(
        [_compute_day_weights(totals, params), np.zeros((DAYS_PER_WEEK, DAYS_PER_WEEK))]
    )

    def sum_plays_at_offset(day_offset: int) -> Column:
        return F.sum(when(day == col("ahead") + day_offset, col("count")).otherwise(0))

    grouped = _with_day_weights(daily_counts, [weights]).groupBy(
        "location", date_add(lit(cutoff), "ahead").alias("play_date")
    )
    forecasts = grouped.agg(
        sum_plays_at_offset(HISTORY_DAYS).alias("actual"),
        sum_plays_at_offset(HISTORY_DAYS - DAYS_PER_WEEK).alias("last_week"),
        F.sum(col("count") * col("weight")).alias("forecast"),
        (F.min(day) < HISTORY_DAYS).alias("has_past"),
    )
    return forecasts.where("has_past").drop("has_past")


def _select_best_params(history: DataFrame, totals: np.ndarray) -> ForecastParams:
    """Grid-search for the parameters that best predict the last week of history from the preceding weeks.

    Squared errors are normalised by each location's play count so that the largest locations don't dominate.
    """
    residual_weights = [
        np.hstack(
            [
                _compute_day_weights(totals[:-DAYS_PER_WEEK], params),
                -np.eye(DAYS_PER_WEEK),
            ]
        )
        for params in PARAM_GRID
    ]
    error = F.pow(F.sum(col("count") * col("weight")), 2) / F.sum("count")
    errors = (
        _with_day_weights(history, residual_weights)
        .groupBy("choice", "location", "ahead")
        .agg(error.alias("error"))
    )
    scores = dict(errors.groupBy("choice").sum("error").collect())
    return PARAM_GRID[min(sorted(scores), key=scores.get, default=0)]


def _with_day_weights(
    daily_counts: DataFrame, weight_matrices: list[np.ndarray]
) -> DataFrame:
    """Join each ``day`` to its ``weight`` for every forecast horizon (``ahead``) and weight matrix (``choice``)."""
    weight_rows = [
        (*index, float(weight))
        for index, weight in np.ndenumerate(np.stack(weight_matrices))
    ]
    weights = create_local_df(
        daily_counts.sparkSession,
        weight_rows,
        "choice int, ahead int, day int, weight double",
    )
    return lookup(daily_counts, weights, "day")


def _compute_day_weights(totals: np.ndarray, params: ForecastParams) -> np.ndarray:
    """Compute the weight of each historical day for each forecast day, from the global daily ``totals``."""
    totals = _mask_outlier_days(totals)
    if not totals.any():
        return np.zeros((DAYS_PER_WEEK, len(totals)))
    day = np.arange(len(totals))
    weeks_ago = len(totals) // DAYS_PER_WEEK - day // DAYS_PER_WEEK
    same_weekday = (day % DAYS_PER_WEEK == np.arange(DAYS_PER_WEEK)[:, None]) & (
        totals > 0
    )
    same_weekday[~same_weekday.any(axis=1)] = totals > 0

    local_weights = same_weekday * params.memory**weeks_ago
    local_weights = (
        local_weights
        / local_weights.sum(axis=1, keepdims=True)
        * _estimate_weekly_growth(totals) ** weeks_ago
    )
    global_forecast = local_weights @ totals
    global_weights = np.outer(
        global_forecast / global_forecast.sum(), local_weights.sum(axis=0)
    )
    return params.own_shape * local_weights + (1 - params.own_shape) * global_weights


def _mask_outlier_days(totals: np.ndarray) -> np.ndarray:
    """Zero out days far from their weekday's median, since outages and spikes are not expected to recur."""
    weeks = totals.reshape(-1, DAYS_PER_WEEK)
    medians = np.array(
        [median_low(counts[counts > 0]) if counts.any() else 0 for counts in weeks.T]
    )
    return np.where(
        (weeks * OUTLIER_FACTOR >= medians) & (weeks <= medians * OUTLIER_FACTOR),
        weeks,
        0,
    ).ravel()


def _estimate_weekly_growth(totals: np.ndarray) -> float:
    """Estimate the weekly growth factor from complete weeks, shrunk towards 1 according to its uncertainty."""
    weeks = totals.reshape(-1, DAYS_PER_WEEK)
    complete_weeks = np.flatnonzero(weeks.all(axis=1))
    if len(complete_weeks) < 4:
        return 1.0
    (slope, _), covariance = np.polyfit(
        complete_weeks, np.log(weeks[complete_weeks].sum(axis=1)), 1, cov=True
    )
    noise_threshold = 4 * covariance[0, 0]
    return (
        float(np.exp(slope - noise_threshold / slope))
        if slope**2 > noise_threshold
        else 1.0
    )
