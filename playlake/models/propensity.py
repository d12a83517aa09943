"""Propensity models for listener churn and free-to-paid upgrades.

Both are logistic regressions on the same features from each listener's last four weeks. A fifth of the
listeners is held out of training for evaluation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    concat,
    count_if,
    exp,
    floor,
    lit,
    log,
    log1p,
    transform,
    when,
)

from playlake.functions.calendar import DAY_MS, midnight_ms
from playlake.functions.events import (
    ADVERT,
    CLOSE_ACCOUNT,
    SUBMIT_UPGRADE,
    VIEW_UPGRADE,
    is_paid,
    is_play,
)
from playlake.operators.joins import filter_non_null
from playlake.sources.scratch import materialize_with_metrics

HISTORY_DAYS = 28
OUTCOME_DAYS = 14
HOLDOUT_MODULUS = 5
REGULARIZATION = 0.02

# Pages whose visits signal a listener's intent.
FEATURE_PAGES = (
    ADVERT,
    VIEW_UPGRADE,
    SUBMIT_UPGRADE,
    CLOSE_ACCOUNT,
    "Downgrade",
    "Submit Downgrade",
    "Like",
    "Dislike",
    "Add to Playlist",
    "Error",
)


@dataclass(frozen=True)
class Predictions:
    """Each listener's label and predicted probability. The AUC is None unless the holdout set has both classes."""

    listeners: DataFrame
    held_out_auc: float | None


def churn(events: DataFrame, cutoff: dt.date) -> Predictions:
    """Predict which listeners with plays in the four weeks before ``cutoff`` will have none in the next two."""
    return _fit_and_predict(
        build_listener_features(events, cutoff), "churned", ~col("plays_later")
    )


def upgrade(events: DataFrame, cutoff: dt.date) -> Predictions:
    """Predict upgrades within two weeks of ``cutoff`` for listeners with only free plays in the previous four."""
    free_listeners = build_listener_features(events, cutoff).where(
        col("paid_plays") == 0
    )
    return _fit_and_predict(free_listeners, "upgraded", col("upgrades_later"))


def build_listener_features(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build one row per recent listener, with ``features`` from before ``cutoff`` and outcomes from then on."""
    cutoff_ms = midnight_ms(cutoff)
    ts = col("ts")
    start_ms = cutoff_ms - HISTORY_DAYS * DAY_MS
    end_ms = cutoff_ms + OUTCOME_DAYS * DAY_MS
    period_events = filter_non_null(events, "userId").where(
        (ts >= start_ms) & (ts < end_ms)
    )
    before_cutoff = ts < cutoff_ms
    is_past_play = (ts < cutoff_ms) & is_play()
    days_ago = floor((cutoff_ms - 1 - ts) / DAY_MS).cast("int")
    listener_stats = period_events.groupBy("userId").agg(
        count_if(is_past_play).alias("plays"),
        count_if(is_past_play & is_paid()).alias("paid_plays"),
        F.min(when(is_past_play, days_ago)).alias("idle_days"),
        F.max(when(is_past_play, days_ago + 1)).alias("known_days"),
        bit_or(when(is_past_play, F.pow(2, days_ago).cast("long"))).alias("day_mask"),
        array(
            *(count_if(before_cutoff & (col("page") == page)) for page in FEATURE_PAGES)
        ).alias("visits"),
        (count_if(~before_cutoff & is_play()) > 0).alias("plays_later"),
        (count_if(~before_cutoff & (col("page") == SUBMIT_UPGRADE)) > 0).alias(
            "upgrades_later"
        ),
    )
    return listener_stats.where(col("plays") > 0).withColumn(
        "features", _build_feature_array()
    )


def _build_feature_array() -> Column:
    plays = col("plays")
    idle_days = col("idle_days")
    active_days = bit_count("day_mask")
    activity_rate = active_days / (col("known_days") - idle_days + 7)
    activity_features = array(
        log(plays),
        col("paid_plays") / plays,
        log(active_days),
        log("known_days"),
        idle_days,
        log1p(idle_days),
        log1p(idle_days * activity_rate),
        *(
            log1p(bit_count(col("day_mask").bitwiseAND(0x7F << day)))
            for day in range(0, HISTORY_DAYS, 7)
        ),
    )
    visit_counts = transform("visits", lambda visits: log1p(visits))
    visit_rates = transform("visits", lambda visits: visits / (plays + 20))
    return concat(activity_features, visit_counts, visit_rates)


def _fit_and_predict(
    listener_features: DataFrame, label_name: str, label_expr: Column
) -> Predictions:
    is_held_out = col("held_out")
    label = col("label")
    examples, positive_rates = materialize_with_metrics(
        listener_features.select(
            "userId",
            label_expr.cast("double").alias("label"),
            (col("userId") % HOLDOUT_MODULUS == 0).alias("held_out"),
            "features",
        ),
        training=avg(when(~is_held_out, label)),
        held_out=avg(when(is_held_out, label)),
    )
    if _has_both_classes(positive_rates["training"]):
        probability = _fit_probability_expr(examples.where(~is_held_out))
    else:
        probability = lit(
            0.5 if positive_rates["training"] is None else positive_rates["training"]
        )
    scored = examples.withColumn("probability", probability)

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(scored.where(is_held_out))
        if _has_both_classes(positive_rates["held_out"])
        else None
    )
    return Predictions(
        scored.select(
            "userId", (label == 1).alias(label_name), "held_out", "probability"
        ),
        auc,
    )


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression over ``features``, so executors need no model object."""
    vectors = training.withColumn("features", array_to_vector(col("features")))
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1
