import datetime as dt

import pytest
from pyspark.sql.functions import coalesce, col, lit

from playlake.functions.calendar import DAY_MS, HOUR_MS
from playlake.plans import star
from playlake.quality.volume import check_hourly_volume
from playlake.sources.inputs import read_input
from tests.rows import event, make_log_df, epoch_millis, values

FIRST = dt.date(2024, 12, 9)
LAST = dt.date(2025, 1, 19)


def collect_hourly_verdicts(log, first=FIRST, last=LAST):
    return dict(
        values(
            check_hourly_volume(star.parse_events(log), first, last),
            "unix_millis(hour_start)",
            "verdict",
        )
    )


def in_time_range(start_ms, length_ms=HOUR_MS):
    return coalesce(col("ts").between(start_ms, start_ms + length_ms - 1), lit(False))


@pytest.fixture(scope="module")
def log(spark, large_dir):
    return read_input(spark, large_dir, "log_data")


def test_healthy_log_raises_few_alerts_and_out_of_range_rows_are_ignored(spark, log):
    baseline = collect_hourly_verdicts(log)
    assert len(baseline) == 42 * 24 and list(baseline.values()).count(
        "usual"
    ) > 0.98 * len(baseline)
    assert (
        collect_hourly_verdicts(
            log.union(
                make_log_df(spark, event(0), event(None), *[event("2025-03-03")] * 9)
            )
        )
        == baseline
    )


def test_detects_missing_duplicated_and_high_volume_hours_and_missing_last_day(log):
    missing_hour = epoch_millis("2024-12-10 14:00")
    duplicated_hour = epoch_millis("2025-01-07 03:00")
    spike_hour = epoch_millis("2025-01-08 19:00")
    last_day = epoch_millis("2025-01-19")
    spike_dfs = [
        log.where(in_time_range(spike_hour)).withColumn(
            "sessionId", col("sessionId") + n * 10**15
        )
        for n in (1, 2)
    ]
    anomalous_log = log.where(
        ~in_time_range(missing_hour) & ~in_time_range(last_day, DAY_MS)
    ).union(log.where(in_time_range(duplicated_hour)))
    verdicts = collect_hourly_verdicts(
        anomalous_log.union(spike_dfs[0]).union(spike_dfs[1])
    )
    assert (
        verdicts[missing_hour],
        verdicts[duplicated_hour],
        verdicts[spike_hour],
    ) == ("missing", "doubled", "high")
    assert {verdicts[last_day + hour * HOUR_MS] for hour in range(24)} == {"missing"}


def test_low_volume_hours_and_one_outlier_week_raise_no_false_alerts(spark):
    counts_by_week = [[100, 3], [100, 3], [900, 3], [100, 0]]
    monday = epoch_millis("2024-12-09")
    events = [
        event(monday + week * 7 * DAY_MS + hour * HOUR_MS + offset_ms)
        for week, counts in enumerate(counts_by_week)
        for hour, count in enumerate(counts)
        for offset_ms in range(count)
    ]
    verdicts = collect_hourly_verdicts(
        make_log_df(spark, *events), last=dt.date(2024, 12, 30)
    )
    evaluated_verdicts = [
        verdict for verdict in verdicts.values() if verdict != "unjudged"
    ]
    assert (
        evaluated_verdicts == ["usual"] * 4 + ["high"] + ["usual"] * 3
        and len(verdicts) == 22 * 24
    )
