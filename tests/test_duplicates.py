"""Tests for deduplicating an event log that is too large for a fixed number of tasks."""

from pyspark.sql.functions import spark_partition_id

from playlake.quality import duplicates
from tests.rows import get_executed_plan, values


def test_deduplication_aggregates_after_single_shuffle_with_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 500, raising=False)
    columns = [
        "id div 20 AS sessionId",
        "id % 10 AS itemInSession",
        "1D AS length",
        "id AS ts",
    ]
    log_df = spark.range(20_000).selectExpr(*columns)
    deduplicated_df = duplicates.deduplicate_events(log_df)
    assert values(deduplicated_df, "ts", "copies") == [
        (ts, 2) for ts in range(20_000) if ts % 20 < 10
    ]
    assert (
        max(values(deduplicated_df.groupBy(spark_partition_id()).count(), "count"))
        < 500
    )

    _, pre_shuffle_plan = (
        get_executed_plan(deduplicated_df)
        .partition("Initial Plan")[0]
        .split("Exchange")
    )
    assert "Aggregate" not in pre_shuffle_plan
