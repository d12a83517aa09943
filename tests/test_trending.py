"""Test trending chart ranking when there are too many titles for a fixed number of tasks."""

from pyspark.sql.functions import spark_partition_id

from playlake.operators.ranking import top_per_group
from playlake.streaming import trending
from tests.rows import values


def test_ranking_bounds_rows_per_task(spark, monkeypatch):
    task_sizes = []

    def spy_top_per_group(totals, *args):
        task_sizes.extend(values(totals.groupBy(spark_partition_id()).count(), "count"))
        return top_per_group(totals, *args)

    monkeypatch.setattr(trending, "COUNTS_PER_TASK", 1_000, raising=False)
    monkeypatch.setattr(trending, "top_per_group", spy_top_per_group)
    slot_counts = spark.range(10_000).selectExpr(
        "timestamp_millis(30) AS slot", "string(id) AS song", "id AS plays"
    )
    window_starts = [0, 10, 20, 30]
    chart = trending._TrendingRanker(length_ms=40, step_ms=10, size=2).ranked(
        slot_counts, window_starts
    )
    expected = [
        (start, rank, str(10_000 - rank)) for start in window_starts for rank in (1, 2)
    ]
    assert values(chart, "start", "rank", "song") == expected
    assert max(task_sizes) < 1_500
