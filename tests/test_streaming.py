"""Test the streaming jobs with out-of-order input, interruptions and restarts."""

import datetime as dt
import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from playlake.operators.broadcasts import BROADCAST_LIMIT_KEY
from playlake.schemas import FACT_SONGPLAYS, PENDING_PLAYS
from playlake.session import create_local_df
from playlake.streaming import totals
from playlake.streaming.attribution import advert_upgrades
from playlake.streaming.ingest import REJECTED_LINES, build_log_ingest_job
from playlake.streaming.sessions import listening_sessions
from playlake.streaming.sources import (
    get_archive_options,
    read_staged_line_stream,
    read_staged_log_stream,
)
from playlake.streaming.star import grow_fact, grow_time_dimension
from playlake.streaming.trending import trending_titles
from tests.rows import (
    make_catalog_df,
    list_data_files,
    event,
    epoch_millis,
    settings,
    make_song,
    values,
    write_staging,
)
from tests.stops import stopped

JOBS = {
    "stream_fact_songplays": grow_fact,
    "stream_dim_time": grow_time_dimension,
    "stream_user_upsert": totals.user_totals,
    "stream_hourly_activity": totals.hourly_activity,
    "stream_trending_titles": trending_titles,
    "stream_listening_sessions": listening_sessions,
    "stream_advert_upgrades": advert_upgrades,
}


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that stages a new event file and runs a job on the unprocessed input."""
    file_ids = count()

    def stage_and_run(job, *events, **job_params):
        root = write_staging(
            tmp_path / "staging", {f"log_data/{next(file_ids)}.json": list(events)}
        )
        return job(read_staged_log_stream(spark, root), **job_params).catch_up(lake)

    return stage_and_run


def test_each_staged_file_is_ingested_exactly_once(spark, lake, tmp_path):
    def run_ingest():
        return build_log_ingest_job(
            read_staged_line_stream(spark, str(tmp_path))
        ).catch_up(lake)

    # The malformed lines are synthetic test data.
    write_staging(
        tmp_path,
        {"log_data/2025/01/1.json": '{"song": "A", "ts": "soon"}\n\n{"song": "cu'},
    )
    with stopped("while_applying"):
        run_ingest()
    write_staging(
        tmp_path, {"log_data/2025/02/late/2.txt": 'a note\r\n{"song": "B", "ts": 5}'}
    )
    assert values(run_ingest(), "song", "ts") == [("A", None), ("B", 5)]
    files = list_data_files(lake.root)
    run_ingest()
    assert list_data_files(lake.root) == files
    rejected = values(
        lake.read(REJECTED_LINES), "substring_index(path, '/', -1)", "line"
    )
    assert rejected == [("1.json", '{"song": "cu'), ("2.txt", "a note")]


def test_new_file_with_old_modification_time_is_ingested(spark, lake, tmp_path):
    def run_ingest():
        return build_log_ingest_job(
            read_staged_line_stream(spark, str(tmp_path))
        ).catch_up(lake)

    write_staging(tmp_path, {"log_data/1.json": [event(song="A")]})
    run_ingest()
    write_staging(tmp_path, {"log_data/restored.json": [event(song="B")]})
    old_mtime = epoch_millis("2020-01-01") // 1000
    os.utime(tmp_path / "log_data/restored.json", (old_mtime, old_mtime))
    assert values(run_ingest(), "song") == ["A", "B"]


def test_job_rejects_restart_with_different_parameters(deliver):
    deliver(listening_sessions, event())
    with pytest.raises(ValueError, match="was begun with"):
        deliver(listening_sessions, event(), gap=dt.timedelta(minutes=5))


def test_late_play_merges_two_sessions_across_midnight(lake, deliver):
    initial_sessions = deliver(
        listening_sessions,
        event("2025-01-01 23:30"),
        event("2025-01-02 00:30"),
        event("2025-01-09"),
    )
    assert values(initial_sessions, "plays") == [1, 1, 1]
    unaffected_files = {
        path for path in list_data_files(lake.root) if "2025-01-09" in path
    }

    merged_sessions = deliver(
        listening_sessions, event("2025-01-02 00:00"), event("2025-01-02 01:00:00.001")
    )
    assert values(merged_sessions, "unix_millis(first_play)", "plays") == [
        (epoch_millis("2025-01-01 23:30"), 3),
        (epoch_millis("2025-01-02 01:00:00.001"), 1),
        (epoch_millis("2025-01-09"), 1),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(lake.root)


def test_late_arriving_advert_counts_in_upgrade_attribution(deliver):
    initial_attribution = deliver(
        advert_upgrades, event("2025-01-02 00:10", page="Submit Upgrade")
    )
    assert values(initial_attribution, "adverts", "last_advert_at") == [(0, None)]
    advert_times = ["2025-01-01 23:09:59.999", "2025-01-01 23:10", "2025-01-01 23:10"]
    updated_attribution = deliver(
        advert_upgrades, *(event(ts, page="Advert") for ts in advert_times)
    )
    assert values(updated_attribution, "adverts", "unix_millis(last_advert_at)") == [
        (1, epoch_millis(advert_times[1]))
    ]


def test_window_length_need_not_be_multiple_of_step(deliver):
    window_params = dict(
        length=dt.timedelta(hours=3), step=dt.timedelta(hours=2), size=1
    )
    deliver(
        trending_titles,
        event("2025-01-02 00:30", song="B"),
        event("2025-01-02 01:00", song="C"),
        **window_params,
    )
    chart = deliver(
        trending_titles,
        event("2025-01-01 23:00", song="B"),
        event("2025-01-01 23:00", song="A"),
        **window_params,
    )
    assert values(chart, "unix_millis(window_start)", "song", "plays") == [
        (epoch_millis("2025-01-01 22:00"), "B", 2),
        (epoch_millis("2025-01-02 00:00"), "B", 1),
    ]


def test_single_user_batch_writes_one_row_until_compaction_threshold(lake, deliver):
    deliver(totals.user_totals, *(event(userId=str(user)) for user in range(20)))
    files = list_data_files(lake.path(totals.USER_TOTALS))
    for _ in range(2):
        current_totals = deliver(totals.user_totals, event("2025-01-04", level="paid"))
    assert values(current_totals, "level", "plays") == [("free", 1)] * 19 + [
        ("paid", 3)
    ]
    assert (
        list_data_files(lake.path(totals.USER_TOTALS)) == files
        and lake.read(totals.RECENT_USER_TOTALS).count() == 2
    )

    deliver(totals.user_totals, *(event(userId=str(user)) for user in range(18, 22)))
    assert values(lake.read(totals.USER_TOTALS), "plays") == [1] * 19 + [2, 2, 3]
    assert lake.read(totals.RECENT_USER_TOTALS).isEmpty()


@pytest.mark.parametrize("limit", ["1000000", "-1"])
def test_batch_is_read_once_for_fact_and_pending_plays_regardless_of_catalog_size(
    spark, lake, tmp_path, limit
):
    root = write_staging(
        tmp_path,
        {"log_data/1.json": [*[event()] * 500, event(song="Late"), event(song=None)]},
    )
    lake.replace({PENDING_PLAYS: create_local_df(spark, [], PENDING_PLAYS.schema)})
    with settings(
        spark,
        {BROADCAST_LIMIT_KEY: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        query = grow_fact(
            read_staged_log_stream(spark, root),
            make_catalog_df(spark, make_song(song_id=None)),
        ).start(lake)
        query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == 502
    assert lake.read(FACT_SONGPLAYS).count() == 500 and values(
        lake.read(PENDING_PLAYS), "song"
    ) == [None, "Late"]


def test_archiving_processed_files_does_not_lose_or_duplicate_events(
    spark, lake, tmp_path
):
    archive_dir = tmp_path / "archive"
    # Disable cleaner threads so that file moves finish before the stream terminates.
    with settings(spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}):
        for index in range(3):
            root = write_staging(
                tmp_path / "staging",
                {f"log_data/{index}.json": [event(itemInSession=index)]},
            )
            ingested = build_log_ingest_job(
                read_staged_line_stream(
                    spark, root, **get_archive_options(str(archive_dir))
                )
            ).catch_up(lake)
    assert sorted(row.itemInSession for row in ingested.collect()) == [0, 1, 2]
    archived, staged = (
        [file.name for file in folder.rglob("*.json")]
        for folder in (archive_dir, Path(root))
    )
    assert "0.json" in archived and sorted(archived + staged) == [
        "0.json",
        "1.json",
        "2.json",
    ]
