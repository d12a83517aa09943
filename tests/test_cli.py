import json

import pytest

from playlake.cli import main
from playlake.commands import COMMANDS
from playlake.maintenance.upserts import USER_PROFILES
from playlake.schemas import DIM_TIME_LEGACY, DIM_USER, FACT_SONGPLAYS
from playlake.streaming.ingest import LANDED_LOG
from tests.rows import event, settings, make_song, values, write_staging

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def staging(tmp_path):
    events = [event("2025-01-01"), event("2025-01-01", userId="2", song="Late")]
    return write_staging(
        tmp_path / "staging",
        {"song_data/1.json": [make_song()], "log_data/1.json": events},
    )


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_lake_lifecycle_end_to_end(staging, lake, tmp_path, run):
    refresh_summary = json.loads(
        run("refresh", staging, lake.root, "--keep-pending", "--legacy-weekend")
    )
    assert refresh_summary["records_read"] == {"song_data": 1, "log_data": 2}
    run("reconcile", staging, lake.root, "--strict")
    run("profiles", staging, lake.root)

    events = [
        event("2025-01-01"),
        event("2025-01-03", userId="3"),
        event(page="Close Account", userId="2"),
    ]
    files = {
        "song_data/2.json": [make_song("Late", artist_id="AR2")],
        "log_data/2.json": events,
    }
    delivery_dir = write_staging(tmp_path / "delivery", files)
    assert json.loads(run("load-songs", delivery_dir, lake.root)) == {
        "dim_song": 1,
        "dim_artist": 1,
        "fact_songplays": 1,
    }
    inserted_counts = json.loads(run("load-log", delivery_dir, staging, lake.root))
    assert inserted_counts == {
        "dim_user": 1,
        "dim_time": 1,
        "fact_songplays": 1,
        "pending_plays": 0,
    }
    assert values(lake.read(DIM_TIME_LEGACY), "isWeekend") == ["false", "true"]
    assert main(["reconcile", staging, lake.root, "--strict"]) == 1

    assert json.loads(run("compact", lake.root, "fact_songplays")) == [
        "year=2025/month=1/day=1"
    ]
    run("erase", delivery_dir, lake.root)
    assert values(lake.read(FACT_SONGPLAYS), "userId") == [1, 3]
    status = json.loads(run("status", lake.root))
    assert status["refresh_finished"] and status["half_published"] == []
    assert status["rows"]["user_profiles"] == status["rows"]["dim_user"] == 2
    unplayed_songs_sql = (
        "SELECT title FROM dim_song ANTI JOIN fact_songplays USING (song_id)"
    )
    assert "Late" in run("sql", unplayed_songs_sql, "--lake", lake.root)


def test_repair_matches_full_refresh(spark, staging, lake, tmp_path, run):
    run("refresh", staging, lake.root, "--keep-pending")
    write_staging(
        tmp_path / "staging",
        {
            "song_data/2.json": [make_song("Late")],
            "log_data/2.json": [event("2025-01-05")],
        },
    )
    run("refresh", staging, tmp_path / "rebuilt", "--keep-pending", "--no-partitioned")
    assert "dim_artist" not in run("repair", staging, lake.root)
    run("diff", lake.root, tmp_path / "rebuilt", "--output", tmp_path / "report")
    assert (
        values(spark.read.parquet(str(tmp_path / "report")), "partitions_changed")
        == [0] * 6
    )


def test_jobs_do_not_reinsert_erased_users(staging, lake, tmp_path, run):
    run("events", staging, lake.root)
    run(
        "erase",
        write_staging(
            tmp_path / "closing", {"log_data/2.json": [event(page="Close Account")]}
        ),
        lake.root,
    )
    for job in (
        ["repair"],
        ["refresh"],
        ["load-log", staging],
        ["stream", "fact"],
        ["stream", "ingest"],
        ["profiles"],
    ):
        run(*job, staging, lake.root)
        assert (
            values(lake.read(DIM_USER), "userId") == [2]
            and lake.read(FACT_SONGPLAYS).isEmpty()
        )
    assert values(lake.read(LANDED_LOG), "userId") == ["2"] and values(
        lake.read(USER_PROFILES), "userId"
    ) == [2]
    run("reconcile", staging, lake.root, "--strict")


def test_stage_export_and_archive_end_to_end(staging, lake, tmp_path, run):
    run("stage", staging, tmp_path / "bundled")
    run("refresh", tmp_path / "bundled", lake.root)
    assert json.loads(run("reactions", tmp_path / "bundled", lake.root)) == {
        "fact_song_reactions": 0
    }
    (tmp_path / "secret").write_text("made up for the test")
    assert json.loads(
        run("export", lake.root, tmp_path / "export", tmp_path / "secret")
    ) == {"rows": 1}
    assert json.loads(run("expire", lake.root, "2025-01-02")) == {"plays_archived": 1}
    run("reconcile", staging, lake.root, "--strict")
    assert json.loads(run("recover", lake.root))["rows"]["fact_songplays"] == 0


def test_extract_quarantine_and_query_end_to_end(spark, staging, tmp_path, run):
    run("extract", staging, tmp_path / "small", "--share", "1")
    assert "itemInSession" in run("drift", tmp_path / "small")
    run("quarantine", tmp_path / "small", tmp_path / "data")
    run(
        "query",
        "null_fallback",
        tmp_path / "data",
        "fallback=none",
        "--output",
        tmp_path / "report",
    )
    assert values(spark.read.parquet(str(tmp_path / "report")), "song_id") == [
        "SO-Tune"
    ]


def test_stream_processes_available_data_and_terminates(staging, lake, run):
    run("stream", "fact", staging, lake.root)
    assert values(lake.read(FACT_SONGPLAYS), "userId") == [1]


@pytest.mark.parametrize(
    "arguments",
    [["query", "top_videos", "."], ["query", "top_songs_daily", ".", "colour=red"]],
)
def test_rejects_unknown_names_and_lists_valid_choices(capsys, arguments):
    assert main(arguments) == 2
    assert "is not one of" in capsys.readouterr().err


def test_accepts_spark_conf_before_command(spark, run):
    with settings(spark, {"playlake.note": ""}):
        assert "a=b" in run("--conf", "playlake.note=a=b", "sql", "SET playlake.note")


def test_rejects_invalid_parameter_value(capsys):
    assert main(["query", "top_songs_daily", ".", "size=many"]) == 2
    assert "size: " in capsys.readouterr().err


def test_lists_queries_with_descriptions_and_defaults(run):
    assert "top_songs_daily size=10\n    The daily song chart" in run("queries")


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command.__name__.replace("_", "-") in help_text for command in COMMANDS)
