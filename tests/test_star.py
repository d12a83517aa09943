import math

import pytest

from playlake.errors import VerificationError
from playlake.expected import load_expected_sql
from playlake.plans import conformed, queries, star
from playlake.plans.views import run_sql
from tests.comparison import assert_matches_sql
from tests.rows import (
    make_catalog_df,
    event,
    make_log_df,
    make_plays_df,
    make_song,
    values,
)

FRIDAY_TO_MONDAY_EVENTS = [event(f"2025-01-0{day}") for day in (3, 4, 5, 6)]


def test_weekend_is_saturday_and_sunday(spark):
    dim_time = star.build_time_dimension(
        make_plays_df(spark, *FRIDAY_TO_MONDAY_EVENTS, event(None))
    )
    assert values(dim_time, "day", "isWeekend") == [
        (None, None),
        (3, False),
        (4, True),
        (5, True),
        (6, False),
    ]


def test_legacy_weekend_flags_fridays_with_string_values(spark):
    dim_time = star.build_time_dimension(
        make_plays_df(spark, *FRIDAY_TO_MONDAY_EVENTS, event(None)), legacy_weekend=True
    )
    flags = values(dim_time, "day", "isWeekend")
    assert flags == [
        (None, "false"),
        (3, "true"),
        (4, "false"),
        (5, "false"),
        (6, "false"),
    ]


def test_timestamps_in_same_second_share_time_id(spark):
    plays = make_plays_df(
        spark, event("2025-01-03 12:00:00.001"), *[event("2025-01-03 12:00:00.002")] * 2
    )
    assert values(star.build_time_dimension(plays), "time_id") == ["20250103120000"] * 2


def test_fact_has_one_row_per_catalog_record_with_matching_title(spark):
    songs = make_catalog_df(
        spark,
        make_song(),
        make_song(),
        make_song(song_id=None, artist_id="AR2", artist_name="Another"),
    )
    fact = star.build_songplay_fact(
        make_plays_df(spark, event(artist="Somebody else")), songs
    )
    assert values(fact, "song_id", "artist_id") == [
        (None, "AR2"),
        ("SO-Tune", "AR1"),
        ("SO-Tune", "AR1"),
    ]
    assert values(star.build_song_dimension(songs), "song_id") == ["SO-Tune"]
    assert values(star.build_artist_dimension(songs), "artist_id") == ["AR1", "AR2"]


def test_unmatched_plays_populate_dimensions_but_not_fact(spark):
    songs = make_catalog_df(spark, make_song(), make_song(None))
    titles = ["tune", None, "Other"]
    plays = make_plays_df(
        spark,
        *(
            event(index, song=title, userId=str(index))
            for index, title in enumerate(titles)
        ),
    )
    assert star.build_songplay_fact(plays, songs).count() == 0
    assert (
        star.pending_plays(plays, songs).count()
        == star.build_time_dimension(plays).count()
        == 3
    )
    assert values(star.build_user_dimension(plays), "userId") == [0, 1, 2]


def test_user_dimension_has_one_row_per_profile_for_users_with_plays(spark):
    plays = make_plays_df(
        spark,
        event(),
        event(level="paid"),
        event(userId="2", page="Home"),
        event(userId=""),
    )
    assert values(star.build_user_dimension(plays), "userId", "level") == [
        (1, "free"),
        (1, "paid"),
    ]
    assert values(
        star.build_songplay_fact(plays, make_catalog_df(spark, make_song())), "userId"
    ) == [None, 1, 1]


def test_parameterized_sql_runs_against_views(spark):
    statement = """
        WITH heard AS (SELECT userId, song_id FROM log_data_table JOIN song_data_table ON song = title)
        SELECT * FROM heard WHERE userId = :listener
    """
    log = make_log_df(
        spark, event(userId=" 7"), event(userId="7", page="Home"), event(userId="8")
    )
    assert values(
        run_sql(make_catalog_df(spark, make_song()), log, statement, listener=7)
    ) == [(7, "SO-Tune")]


def test_play_matches_nearest_duration_then_smallest_ids(spark):
    songs = make_catalog_df(
        spark,
        make_song(song_id="A", duration=None),
        make_song(song_id="B", duration=300.0, artist_id=None),
        make_song(song_id="B", duration=300.0, artist_id="AR9"),
        make_song("TUNE ", song_id="C", duration=100.0),
    )
    lengths = [99.0, 200.0, 1e6, None, math.nan]
    plays = [
        event(itemInSession=item, artist="band", length=length)
        for item, length in enumerate(lengths)
    ]
    fact = conformed.build_play_grain_fact(
        make_plays_df(spark, *plays, event(itemInSession=5, artist="Other")), songs
    )
    assert values(fact, "itemInSession", "song_id", "artist_id", "candidates") == [
        (0, "C", "AR1", 3),
        (1, "B", "AR9", 3),
        (2, "B", "AR9", 3),
        (3, "A", "AR1", 3),
        (4, "A", "AR1", 3),
        (5, None, None, 0),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_fact_by_artist_has_unique_keys_and_expected_matches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact = queries.fact_songplays_by_artist(spark, data_dir)
    keys = values(fact, "songplay_id")
    assert None not in keys and len(set(keys)) == len(keys)
    assert_matches_sql(
        fact.drop("songplay_id"),
        data_dir,
        load_expected_sql("plans", "fact_songplays_by_artist_matches"),
    )


def test_wide_fact_with_extra_rows_is_not_written(spark, lake, monkeypatch):
    songs = make_catalog_df(spark, make_song())
    plays = make_plays_df(spark, event())
    original_wide_fact = conformed.wide_fact
    monkeypatch.setattr(
        conformed,
        "wide_fact",
        lambda *tables: original_wide_fact(*tables).union(original_wide_fact(*tables)),
    )
    with pytest.raises(VerificationError):
        conformed.write_wide_fact(lake, plays, songs)
    assert not lake.exists(conformed.FACT_SONGPLAYS_WIDE)
