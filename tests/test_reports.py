"""Test each report on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import datetime as dt

from playlake.analytics import artists, audience, charts, sessions, subscribers, usage
from playlake.plans import star
from playlake.plans.conformed import build_level_history
from playlake.plans.reactions import build_reaction_fact
from playlake.quality import duplicates, integrity, profile
from playlake.schemas import DIM_SONG, DIM_USER
from playlake.session import create_local_df
from tests.rows import (
    make_catalog_df,
    event,
    make_log_df,
    epoch_millis,
    make_plays_df,
    make_song,
    values,
)

FIRST = "2025-01-01"
SECOND = "2025-01-02"
FOURTH = "2025-01-04"


def make_events_df(spark, *records):
    return star.parse_events(make_log_df(spark, *records))


def test_daily_chart_breaks_ties_by_id_and_takes_previous_rank_from_prior_day_only(
    spark,
):
    songs = make_catalog_df(
        spark,
        make_song("A"),
        make_song("B"),
        make_song("B"),
        make_song("C"),
        make_song("C", song_id=None),
    )
    first_day_events = [
        event(FIRST, song="A"),
        event(f"{FIRST} 23:59:59.999", song="A", userId=""),
        event(FIRST, song="B"),
    ]
    other_events = [
        event(FIRST, song="C"),
        event(SECOND, song="B"),
        event(SECOND, song="C"),
        event(FOURTH, song="B"),
    ]
    chart = charts.build_daily_song_chart(
        make_plays_df(spark, *first_day_events, *other_events, event(None, song="C")),
        songs,
        size=2,
    )
    assert values(
        chart, "day(play_date)", "rank", "title", "plays", "listeners", "previous_rank"
    ) == [
        (1, 1, "A", 2, 1, None),
        (1, 2, "B", 2, 1, None),
        (2, 1, "B", 2, 1, 2),
        (2, 2, "C", 1, 1, None),
        (4, 1, "B", 2, 1, None),
    ]


def test_local_artists_rank_by_listeners_then_plays_then_id(spark):
    songs = make_catalog_df(
        spark, *(make_song(title, artist_id=title) for title in "ABCD")
    )
    title_user_pairs = [
        ("D", "1"),
        ("D", "2"),
        ("C", "1"),
        ("C", "1"),
        ("C", ""),
        ("C", ""),
        ("B", "1"),
        ("A", "1"),
    ]
    plays = [
        event(song=title, userId=user, location="Port")
        for title, user in title_user_pairs
    ]
    chart = charts.build_local_artist_chart(
        make_plays_df(spark, *plays, event(song="B", location=""), event(song="B")),
        songs,
        3,
    )
    assert values(chart) == [
        ("Port", 1, "D", 2, 2, 0.25),
        ("Port", 2, "C", 1, 4, 0.5),
        ("Port", 3, "A", 1, 1, 0.125),
    ]


def test_rollup_distinguishes_null_date_from_subtotal(spark):
    plays = make_plays_df(
        spark,
        event("2024-12-31 23:59:59.999", level="paid"),
        event(FIRST),
        event(None, userId="2"),
    )
    rollup = charts.build_calendar_rollup(
        plays, make_catalog_df(spark, make_song(), make_song(song_id=None))
    )
    assert values(rollup.where("grain IN ('year', 'total')").drop("month", "day")) == [
        ("total", None, 6, 2, 2, 1),
        ("year", None, 2, 0, 1, 1),
        ("year", 2024, 2, 2, 1, 1),
        ("year", 2025, 2, 0, 1, 1),
    ]


def test_release_decade_uses_earliest_known_year(spark):
    songs = make_catalog_df(
        spark,
        *(make_song(year=year) for year in (0, 1999, 2000)),
        make_song("B", year=2000),
        make_song("C", year=0),
    )
    decades = charts.aggregate_by_release_decade(
        make_plays_df(spark, event(), event(song="C")), songs
    )
    assert values(decades) == [
        (None, 1, 0, 1, 0.25),
        (1990, 1, 0, 3, 0.75),
        (2000, 1, 1, 0, 0.0),
    ]


def test_rolling_windows_end_after_seven_and_twenty_eight_days(spark):
    days_by_user = {"1": [1, 1], "2": [7], "3": [8, 28], "4": [29], "": [30]}
    plays = make_plays_df(
        spark,
        *(
            event(f"2025-01-{day:02}", userId=user)
            for user in days_by_user
            for day in days_by_user[user]
        ),
    )
    counts = [
        (row[0].day, *row[1:])
        for row in values(audience.compute_rolling_active_users(plays))
    ]
    assert counts == [
        (1, 1, 1, 1, 1),
        (7, 1, 2, 2, 1),
        (8, 1, 2, 3, 1),
        (28, 1, 1, 3, 0),
        (29, 1, 2, 3, 1),
    ]


def test_cohorts_start_on_monday_and_include_users_without_plays(spark):
    sunday_night = float(epoch_millis("2025-01-05 23:59:59.999"))
    monday = float(epoch_millis("2025-01-06"))
    events = [
        event("2025-01-06", registration=sunday_night),
        event("2024-12-29", registration=monday),
        event("2025-01-06", userId="2", page="Home", registration=sunday_night),
        event("2025-01-12", userId="3", registration=monday),
        event("2025-01-12", userId="4"),
    ]
    expected = [
        (dt.date(2024, 12, 30), 1, 2, 1, 0.5),
        (dt.date(2025, 1, 6), 0, 1, 1, 1.0),
    ]
    assert (
        values(audience.compute_weekly_retention(make_events_df(spark, *events)))
        == expected
    )


def test_funnel_allows_equal_timestamps_but_not_out_of_order_steps(spark):
    simultaneous = [
        event(5),
        event(5, page="Upgrade"),
        event(5, page="Submit Upgrade"),
        event(5, level="paid"),
    ]
    out_of_order = [
        event(5, userId="2"),
        event(4, userId="2", page="Upgrade"),
        event(6, userId="2", page="Submit Upgrade"),
    ]
    funnel = audience.build_upgrade_funnel(
        make_events_df(
            spark, *simultaneous, *out_of_order, event(userId="3", level="paid")
        )
    )
    assert values(funnel, "userId", "stage") == [(1, 4), (2, 1)]


def test_recap_ignores_invalid_lengths_and_breaks_ties_by_name(spark):
    user_events = [
        event(FIRST, artist="b", length=10.0),
        event(SECOND, artist="B", length=-1.0),
        event(FOURTH, song=None),
    ]
    recaps = audience.build_listening_recaps(
        make_plays_df(spark, *user_events, event(None, userId="2", length=float("inf")))
    )
    assert values(recaps) == [(1, 3, 10.0, 1, "B", 3, 2), (2, 1, 0.0, 1, None, 0, 0)]


def test_session_summary_gap_count_ignores_duplicate_positions(spark):
    pages = [
        (1, "Home"),
        (1, "Advert"),
        (1, None),
        (64, "NextSong"),
        (64, "NextSong"),
        (None, "Help"),
        (-1, "Help"),
    ]
    events = [event(itemInSession=item, page=page) for item, page in pages]
    summaries = sessions.summarize_sessions(
        make_events_df(
            spark, *events, event(sessionId=2, itemInSession=None, userId="")
        )
    )
    assert values(summaries.drop("started_at", "ended_at")) == [
        (1, 1, 7, 2, "Advert", "NextSong", 63),
        (2, 0, 1, 1, None, None, None),
    ]


def test_exactly_thirty_seconds_is_not_a_skip_and_position_gaps_are_not_timed(spark):
    ts_by_item = {0: 0, 1: 29_999, 2: 59_999, 3: 59_998, 5: 60_000}
    plays = [event(ts, itemInSession=item) for item, ts in ts_by_item.items()]
    events = make_events_df(spark, *plays, event(song="B", sessionId=2))
    assert values(sessions.compute_skip_rates(events)) == [
        ("B", 1, 0, 0, None),
        ("Tune", 5, 2, 1, 0.5),
    ]


def test_session_overlap_uses_inclusive_bounds(spark):
    intervals = {1: (0, 10), 2: (10, 20), 3: (20, 20), 4: (21, 30)}
    plays = [
        event(ts, sessionId=session)
        for session, interval in intervals.items()
        for ts in interval
    ]
    assert values(
        sessions.find_overlapping_sessions(
            make_plays_df(spark, *plays, event(5, userId="2"))
        )
    ) == [(1, 4, 3, 2, 2)]


def test_back_to_back_tracks_are_not_concurrent(spark):
    tracks = [
        ("00:58", 60.0),
        ("00:59", 60.0),
        ("00:59:30", 30.5),
        ("00:59", 0.0),
        ("00:59", None),
    ]
    plays = make_plays_df(
        spark,
        *(
            event(f"1970-01-01 {start_time}", length=length)
            for start_time, length in tracks
        ),
    )
    concurrency = usage.compute_hourly_concurrency(plays).toDF(
        "hour", "plays", "peak", "at"
    )
    actual = values(
        concurrency, "unix_seconds(hour)", "plays", "peak", "unix_seconds(at)"
    )
    assert actual == [(0, 3, 2, 3570), (3600, 1, 1, 3600)]


def test_payouts_split_shared_titles_and_weight_subscribers_equally(spark):
    songs = make_catalog_df(
        spark,
        make_song(artist_id="A"),
        make_song(artist_id="A"),
        make_song(artist_id="B"),
        make_song("Own", artist_id="B"),
    )
    paid_events = [
        *[event(level="paid")] * 3,
        event(level="paid", userId="2", song="Own"),
        event(level="paid", song="?"),
    ]
    shares = artists.compute_payout_shares(
        make_plays_df(spark, *paid_events, event(level="Paid")), songs
    )
    assert values(shares) == [
        ("2025-01", "A", 1.5, 0.375, 0.25),
        ("2025-01", "B", 2.5, 0.625, 0.75),
    ]


def test_level_history_uses_max_level_per_timestamp(spark):
    levels = [
        (1, "free"),
        (2, "free"),
        (2, "paid"),
        (3, None),
        (4, "paid"),
        (5, "free"),
        (None, "paid"),
    ]
    history = build_level_history(
        make_plays_df(spark, *(event(ts, level=level) for ts, level in levels))
    )
    ranges = values(
        history,
        "version",
        "level",
        "unix_millis(valid_from)",
        "unix_millis(valid_to)",
        "is_current",
    )
    assert ranges == [
        (1, "free", 1, 2, False),
        (2, "paid", 2, 5, False),
        (3, "free", 5, None, True),
    ]


def test_null_conflicts_with_non_null_and_fact_key_outcomes_are_mutually_exclusive(
    spark,
):
    songs = star.build_song_dimension(
        make_catalog_df(
            spark,
            make_song(),
            make_song(),
            make_song(year=None, duration=1.0),
            make_song("Other"),
        )
    )
    assert values(integrity.find_key_conflicts({DIM_SONG: songs})) == [
        ("dim_song", "SO-Tune", 2, "year,duration")
    ]
    users = star.build_user_dimension(
        make_plays_df(spark, event(), event(level="paid"), event(userId="2"))
    )
    fact = make_plays_df(
        spark,
        *(
            event(userId=user)
            for user in ["", "9", "9", "2", "2", "2", "1", "1", "1", "1"]
        ),
    )
    assert values(integrity.check_referential_integrity(fact, {DIM_USER: users})) == [
        ("dim_user", 10, 1, 2, 3, 4)
    ]


def test_profile_counts_blanks_as_values_and_excludes_non_finite_numbers_from_range(
    spark,
):
    rows = [
        (None, None, 1.5),
        (" ", None, float("inf")),
        ("abc", None, -2.0),
        ("abc", None, None),
    ]
    assert values(
        profile.profile_columns(
            create_local_df(spark, rows, "a string, b long, c double")
        )
    ) == [
        ("a", 4, 1, 1, 2, 2, 1.0, 3.0),
        ("b", 4, 4, 0, 0, 0, None, None),
        ("c", 4, 1, 0, 3, 1, -2.0, 1.5),
    ]


def test_retries_are_deduplicated_only_when_session_position_is_known(spark):
    with_position = [event(7), event(5), event(None), event(5, page="Home")]
    without_position = [event(ts, sessionId=None) for ts in (1, 1, 2)]
    assert values(
        duplicates.deduplicate_events(
            make_log_df(spark, *with_position, *without_position)
        ),
        "ts",
        "copies",
    ) == [
        (1, 2),
        (2, 1),
        (5, 1),
        (5, 3),
    ]


def test_subscriber_balance_compares_only_end_of_day_states(spark):
    closed_account_events = [
        event(FIRST),
        event(FIRST, level="paid"),
        event(FOURTH, level="paid"),
    ]
    closed_account_events.append(event(FOURTH, page="Close Account"))
    level_changes = [
        (FIRST, "paid"),
        (f"{FIRST} 23:59", "free"),
        (SECOND, "paid"),
        (FOURTH, "free"),
        ("2025-01-05", "Paid"),
    ]
    events = make_events_df(
        spark,
        *closed_account_events,
        *(event(ts, userId="2", level=level) for ts, level in level_changes),
    )
    balance = [
        (row[0].day, *row[1:])
        for row in values(subscribers.compute_daily_balance(events))
    ]
    assert balance == [
        (1, 0, 1, 0, 0, 0, 1),
        (2, 1, 0, 1, 0, 0, 2),
        (4, 2, 0, 0, 1, 1, 0),
    ]


def test_reaction_is_attributed_to_preceding_play_even_in_long_session(spark):
    plays = [(1, 90, "B"), (1, 80, None), (1, 80, "Tune"), (3, 5, "Unlisted")]
    reactions = [
        (1, 1, "Like"),
        (3, 9, "Like"),
        (3, 2, "Like"),
        (3, 3, "Dislike"),
        (9, 4, "Add to Playlist"),
    ]
    events = make_events_df(
        spark,
        *(event(ts, itemInSession=item, song=title) for item, ts, title in plays),
        *(
            event(ts, itemInSession=item, page=page, song="B")
            for item, ts, page in reactions
        ),
        event(itemInSession=8, userId="2"),
    )
    fact = build_reaction_fact(
        events,
        make_catalog_df(
            spark, make_song(), make_song(song_id="A"), make_song(song_id=None)
        ),
        long_session=3,
    )
    assert values(
        fact, "unix_millis(reacted_at)", "song", "unix_millis(played_at)", "song_id"
    ) == [
        (1, None, None, None),
        (2, "Tune", 80, "A"),
        (3, "Tune", 80, "A"),
        (4, "Unlisted", 5, None),
    ]
