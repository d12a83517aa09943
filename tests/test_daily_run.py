"""Integration tests that check table contents after loads, audits, erasure, retention and export on one lake."""

import datetime as dt
import hmac

import pytest

from playlake.errors import VerificationError
from playlake.maintenance import retention
from playlake.maintenance.audit import audit_table, repair_table
from playlake.maintenance.deliveries import load_catalog_delivery, load_log_delivery
from playlake.maintenance.export import export_pseudonymised
from playlake.plans import star
from playlake.schemas import FACT_SONGPLAYS
from tests.rows import make_catalog_df, event, make_plays_df, make_song, values

FIRST = "2025-01-01"
SECOND = "2025-01-02"
THIRD = "2025-01-03"


def read_stored_plays(lake):
    return values(lake.read(FACT_SONGPLAYS), "day", "song_id")


def test_audit_detects_missing_duplicate_and_unexpected_rows_and_repair_fixes_only_those(
    spark, lake
):
    events = [event(FIRST), event(f"{FIRST} 01:00"), event(SECOND), event(THIRD)]
    songs_df = make_catalog_df(spark, make_song())
    corrupted_df = make_plays_df(spark, events[0], events[2], events[2], event(None))
    lake.replace({FACT_SONGPLAYS: star.build_songplay_fact(corrupted_df, songs_df)})
    rebuilt_df = star.build_fact_with_title(
        make_plays_df(spark, events[0], *events), songs_df
    )
    with pytest.raises(VerificationError, match="4 partitions"):
        audit_table(lake, FACT_SONGPLAYS, rebuilt_df, strict=True)
    assert values(
        repair_table(lake, FACT_SONGPLAYS, rebuilt_df),
        "day",
        "missing_rows",
        "surplus_rows",
        "verdict",
    ) == [
        (None, 0, 1, "differs"),
        (1, 1, 0, "differs"),
        (2, 0, 1, "differs"),
        (3, 1, 0, "missing"),
    ]
    assert values(lake.read(FACT_SONGPLAYS), "unix_millis(startTs)") == [
        play["ts"] for play in events
    ]


# Both secrets are dummy values. The second exceeds the SHA-256 block size.
@pytest.mark.parametrize("secret", ["sécret", "s" * 65])
def test_export_uses_hmac_pseudonyms_and_suppresses_rare_locations(spark, lake, secret):
    def compute_pseudonym(id_type, raw_id):
        return (
            raw_id
            and hmac.new(
                secret.encode(), f"{id_type}:{raw_id}".encode(), "sha256"
            ).hexdigest()
        )

    plays = [
        (FIRST, "01", "Port"),
        (FIRST, "-2", "Port"),
        (SECOND, "1", "Port"),
        (SECOND, "", "Port"),
    ]
    plays += [(None, "1", "Bay"), (None, "-2", "Bay"), (None, "-2", None)]
    events = [
        event(
            ts, userId=user_id, location=location, sessionId=2**40 if user_id else None
        )
        for ts, user_id, location in plays
    ]
    fact_df = star.build_songplay_fact(
        make_plays_df(spark, *events), make_catalog_df(spark, make_song())
    )
    exported_df = export_pseudonymised(fact_df, lake, secret, least_listeners=2)
    plaintext_rows = [
        (1, 1, "Port"),
        (1, -2, "Port"),
        (2, 1, None),
        (2, None, None),
        (None, 1, "Bay"),
        (None, -2, "Bay"),
    ]
    expected = [
        (
            day,
            compute_pseudonym("user", user_id),
            user_id and compute_pseudonym("session", 2**40),
            location,
        )
        for day, user_id, location in plaintext_rows
    ]
    actual = values(
        exported_df, "day(play_date)", "listener_key", "session_key", "location"
    )
    assert sorted(actual, key=str) == sorted(
        [*expected, (*expected[-1][:3], None)], key=str
    )
