import math
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest

from playlake.errors import UnfinishedChangeError, VerificationError
from playlake.maintenance import compaction, queries
from playlake.maintenance.erasure import get_closed_accounts, erase_users
from playlake.maintenance.extract import sample_users
from playlake.maintenance.incremental import backfill_plays, merge_plays
from playlake.maintenance.reconciliation import (
    summarize_diff,
    reconcile,
    repair_partitions,
)
from playlake.maintenance.upserts import USER_PROFILES, upsert_profiles, upsert_songs
from playlake.plans import star
from playlake.schemas import DIM_SONG, DIM_USER, FACT_SONGPLAYS, PENDING_PLAYS
from playlake.session import create_local_df
from playlake.sources.changes import Transaction, changing
from playlake.sources.inputs import read_input
from playlake.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.rows import (
    make_catalog_df,
    list_data_files,
    event,
    make_log_df,
    make_plays_df,
    make_song,
    values,
)
from tests.stops import CRASH_POINTS, REWRITE_CRASH_POINTS, stopped

FACT = FACT_SONGPLAYS
FIRST = "2025-01-01"
SECOND = "2025-01-02"
THIRD = "2025-01-03"


def make_fact_df(spark, *events):
    return star.build_songplay_fact(
        make_plays_df(spark, *events), make_catalog_df(spark, make_song())
    )


def read_stored_plays(lake, table=FACT):
    return values(lake.read(table), "day", "userId")


def count_files_per_partition(lake):
    return sorted(
        Counter(Path(path).parent for path in list_data_files(lake.path(FACT))).values()
    )


class TestIncrementalLoad:
    AFTER = [(None, None), (1, 1), (2, 1), (2, 2), (2, 2), (3, 1)]

    @pytest.fixture
    def load(self, spark, lake):
        null_ts_event = event(None, userId="")
        late_event = event(SECOND, userId="2")
        lake.replace(
            {FACT: make_fact_df(spark, event(FIRST), event(SECOND), null_ts_event)}
        )
        batch_df = make_plays_df(
            spark, event(SECOND), null_ts_event, late_event, late_event, event(THIRD)
        )
        return lambda: merge_plays(lake, batch_df, make_catalog_df(spark, make_song()))

    def test_appends_only_new_rows_without_rewriting_files(self, lake, load):
        files_before = list_data_files(lake.root)
        assert load() == 3
        assert read_stored_plays(lake) == self.AFTER
        files_after = list_data_files(lake.root)
        assert files_before < files_after and {
            Path(path).parent.name for path in files_after - files_before
        } == {"day=2", "day=3"}
        assert load() == 0
        assert list_data_files(lake.root) == files_after

    @pytest.mark.parametrize("moment", CRASH_POINTS)
    def test_interrupted_load_can_be_retried(self, lake, load, moment):
        with stopped(moment):
            load()
        assert lake.journal.unfinished_tables() == (
            set() if moment == "before_recording" else {FACT.name}
        )
        load()
        assert read_stored_plays(lake) == self.AFTER
        assert lake.journal.unfinished_tables() == set()

    def test_interrupted_load_is_not_replayed_after_table_rebuild(
        self, spark, lake, load
    ):
        with stopped("before_applying"):
            load()
        lake.replace({FACT: make_fact_df(spark, event(FIRST))})
        lake.journal.recover([FACT])
        assert read_stored_plays(lake) == [(1, 1)]


class TestBackfill:
    @pytest.fixture
    def backfill(self, spark, lake):
        pending_events = [
            event(FIRST, song="Late", userId="2"),
            event(SECOND, song="Late"),
            event(SECOND, song="Never"),
        ]
        plays_df = make_plays_df(spark, event(FIRST), *pending_events)
        songs_df = make_catalog_df(spark, make_song())
        lake.replace(
            {
                FACT: star.build_songplay_fact(plays_df, songs_df),
                PENDING_PLAYS: star.pending_plays(plays_df, songs_df),
            }
        )
        return lambda: backfill_plays(
            lake, make_catalog_df(spark, make_song("Late"), make_song(song_id="cover"))
        )

    def test_moves_pending_plays_to_fact_table_exactly_once(self, lake, backfill):
        assert values(backfill(), "day", "song_id") == [(1, "SO-Late"), (2, "SO-Late")]
        assert backfill().count() == 0
        assert read_stored_plays(lake) == [(1, 1), (1, 2), (2, 1)]
        assert values(lake.read(PENDING_PLAYS), "song") == ["Never"]

    @pytest.mark.parametrize(
        "moment", ["while_overwriting", "while_applying", "before_marking_applied"]
    )
    def test_crash_between_table_writes_creates_no_duplicates(
        self, lake, backfill, moment
    ):
        with stopped(moment):
            backfill()
        backfill()
        assert read_stored_plays(lake) == [(1, 1), (1, 2), (2, 1)]
        assert values(lake.read(PENDING_PLAYS), "song") == ["Never"]


class TestUpserts:
    def test_late_arriving_play_does_not_overwrite_newer_profile(self, spark, lake):
        initial_df = make_plays_df(
            spark,
            event(SECOND, level="paid"),
            event(FIRST, userId="2"),
            event(FIRST, userId="-9000000"),
        )
        assert values(upsert_profiles(lake, initial_df), "change") == ["inserted"] * 3
        batch_df = make_plays_df(
            spark,
            event(FIRST),
            event(THIRD, userId="2", level="paid"),
            event(FIRST, userId="3"),
        )
        assert values(upsert_profiles(lake, batch_df)) == [
            (2, "updated"),
            (3, "inserted"),
        ]
        files = list_data_files(lake.root)
        assert upsert_profiles(lake, batch_df).count() == 0
        assert list_data_files(lake.root) == files
        levels = values(lake.read(USER_PROFILES), "userId", "level")
        assert levels == [(-9000000, "free"), (1, "paid"), (2, "paid"), (3, "free")]

    def test_year_change_removes_song_from_old_partition(self, spark, lake):
        existing_songs = [
            make_song("Moved", year=1990),
            make_song("Moved", year=None),
            make_song("Resent", year=1991),
        ]
        lake.replace(
            {
                DIM_SONG: star.build_song_dimension(
                    make_catalog_df(spark, *existing_songs)
                )
            }
        )
        resent_files = list_data_files(f"{lake.path(DIM_SONG)}/year=1991")
        batch_df = make_catalog_df(
            spark,
            make_song("Moved", year=2000),
            existing_songs[2],
            make_song("New", year=2000),
        )
        assert values(upsert_songs(lake, batch_df)) == [
            ("SO-Moved", "updated"),
            ("SO-New", "inserted"),
        ]
        assert upsert_songs(lake, batch_df).count() == 0
        assert values(lake.read(DIM_SONG), "title", "year") == [
            ("Moved", 2000),
            ("New", 2000),
            ("Resent", 1991),
        ]
        assert list_data_files(f"{lake.path(DIM_SONG)}/year=1991") == resent_files


class TestCompaction:
    ROWS = [(None, 1), (None, 1), (1, 1), (1, 1), (2, 1)]

    @pytest.fixture(autouse=True)
    def fragmented(self, spark, lake):
        for batch_dates in ([FIRST, SECOND, None], [FIRST, None]):
            with changing(lake, FACT) as transaction:
                transaction.append(FACT, make_fact_df(spark, *map(event, batch_dates)))

    def test_merges_small_files_and_skips_compacted_partitions(self, lake):
        unaffected_files = list_data_files(f"{lake.path(FACT)}/year=2025/month=1/day=2")
        report_df = compaction.compact_fact(lake)
        counts = values(report_df, "day", "row_count", "files_before", "files_after")
        assert counts == [(None, 2, 2, 1), (1, 2, 2, 1), (2, 1, 1, 1)]
        assert read_stored_plays(lake) == self.ROWS and count_files_per_partition(
            lake
        ) == [1, 1, 1]
        assert (
            list_data_files(f"{lake.path(FACT)}/year=2025/month=1/day=2")
            == unaffected_files
        )
        assert compaction.compact(lake, FACT).rewritten == []

    def test_splits_large_partition_of_identical_rows_by_target_file_size(
        self, spark, lake
    ):
        with changing(lake, FACT) as transaction:
            transaction.rewrite(
                FACT,
                make_fact_df(spark, *[event(THIRD)] * 600).repartition(12),
                [],
                resize=False,
            )
        partition_bytes = sum(
            path.stat().st_size
            for path in Path(lake.path(FACT)).glob("*/*/day=3/part-*")
        )
        with stopped("while_applying"):
            compaction.compact(lake, FACT, math.ceil(partition_bytes / 3))
        lake.journal.recover([FACT])
        assert count_files_per_partition(lake) == [1, 1, 1, 3]
        assert read_stored_plays(lake) == self.ROWS + [(3, 1)] * 600

    def test_row_count_mismatch_preserves_original_files(self, lake, monkeypatch):
        files = list_data_files(lake.root)
        original_repartition = compaction._one_task_per_file
        monkeypatch.setattr(
            compaction,
            "_one_task_per_file",
            lambda *args: original_repartition(*args).limit(3),
        )
        with pytest.raises(VerificationError):
            compaction.compact(lake, FACT)
        assert list_data_files(lake.root) == files

    @pytest.mark.parametrize("moment", CRASH_POINTS + REWRITE_CRASH_POINTS)
    def test_crash_causes_no_data_loss_or_duplicates(self, lake, moment):
        with stopped(moment):
            compaction.compact(lake, FACT)
        with suppress(UnfinishedChangeError):
            assert read_stored_plays(lake) == self.ROWS
        compaction.compact(lake, FACT)
        assert read_stored_plays(lake) == self.ROWS and count_files_per_partition(
            lake
        ) == [1, 1, 1]
        assert len(lake.journal.leftovers()) == (moment == "before_recording")


class TestErasure:
    EVENTS = [
        event(FIRST),
        event(SECOND),
        event(SECOND, userId=""),
        event(THIRD, userId="2"),
        event(None),
    ]

    @pytest.mark.parametrize("partitioned", [True, False])
    def test_erases_closed_accounts_from_all_data_files(self, spark, lake, partitioned):
        tables = {
            FACT: make_fact_df(spark, *self.EVENTS),
            DIM_USER: star.build_user_dimension(make_plays_df(spark, *self.EVENTS)),
        }
        Lake(spark, lake.root, partitioned=partitioned).replace(tables)
        unaffected_files = {
            path for path in list_data_files(lake.root) if "day=3" in path
        }
        closure_events = [
            event(0, page="Close Account", userId=user_id) for user_id in ("01", "")
        ]
        closed_accounts_df = get_closed_accounts(
            star.parse_events(make_log_df(spark, *closure_events))
        )

        assert (
            sum(
                values(
                    erase_users(lake, closed_accounts_df, list(tables)), "rows_deleted"
                )
            )
            == 4
        )
        all_files_df = spark.read.schema("userId int").parquet(
            *(f"{lake.root}/{path}" for path in list_data_files(lake.root))
        )
        assert values(all_files_df, "userId") == [None, 2, 2]
        files = list_data_files(lake.root)
        assert (
            unaffected_files <= files
            and any("=" in path for path in files) == partitioned
        )
        assert (
            sum(
                values(
                    erase_users(lake, closed_accounts_df, list(tables)), "rows_deleted"
                )
            )
            == 0
        )
        assert list_data_files(lake.root) == files

    def test_erasing_all_users_leaves_empty_table(self, spark, lake):
        lake.replace(
            {DIM_USER: star.build_user_dimension(make_plays_df(spark, event()))}
        )
        report_df = erase_users(
            lake, create_local_df(spark, [(1,)], "userId int"), [DIM_USER]
        )
        assert values(report_df) == [("dim_user", 1, 1, 0)]

    def test_raises_if_user_rows_remain_after_erasure(self, spark, lake, monkeypatch):
        lake.replace({FACT: make_fact_df(spark, event())})
        monkeypatch.setattr(Transaction, "rewrite", lambda *args: 0)
        with pytest.raises(VerificationError, match="still holds"):
            erase_users(lake, create_local_df(spark, [(1,)], "userId int"), [FACT])


def test_reconcile_reports_stale_partitions_or_raises_in_strict_mode(spark, lake):
    stored_df = make_fact_df(spark, event(FIRST), event(SECOND), event(None))
    lake.replace({FACT: stored_df})
    files = list_data_files(lake.root)
    source_df = make_fact_df(spark, event(SECOND), event(THIRD), event(None))
    verdicts = values(reconcile(lake, FACT, source_df), "day", "verdict")
    assert verdicts == [(None, "ok"), (1, "differs"), (2, "ok"), (3, "missing")]
    with pytest.raises(VerificationError, match="2 partitions disagree"):
        reconcile(lake, FACT, source_df, strict=True)
    assert (
        values(reconcile(lake, FACT, stored_df, strict=True), "verdict") == ["ok"] * 3
    )
    assert list_data_files(lake.root) == files


class TestRepair:
    STORED = [
        event(FIRST),
        event(SECOND, location="North"),
        event(None),
        event("2024-12-31"),
        event("2024-12-31"),
    ]
    # The day=2 partition has the same row count and differs only by a value shifted to the adjacent column.
    RIGHT = [
        event(FIRST),
        event(SECOND, userAgent="North"),
        event(THIRD),
        event("2024-12-31"),
    ]

    def test_rewrites_only_mismatched_partitions(self, spark, lake):
        lake.replace({FACT: make_fact_df(spark, *self.STORED)})
        unaffected_files = {
            path for path in list_data_files(lake.root) if "day=1/" in path
        }
        expected_df = make_fact_df(spark, *self.RIGHT)
        assert values(
            repair_partitions(lake, FACT, expected_df),
            "day",
            "rows_before",
            "rows_after",
            "rewritten",
        ) == [
            (None, 1, 0, True),
            (1, 1, 1, False),
            (2, 1, 1, True),
            (3, 0, 1, True),
            (31, 2, 1, True),
        ]
        assert_same_rows(lake.read(FACT), expected_df)
        files = list_data_files(lake.root)
        assert unaffected_files and unaffected_files < files
        assert (
            values(repair_partitions(lake, FACT, expected_df), "rewritten")
            == [False] * 4
        )
        assert list_data_files(lake.root) == files

    def test_unpartitioned_table_is_fully_rewritten_without_data_loss_after_crash(
        self, spark, lake
    ):
        Lake(spark, lake.root, partitioned=False).replace(
            {FACT: make_fact_df(spark, *self.STORED)}
        )
        expected_df = make_fact_df(spark, *self.RIGHT)
        with stopped("while_overwriting"):
            repair_partitions(lake, FACT, expected_df)
        assert values(repair_partitions(lake, FACT, expected_df)) == [(4, 4, False)]
        assert_same_rows(lake.read(FACT), expected_df)

    def test_diff_counts_duplicate_rows_individually(self, spark):
        diff_df = summarize_diff(
            FACT, make_fact_df(spark, *self.STORED), make_fact_df(spark, *self.RIGHT)
        )
        assert values(
            diff_df, "rows_kept", "rows_removed", "rows_added", "partitions_changed"
        ) == [(2, 3, 2, 4)]


class TestExtract:

    def test_sample_depends_on_seed_but_not_row_order(self, spark, sample_dir):
        log_df = read_input(spark, sample_dir, "log_data")

        def sample_user_ids(df, seed):
            return values(sample_users(df, 0.1, seed).select("userId").distinct())

        assert (
            sample_user_ids(log_df, 1)
            == sample_user_ids(log_df.repartition(5, "ts"), 1)
            != sample_user_ids(log_df, 2)
        )
