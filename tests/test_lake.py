import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from playlake.errors import UnfinishedChangeError, VerificationError
from playlake.plans import star
from playlake.schemas import DIM_SONG, DIM_TIME
from playlake.sources import lake as lake_module
from playlake.sources.lake import Lake, WriteReport
from playlake.sources.parquet import read_table
from playlake.sources.scratch import (
    create_scratch_folder,
    scratch_table,
    get_shared_root,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    make_catalog_df,
    list_data_files,
    event,
    make_plays_df,
    settings,
    make_song,
    values,
)
from tests.stops import stopped


def make_time_dimension_df(spark, *timestamps):
    return star.build_time_dimension(make_plays_df(spark, *map(event, timestamps)))


@pytest.mark.parametrize("partitioned", [True, False])
def test_round_trip_preserves_values_types_and_column_order(
    spark, tmp_path, partitioned
):
    songs_df = star.build_song_dimension(
        make_catalog_df(
            spark,
            make_song(year=None),
            make_song(year=0),
            make_song(year=2**40),
            make_song("", song_id=""),
        )
    )
    lake = Lake(spark, str(tmp_path), partitioned=partitioned)
    assert lake.replace({DIM_SONG: songs_df}) == [
        WriteReport("dim_song", 4, 4, 4 if partitioned else 0)
    ]
    assert_same_rows(lake.read(DIM_SONG), songs_df)
    assert all(
        ("year=" in path) == partitioned
        for path in list_data_files(lake.path(DIM_SONG))
    )


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, lake):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        lake.replace(
            {DIM_TIME: make_time_dimension_df(spark, "2025-01-01", "2025-01-02", None)}
        )
        lake.replace({DIM_TIME: make_time_dimension_df(spark, "2025-01-02")})
    assert lake.folders(DIM_TIME) == ["year=2025/month=1/day=2"]


@pytest.mark.parametrize("partitioned", [True, False])
def test_replace_with_empty_dataframe_truncates_table(spark, tmp_path, partitioned):
    lake = Lake(spark, str(tmp_path), partitioned=partitioned)
    lake.replace({DIM_TIME: make_time_dimension_df(spark, "2025-01-01")})
    assert lake.replace({DIM_TIME: make_time_dimension_df(spark)}) == [
        WriteReport("dim_time", 0, 0, 0)
    ]
    assert lake.read(DIM_TIME).collect() == []


def test_write_failure_or_row_count_mismatch_preserves_existing_tables(
    spark, lake, monkeypatch
):
    songs_df = star.build_song_dimension(make_catalog_df(spark, make_song()))
    lake.replace(
        {DIM_SONG: songs_df, DIM_TIME: make_time_dimension_df(spark, "2025-01-01")}
    )
    files = list_data_files(lake.root)
    failing_column = raise_error("made-up failure").cast("int")
    with pytest.raises(Exception, match="made-up failure"):
        lake.replace(
            {
                DIM_SONG: songs_df,
                DIM_TIME: make_time_dimension_df(spark, 1).withColumn(
                    "hour", failing_column
                ),
            }
        )
    monkeypatch.setattr(
        lake_module, "read_table", lambda *args: read_table(*args).limit(1)
    )
    with pytest.raises(VerificationError, match="wrote 2 rows but read back 1"):
        lake.replace({DIM_TIME: make_time_dimension_df(spark, 1, 2)})
    assert list_data_files(lake.root) == files and not lake.journal.unfinished_tables()


@pytest.mark.parametrize("existing", [True, False])
@pytest.mark.parametrize(
    "moment",
    ["before_applying", "before_marking_overwritten", "before_marking_applied"],
)
def test_interrupted_replace_rejects_reads_until_recovered(
    spark, lake, moment, existing
):
    if existing:
        lake.replace({DIM_TIME: make_time_dimension_df(spark, "2025-01-01")})
    with stopped(moment):
        lake.replace({DIM_TIME: make_time_dimension_df(spark, "2025-01-02")})
    with pytest.raises(UnfinishedChangeError):
        lake.read(DIM_TIME)
    reopened_lake = Lake(spark, lake.root)
    reopened_lake.journal.recover([DIM_TIME])
    assert (
        values(reopened_lake.read(DIM_TIME), "day") == [2]
        and len(reopened_lake.journal.leftovers()) == 1
    )


def test_write_verification_can_be_disabled(spark, tmp_path):
    reports = Lake(spark, str(tmp_path), verify=False).replace(
        {DIM_TIME: make_time_dimension_df(spark, 1, 2)}
    )
    assert reports == [WriteReport("dim_time", 2, None, 1)]


def test_read_dates_prunes_partitions_outside_range(spark, lake):
    lake.replace(
        {
            DIM_TIME: make_time_dimension_df(
                spark,
                "2024-12-30",
                "2024-12-31",
                "2025-01-01 23:59:59.999",
                "2025-01-02",
                None,
            )
        }
    )
    for path in list_data_files(lake.path(DIM_TIME)):
        if "day=31/" not in path and "day=1/" not in path:
            # Corrupt the file so the read fails if this partition is not pruned.
            Path(lake.path(DIM_TIME), path).write_text("not Parquet")
    assert values(
        lake.read_dates(DIM_TIME, dt.date(2024, 12, 31), dt.date(2025, 1, 1)), "day"
    ) == [1, 31]


def test_discard_rejects_directories_not_created_by_current_run(lake, tmp_path):
    with pytest.raises(ValueError, match="not created by this run"):
        lake.files.discard(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_folder_is_created_under_shared_root(spark):
    assert get_shared_root(spark).removeprefix("file:") in create_scratch_folder(
        spark, "test"
    )


def test_scratch_table_is_deleted_on_context_exit(spark, lake):
    with scratch_table(spark, spark.range(3)) as df:
        files = df.inputFiles()
        assert values(df, "id") == [0, 1, 2]
    assert files and not any(map(lake.files.exists, files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
