"""Tests for the file layout of the pseudonymised export."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from playlake.maintenance.export import export_pseudonymised
from playlake.sources.lake import Lake


def test_export_is_clustered_and_sorted_by_pseudonym_to_hide_id_order(spark, tmp_path):
    fact_df = spark.range(6_000, numPartitions=4).selectExpr(
        "int(id % 100) AS userId",
        "id % 300 AS sessionId",
        "timestamp_seconds(id) AS startTs",
        *(
            f"'{name}' AS {name}"
            for name in ("level", "song_id", "artist_id", "location")
        ),
    )
    # The secret is a dummy value.
    exported_df = export_pseudonymised(
        fact_df, Lake(spark, str(tmp_path)), "made-up-secret"
    )
    files = [
        pq.read_table(Path(path.removeprefix("file://"))).to_pydict()
        for path in exported_df.inputFiles()
    ]
    assert sum(len(file["listener_key"]) for file in files) == 6_000
    assert all(file["listener_key"] == sorted(file["listener_key"]) for file in files)
    for column, num_pseudonyms in (("listener_key", 100), ("session_key", 300)):
        assert sum(1 for file in files for _ in groupby(file[column])) == num_pseudonyms
