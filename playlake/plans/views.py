"""Ad-hoc SQL over the raw catalog and play events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlake.plans import star

# Analysts' queries depend on these view names.
CATALOG_VIEW = "song_data_table"
PLAYS_VIEW = "log_data_table"


def register_input_views(songs: DataFrame, log: DataFrame) -> None:
    """Register the temp views ``song_data_table`` (raw catalog) and ``log_data_table`` (typed plays)."""
    songs.createOrReplaceTempView(CATALOG_VIEW)
    star.with_time_keys(star.extract_plays(log)).createOrReplaceTempView(PLAYS_VIEW)


def run_sql(
    songs: DataFrame, log: DataFrame, statement: str, **parameters: object
) -> DataFrame:
    """Run a Spark SQL statement over the two input views, binding ``parameters`` to its ``:name`` markers."""
    register_input_views(songs, log)
    return songs.sparkSession.sql(statement, args=parameters)
