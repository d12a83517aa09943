"""Data quality checks that run on a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlake.operators.partitioning import union_all
from playlake.plans import star
from playlake.plans.folder import read_events, read_plays, read_songs
from playlake.quality import integrity, titles
from playlake.quality.drift import profile_json_fields
from playlake.quality.duplicates import deduplicate_events
from playlake.quality.profile import profile_columns
from playlake.quality.quarantine import quarantine_lines
from playlake.quality.volume import check_hourly_volume
from playlake.schemas import DATASETS, DIM_TIME, DIM_USER, Table
from playlake.sources.bundles import explode_bundle_lines
from playlake.sources.inputs import read_bundles, read_input
from playlake.sources.lake import Lake


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return staged lines that are malformed or have type mismatches."""
    return quarantine_lines(Lake.temporary(spark), _read_bundled_lines(spark, data_dir))


def staged_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the staged files alongside their declared schema types."""
    return union_all(
        profile_json_fields(lines, name)
        for name, lines in _read_bundled_lines(spark, data_dir).items()
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and range for every catalog and log column."""
    return union_all(
        profile_columns(read_input(spark, data_dir, name)).select(
            lit(name).alias("dataset"), "*"
        )
        for name in DATASETS
    )


def log_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across the log and its next batch, counting the copies of each."""
    return deduplicate_events(read_input(spark, data_dir, "log_data", "log_delta"))


def log_volume_check(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2024, 12, 9),
    last: dt.date = dt.date(2025, 1, 19),
    weeks: int = 4,
    tolerance: float = 3.5,
) -> DataFrame:
    """Compare hourly volume with the same hour in the period's other weeks to detect missing or duplicate batches."""
    return check_hourly_volume(
        read_events(spark, data_dir), first, last, weeks=weeks, tolerance=tolerance
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song, artist and user ids that have multiple dimension rows."""
    return integrity.find_key_conflicts(_build_attribute_dimensions(spark, data_dir))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of fact rows from the next batches against the current dimensions."""
    catalog = read_input(spark, data_dir, "song_data", "song_delta")
    new_fact = star.build_songplay_fact(
        read_plays(spark, data_dir, "log_delta"), catalog
    )
    time_dimension = {DIM_TIME: star.build_time_dimension(read_plays(spark, data_dir))}
    return integrity.check_referential_integrity(
        new_fact, _build_attribute_dimensions(spark, data_dir) | time_dimension
    )


def title_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays dropped or duplicated by the title join for each date."""
    return titles.audit_title_matches(
        read_plays(spark, data_dir), read_songs(spark, data_dir)
    )


def title_fuzzy_match(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match each played title missing from the catalog to its closest catalog title."""
    return titles.fuzzy_match_missing_titles(
        read_plays(spark, data_dir), read_songs(spark, data_dir), max_distance
    )


def approx_heavy_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the log's heavy-hitter titles using bounded memory."""
    return titles.find_heavy_hitter_titles(
        read_plays(spark, data_dir), threshold, error
    )


def _read_bundled_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: explode_bundle_lines(read_bundles(spark, data_dir, name))
        for name in DATASETS
    }


def _build_attribute_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[Table, DataFrame]:
    """Build the dimensions whose attributes come from source data and can therefore conflict."""
    users = star.build_user_dimension(read_plays(spark, data_dir))
    return star.build_catalog_tables(read_songs(spark, data_dir)) | {DIM_USER: users}
