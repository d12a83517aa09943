"""Key uniqueness and referential integrity checks for the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from playlake.operators.joins import filter_non_null
from playlake.operators.partitioning import union_all
from playlake.schemas import DIM_ARTIST, DIM_SONG, DIM_TIME, DIM_USER, Table

# The fact table's foreign key column for each dimension.
DIMENSION_KEYS = {
    DIM_SONG: "song_id",
    DIM_ARTIST: "artist_id",
    DIM_USER: "userId",
    DIM_TIME: "startTs",
}


def find_key_conflicts(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each dimension's duplicate keys and the columns on which their rows differ."""

    def has_conflicting_values(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    def summarize_keys(table: Table, dim_df: DataFrame) -> DataFrame:
        key = DIMENSION_KEYS[table]
        differing_columns = concat_ws(
            ",",
            *(
                when(has_conflicting_values(name), name)
                for name in table.columns
                if name != key
            ),
        )
        by_key = dim_df.groupBy(
            lit(table.name).alias("table_name"),
            col(key).cast("string").alias("key_value"),
        )
        return by_key.agg(
            count("*").alias("versions"), differing_columns.alias("differing_columns")
        )

    return union_all(summarize_keys(*item) for item in dimensions.items()).where(
        col("versions") > 1
    )


def check_referential_integrity(
    fact: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """For each dimension, count the fact rows whose foreign key is null or matches zero, one or multiple rows.

    Both sides are pre-aggregated by key, so the join has one row per key on each side.
    """

    def check_dimension(table: Table, dim_df: DataFrame) -> DataFrame:
        key = DIMENSION_KEYS[table]
        versions = col("versions")
        fact_counts = fact.groupBy(key).agg(count("*").alias("uses"))
        dim_counts = (
            filter_non_null(dim_df, key).groupBy(key).agg(count("*").alias("versions"))
        )
        conditions = {
            "fact_rows": lit(True),
            "null_keys": col(key).isNull(),
            "orphans": col(key).isNotNull() & versions.isNull(),
            "resolved": versions == 1,
            "ambiguous": versions > 1,
        }
        totals = (
            F.sum(when(condition, col("uses"))).alias(name)
            for name, condition in conditions.items()
        )
        return (
            fact_counts.join(dim_counts, key, "left")
            .agg(lit(table.name).alias("table_name"), *totals)
            .fillna(0)
        )

    return union_all(check_dimension(*item) for item in dimensions.items())
