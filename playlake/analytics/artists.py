"""Artist reports: payout shares, listener counts, nearby artists and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
)

from playlake.functions import calendar
from playlake.functions.events import is_paid
from playlake.functions.geo import is_valid_position
from playlake.functions.text import fold
from playlake.operators.components import connected_components
from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.spatial import find_neighbours_within
from playlake.plans.star import join_catalog_ids, count_records_by_title
from playlake.schemas import BINARY, DATE, LONG, STRING, Table, schema_of
from playlake.sources.scratch import materialize

# Normalized form of the catalog's placeholder for an unknown artist.
PLACEHOLDER_NAME = "unknown artist"

# 2**13 registers give a standard error of about 1.2%. Low-cardinality sketches take far less space.
HLL_LG_CONFIG_K = 13
LISTENER_SKETCHES = Table(
    "artist_listener_sketches",
    schema_of(artist_id=STRING, month=DATE, fact_rows=LONG, sketch=BINARY),
    ("month",),
)


def compute_payout_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid plays under the pro-rata and user-centric payout models.

    Each paid play is one credit, split equally among the artists with a matching title. ``pooled_share``
    weights all plays equally, and ``listener_share`` weights all subscribers equally.
    """
    title_artists = count_records_by_title(
        filter_non_null(songs, "artist_id"), "artist_id"
    ).drop("records")
    artist_counts = title_artists.groupBy("song").agg(count("*").alias("owners"))
    paid_counts = (
        _select_monthly_plays(plays.where(is_paid()))
        .groupBy("month", "userId", "song")
        .count()
    )
    matched_counts = materialize(lookup(paid_counts, artist_counts, "song"))

    subscribers = matched_counts.groupBy("month", "userId").agg(
        F.sum("count").alias("own_plays")
    )
    months = subscribers.groupBy("month").agg(
        F.sum("own_plays").alias("plays"), count("*").alias("subscribers")
    )
    credit = col("count") / col("owners")
    titles = lookup(matched_counts, subscribers, ["month", "userId"]).groupBy(
        "month", "song"
    )
    titles = titles.agg(
        F.sum(credit).alias("credits"),
        F.sum(credit / col("own_plays")).alias("attention"),
    )
    artists = lookup(titles, title_artists, "song").groupBy("month", "artist_id")
    artists = artists.agg(
        F.sum("credits").alias("credits"), F.sum("attention").alias("attention")
    )
    return lookup(artists, months, "month").select(
        calendar.month_label("month").alias("month"),
        "artist_id",
        "credits",
        (col("credits") / col("plays")).alias("pooled_share"),
        (col("attention") / col("subscribers")).alias("listener_share"),
    )


def build_listener_sketches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a HyperLogLog listener sketch and an exact fact row count per artist and month.

    Plays are pre-aggregated by title before the catalog join, so even a popular title has one row per month.
    """
    titles = _select_monthly_plays(plays).groupBy("month", "song")
    titles = titles.agg(
        count("*").alias("plays"),
        hll_sketch_agg("userId", HLL_LG_CONFIG_K).alias("sketch"),
    )
    artists = join_catalog_ids(titles, songs, "artist_id").groupBy("artist_id", "month")
    return artists.agg(
        F.sum(col("plays") * col("records")).alias("fact_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's distinct listeners per month and for the period ``all``, using only the sketches.

    Multiple sketches for the same artist and month are merged, so later batches can simply append theirs.
    """
    periods = sketches.withColumn(
        "period", explode(array(calendar.month_label("month"), lit("all")))
    )
    return periods.groupBy("artist_id", "period").agg(
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
    )


def find_nearby_artists(songs: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """For each artist with valid coordinates, count the other artists within ``radius_km`` and find the nearest."""
    lat_col = "artist_latitude"
    lon_col = "artist_longitude"
    geolocated = filter_non_null(songs, "artist_id").where(
        is_valid_position(lat_col, lon_col)
    )
    coordinates = F.min(
        struct(col(lat_col).alias("latitude"), col(lon_col).alias("longitude"))
    )
    points = (
        geolocated.groupBy(col("artist_id").alias("id"))
        .agg(coordinates.alias("home"))
        .select("id", "home.*")
    )
    neighbours = find_neighbours_within(points, radius_km)
    return neighbours.withColumnsRenamed(
        {"id": "artist_id", "nearest_id": "nearest_artist_id"}
    )


def resolve_artist_identities(songs: DataFrame) -> DataFrame:
    """Group artist IDs that are transitively linked by shared names, using connected components.

    Each ID is linked only to the smallest ID with the same name, which connects the whole group with
    one edge per ID.
    """
    songs_with_artist = songs.where(col("artist_id") != "")
    names = materialize(
        songs_with_artist.select(
            "artist_id", fold("artist_name").alias("name")
        ).distinct()
    )
    valid_names = names.where(~col("name").isin("", PLACEHOLDER_NAME))
    min_ids = valid_names.groupBy("name").agg(F.min("artist_id").alias("target"))
    components = connected_components(
        lookup(valid_names, min_ids, "name").withColumnRenamed("artist_id", "source")
    )

    artist_ids = names.select("artist_id").distinct()
    members = artist_ids.join(
        components.withColumnRenamed("node", "artist_id"), "artist_id", "left"
    )
    non_root_counts = components.groupBy(col("component").alias("group_id")).count()
    groups = members.select(
        "artist_id", coalesce("component", "artist_id").alias("group_id")
    )
    size = coalesce("count", lit(0)) + 1
    return lookup(groups, non_root_counts, "group_id", "left").select(
        "artist_id", "group_id", size.alias("group_size")
    )


def _select_monthly_plays(plays: DataFrame) -> DataFrame:
    """Select ``(month, userId, song)`` where all three are non-null; ``month`` is the first day of the month."""
    month = calendar.utc_month("startTs").alias("month")
    return filter_non_null(plays, "userId", "startTs", "song").select(
        month, "userId", "song"
    )
