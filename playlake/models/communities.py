"""Detection of genre-like artist communities based on shared listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from playlake.operators.joins import lookup, filter_non_null
from playlake.operators.modularity import detect_bipartite_communities
from playlake.plans.star import join_catalog_ids


def detect_artist_communities(
    plays: DataFrame, songs: DataFrame
) -> tuple[DataFrame, float]:
    """Return ``(artist_id, community_id, community_size, listeners)`` per played artist, and the modularity.

    A community's ID is the ID of its artist with the most listeners. The listener-artist graph is
    bipartite, so no artist pairs are generated. Modularity is 0 for a grouping that is no
    better than random, and about 0.3 or higher for well-separated genres.
    """
    artist_plays = join_catalog_ids(
        filter_non_null(plays, "userId").select("userId", "song"), songs, "artist_id"
    )
    members, modularity = detect_bipartite_communities(
        artist_plays.select("userId", "artist_id").distinct().toDF("left", "right")
    )
    top_artist = F.min(struct((-col("degree")).alias("order"), "node"))["node"]
    communities = members.groupBy("community").agg(
        top_artist.alias("community_id"), count("*").alias("community_size")
    )
    artists = lookup(members, communities, "community").select(
        col("node").alias("artist_id"),
        "community_id",
        "community_size",
        col("degree").alias("listeners"),
    )
    return artists, modularity
