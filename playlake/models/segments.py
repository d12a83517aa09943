"""Listener segmentation by time-of-day listening patterns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    sqrt,
)

from playlake.errors import VerificationError
from playlake.functions.calendar import utc_hour
from playlake.operators.joins import filter_non_null
from playlake.session import map_concurrently
from playlake.sources.scratch import materialize

BAND_HOURS = 4
BANDS = 24 // BAND_HOURS
RESTARTS = 4
MAX_RUNS = 10 * RESTARTS


@dataclass(frozen=True)
class Segment:
    """A segment's ID, listener count, and mean share of plays per time band, starting at midnight UTC."""

    segment: int
    size: int
    mean_profile: list[float]


def segment_by_time_of_day(
    plays: DataFrame, num_segments: int = 4, *, seed: int = 0
) -> tuple[DataFrame, list[Segment]]:
    """Cluster listeners by k-means into ``num_segments`` non-empty segments, capped at the distinct profile count.

    Returns ``(userId, plays, segment, distance)``, where ``distance`` is to the segment's centroid,
    and a summary of each segment. Segments are numbered in descending order of size.
    """
    if num_segments < 1:
        raise ValueError(f"count must be at least 1, got {num_segments}")
    listeners = materialize(_build_listening_profiles(plays))
    num_segments = listeners.select("profile").distinct().limit(num_segments).count()
    clustered = (
        _assign_clusters(listeners, num_segments, seed)
        if num_segments > 1
        else listeners.withColumn("cluster", lit(0))
    )

    mean_profile = array(*(avg(col("profile")[band]) for band in range(BANDS)))
    clusters = (
        clustered.groupBy("cluster")
        .agg(count("*").alias("size"), mean_profile.alias("mean"))
        .collect()
    )
    clusters.sort(key=lambda cluster: (-cluster.size, cluster.mean))
    segments = [
        Segment(segment_id, cluster.size, cluster.mean)
        for segment_id, cluster in enumerate(clusters)
    ]

    cluster_ids = lit([cluster.cluster for cluster in clusters]).cast("array<int>")
    assigned = clustered.withColumn(
        "segment", array_position(cluster_ids, col("cluster")).cast("int") - 1
    )
    centroid = get(
        lit([cluster.mean for cluster in clusters]).cast("array<array<double>>"),
        "segment",
    )
    distance = sqrt(
        sum(F.pow(col("profile")[band] - centroid[band], 2) for band in range(BANDS))
    )
    return (
        assigned.select("userId", "plays", "segment", distance.alias("distance")),
        segments,
    )


def _build_listening_profiles(plays: DataFrame) -> DataFrame:
    banded = filter_non_null(plays, "userId", "startTs").withColumn(
        "band", floor(utc_hour("startTs") / BAND_HOURS)
    )
    shares = array(
        *(count_if(col("band") == band) / count("*") for band in range(BANDS))
    )
    return banded.groupBy("userId").agg(
        count("*").alias("plays"), shares.alias("profile")
    )


def _assign_clusters(listeners: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster`` from the lowest-cost of several k-means runs, since one can converge to a poor local optimum."""
    vectors = listeners.withColumn("features", array_to_vector(col("profile")))

    def fit_kmeans(run_seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=run_seed,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster",
        ).fit(vectors)

    for first_seed in range(seed, seed + MAX_RUNS, RESTARTS):
        models = map_concurrently(
            listeners.sparkSession, fit_kmeans, range(first_seed, first_seed + RESTARTS)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if sum(size > 0 for size in best_model.summary.clusterSizes) == num_clusters:
            return best_model.transform(vectors)
    raise VerificationError(
        f"{MAX_RUNS} runs of k-means all left one of {num_clusters} segments empty"
    )
