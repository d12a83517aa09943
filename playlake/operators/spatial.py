"""Exact geospatial neighbour counts and nearest-neighbour search at any point density.

Points with the same position are merged into one weighted location, and locations are indexed in a
3D grid around the unit sphere. Each location then probes the surrounding cells. A cell entirely
within the radius is counted in bulk, a cell entirely outside it is pruned, and only cells with few
locations are compared pairwise. All other cells are subdivided and probed again.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from playlake.functions import geo
from playlake.operators.joins import lookup
from playlake.operators.partitioning import get_shuffle_partitions, union_all
from playlake.operators.ranking import top_per_group
from playlake.sources.scratch import materialize, materialize_with_metrics

CELL_SIZE = 128
_AXES = ("x", "y", "z")
_DIVISIONS = 4
# Tolerance on the unit sphere: well above floating-point error, but under 0.1 mm on Earth.
_MARGIN = 1e-11


def find_neighbours_within(
    points: DataFrame, radius_km: float, *, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``(id, neighbours, nearest_id, nearest_km)`` for each ``(id, latitude, longitude)`` point.

    Ids must be unique. Ties for the nearest neighbour are broken by the smallest id, and the nearest
    neighbour is null if none is within ``radius_km``. ``cell_size`` affects only performance.
    """
    if radius_km < 0:
        raise ValueError(f"radius_km must not be negative, got {radius_km}")
    position = geo.normalize_position(col("latitude"), col("longitude"))
    point_positions = materialize(points.select("id", position.alias("position")))
    locations = materialize(_group_by_position(point_positions))

    neighbour_stats = _search_neighbours(locations, radius_km, cell_size).groupBy(
        "position"
    )
    neighbour_stats = neighbour_stats.agg(
        F.sum("reached").alias("reached"), F.min("nearest").alias("nearest")
    )
    joined = lookup(
        point_positions, locations.join(neighbour_stats, "position"), "position"
    )
    colocated_id = when(col("id") == col("first_id"), col("second_id")).otherwise(
        col("first_id")
    )
    return joined.select(
        "id",
        (col("reached") - 1).alias("neighbours"),
        coalesce(colocated_id, "nearest.id").alias("nearest_id"),
        when(colocated_id.isNotNull(), 0.0)
        .otherwise(col("nearest.km"))
        .alias("nearest_km"),
    )


def _group_by_position(points: DataFrame) -> DataFrame:
    """Return each position with its point count, two smallest point ids and unit vector."""
    top_two = top_per_group(points, ["position"], ["id"], 2).groupBy("position")
    ids = top_two.agg(
        F.min("id").alias("first_id"),
        F.max(when(col("rank") == 2, col("id"))).alias("second_id"),
    )
    weights = points.groupBy("position").agg(count("*").alias("weight"))
    return weights.join(ids, "position").withColumns(
        geo.to_unit_vector(col("position"))
    )


def _search_neighbours(
    locations: DataFrame, radius_km: float, cell_size: int
) -> DataFrame:
    """Return partial results ``(position, reached, nearest)``. The counts include a location's own points."""
    radius = geo.chord_length(radius_km)
    side = 2 * (radius + 2 * _MARGIN)
    probe_cols = ["position", "weight", *_AXES]
    probes = locations.repartition(
        get_shuffle_partitions(locations), "position"
    ).select(
        *probe_cols,
        lit(True).alias("uncounted"),
        explode(_neighbouring_cells(side)).alias("address"),
    )
    indexed = locations.withColumn("address", _grid_cell(side))
    partial_results = []
    while True:
        indexed = indexed.withColumn("cell", _grid_cell(side))
        cells, metrics = materialize_with_metrics(
            _compute_bounding_boxes(indexed), largest=F.max("places")
        )
        should_split = (col("places") > cell_size) & lit(side > _MARGIN)
        is_last_level = (metrics["largest"] or 0) <= cell_size or side <= _MARGIN

        classified = materialize(
            _classify_cells(lookup(probes, cells, "address"), radius)
        )
        partial_results.append(
            classified.where("enclosed").select(
                "position", col("cell_weight").alias("reached")
            )
        )
        pending_probes = classified.where(col("uncounted") | col("may_hold_nearest"))
        partial_results.append(
            _compare(pending_probes.where(~should_split), indexed, radius_km)
        )
        if is_last_level:
            return union_all(partial_results)

        probes = pending_probes.where(should_split).select(
            *probe_cols, "uncounted", col("cell").alias("address")
        )
        indexed = lookup(
            locations.withColumn("cell", _grid_cell(side)),
            cells.where(should_split),
            "cell",
            "left_semi",
        )
        indexed = indexed.withColumnRenamed("cell", "address")
        side /= _DIVISIONS


def _grid_cell(side: float) -> Column:
    return struct(*(floor(col(axis) / side).alias(axis) for axis in _AXES))


def _neighbouring_cells(side: float) -> Column:
    """Return the eight cells that a ball of radius ``side / 2`` around the location can intersect."""
    corner = {axis: floor(col(axis) / side - 0.5) for axis in _AXES}
    return array(
        *(
            struct(
                *(
                    (corner[axis] + offset).alias(axis)
                    for axis, offset in zip(_AXES, offsets)
                )
            )
            for offsets in product((0, 1), repeat=len(_AXES))
        )
    )


def _compute_bounding_boxes(locations: DataFrame) -> DataFrame:
    """Return each cell's size and the bounding box of its locations. ``address`` is the join key for probes."""
    return locations.groupBy("address", "cell").agg(
        count("*").alias("places"),
        F.sum("weight").alias("cell_weight"),
        *(F.min(axis).alias(f"{axis}_from") for axis in _AXES),
        *(F.max(axis).alias(f"{axis}_to") for axis in _AXES),
    )


def _classify_cells(probes: DataFrame, radius: float) -> DataFrame:
    """Use bounding boxes to flag probed cells that can be counted in bulk or may contain the nearest neighbour."""
    gaps = [
        (col(f"{axis}_from") - col(axis), col(axis) - col(f"{axis}_to"))
        for axis in _AXES
    ]
    min_dist = sqrt(
        sum(F.pow(greatest(below, above, lit(0.0)), 2) for below, above in gaps)
    )
    max_dist = sqrt(sum(F.pow(least(below, above), 2) for below, above in gaps))
    intersecting = probes.withColumns({"near": min_dist, "far": max_dist}).where(
        col("near") <= radius + _MARGIN
    )

    has_other_location = (col("places") > 1) | (col("near") > 0)
    nearest_upper_bound = F.min(when(has_other_location, col("far"))).over(
        Window.partitionBy("position")
    )
    is_enclosed = col("far") < radius - _MARGIN
    is_nearest_candidate = has_other_location & (
        col("near") <= nearest_upper_bound + _MARGIN
    )
    return intersecting.select(
        "position",
        "weight",
        *_AXES,
        "cell",
        "places",
        "cell_weight",
        (col("uncounted") & is_enclosed).alias("enclosed"),
        (col("uncounted") & ~is_enclosed).alias("uncounted"),
        ((col("weight") == 1) & is_nearest_candidate).alias("may_hold_nearest"),
    )


def _compare(probes: DataFrame, locations: DataFrame, radius_km: float) -> DataFrame:
    """Compare each probe with every location in the small cell that it targets.

    Chord distance decides nearly all pairs. Only those on the radius boundary need the great-circle distance.
    """
    others = locations.select(
        "cell", struct("position", "weight", "first_id", *_AXES).alias("other")
    )
    distance_km = geo.haversine_km(col("position"), col("other.position"))
    deltas = [col(axis) - col(f"other.{axis}") for axis in _AXES]
    excess = sqrt(sum(delta * delta for delta in deltas)) - geo.chord_length(radius_km)
    within_radius = (excess < -_MARGIN) | (
        (excess <= _MARGIN) & (distance_km <= radius_km)
    )

    probes = probes.repartition(get_shuffle_partitions(probes), "position")
    matches = lookup(probes.where("uncounted"), others, "cell").where(within_radius)
    candidates = lookup(probes.where("may_hold_nearest"), others, "cell").where(
        within_radius
    )
    nearest = candidates.where(col("position") != col("other.position")).select(
        "position",
        struct(distance_km.alias("km"), col("other.first_id").alias("id")).alias(
            "nearest"
        ),
    )
    return union_all(
        [
            matches.groupBy("position").agg(F.sum("other.weight").alias("reached")),
            nearest,
        ]
    )
