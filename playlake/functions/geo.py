"""Coordinate and distance helpers using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: str, longitude: str) -> Column:
    """Return whether the latitude and longitude columns, in degrees, are within their valid ranges."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def normalize_position(latitude: Column, longitude: Column) -> Column:
    """Return ``struct(lat, lon)`` with a canonical longitude at the poles and on the antimeridian."""
    lon = (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    return struct(latitude.alias("lat"), lon.alias("lon"))


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in kilometres between two ``struct(lat, lon)`` columns."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    hav_central_angle = haversine(
        end["lat"] - start["lat"]
    ) + cos_lat_product * haversine(end["lon"] - start["lon"])
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(hav_central_angle), lit(1.0)))


def to_unit_vector(position: Column) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, avoiding edge cases at the antimeridian and the poles."""
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def chord_length(distance_km: float) -> float:
    """Return the Euclidean distance between the unit vectors of two points ``distance_km`` apart."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
