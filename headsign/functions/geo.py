"""Distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate(
    longitude: str = "longitude", latitude: str = "latitude"
) -> Column:
    """Return true where both longitude and latitude are within their valid ranges."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


def great_circle_metres(
    longitude_a: Column | str,
    latitude_a: Column | str,
    longitude_b: Column | str,
    latitude_b: Column | str,
) -> Column:
    """Return the haversine distance between two points."""
    lon_a, lat_a, lon_b, lat_b = map(
        radians, (longitude_a, latitude_a, longitude_b, latitude_b)
    )
    sin_half_dlat = sin((lat_b - lat_a) / 2)
    sin_half_dlon = sin((lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(lat_a) * cos(lat_b) * sin_half_dlon * sin_half_dlon
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(clamped))


def cartesian_metres(
    longitude: Column | str, latitude: Column | str
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` coordinates.

    A grid over these coordinates needs no special handling at the antimeridian or the poles.
    """
    lon = radians(longitude)
    lat = radians(latitude)
    return {
        "x": EARTH_RADIUS_METRES * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_METRES * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_METRES * sin(lat),
    }


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    angle = min(arc_metres / EARTH_RADIUS_METRES, math.pi)
    return 2 * EARTH_RADIUS_METRES * math.sin(angle / 2)
