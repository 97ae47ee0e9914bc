"""Positions and distances on a spherical Earth.

A position is an (x, y, z) struct representing a point on the unit sphere. This avoids special cases
for the poles and the antimeridian, and chord distance gives the same ordering as great-circle
distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, degrees, hypot, radians, sin, sqrt, struct

from starmart.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def vector(*components: Column) -> Column:
    """Build an (x, y, z) struct."""
    return struct(
        *(value.alias(axis) for axis, value in zip(AXES, components, strict=True))
    )


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert latitude and longitude in degrees to a position on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return vector(
        cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    )


def latitude_of(point: ColumnOrName) -> Column:
    """Return a position's latitude in degrees."""
    point = as_column(point)
    return degrees(atan2(point["z"], hypot(point["x"], point["y"])))


def longitude_of(point: ColumnOrName) -> Column:
    """Return a position's longitude in degrees."""
    point = as_column(point)
    return degrees(atan2(point["y"], point["x"]))


def length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(F.pow(x, 2) + F.pow(y, 2) + F.pow(z, 2))


def chord_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two positions, in Earth radii."""
    a, b = as_column(a), as_column(b)
    return length(*(a[axis] - b[axis] for axis in AXES))


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance: exactly 0 for equal positions, null if either is null."""
    a, b = as_column(a), as_column(b)
    sum_norm = length(*(a[axis] + b[axis] for axis in AXES))
    return 2 * EARTH_RADIUS_KM * atan2(chord_distance(a, b), sum_norm)
