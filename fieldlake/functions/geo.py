"""Geospatial helpers using Earth-centred Cartesian coordinates, in kilometres.

Chord distance increases monotonically with great-circle distance, so a 3D grid supports neighbour
search without special cases at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        *(
            (coord * EARTH_RADIUS_KM).alias(axis)
            for axis, coord in zip(AXES, unit_vector)
        )
    )


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    x, y, z = (point_a[axis] - point_b[axis] for axis in AXES)
    return F.sqrt(x * x + y * y + z * z)


def arc_to_chord(distance_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def chord_to_arc(chord_km: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(chord_km / (2 * EARTH_RADIUS_KM))


def grid_cell_id(
    point: Column, cell_size: float, offset: tuple[float, ...] = (0.0, 0.0, 0.0)
) -> Column:
    """Return the ID of the grid cell containing ``point`` after translating it by ``offset``."""
    indices = (
        F.floor((point[axis] + delta) / cell_size) for axis, delta in zip(AXES, offset)
    )
    return F.concat_ws(":", *indices, F.lit(f"{cell_size:g}"))
