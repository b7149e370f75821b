"""Distances on a spherical Earth, and a spatial grid index for neighbor searches.

Points are Cartesian coordinates, ``struct<x, y, z>`` in kilometres from the Earth's centre, and
grid cells are cubes, so neither the date line nor the poles need special handling.
"""

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
MIN_CUBE_KM = 0.01

Box = tuple[Column, Column]


def position(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    # Adding zero normalizes -0.0 to 0.0, so identical locations produce identical keys.
    return F.struct(
        *(
            (component * EARTH_RADIUS_KM + 0.0).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def chord_km(start: Column, end: Column) -> Column:
    """Return the Euclidean distance between two points, at most their great-circle distance."""
    return _length(start[axis] - end[axis] for axis in AXES)


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two points."""
    return arc_km(chord_km(start, end))


def arc_km(chord_length_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(chord_length_km / diameter, F.lit(1.0))) * diameter


def arc_to_chord_km(arc_length_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return math.sin(min(arc_length_km / diameter, math.pi / 2)) * diameter


def within_km(start: Column, end: Column, radius_km: float) -> Column:
    """Return whether the great-circle distance is within the radius; cheaper than computing it."""
    return chord_km(start, end) <= arc_to_chord_km(radius_km)


def box(struct_name: str | None = None) -> Box:
    """Return the bounding box defined by the ``low`` and ``high`` columns or struct fields."""
    prefix = f"{struct_name}." if struct_name else ""
    return F.col(f"{prefix}low"), F.col(f"{prefix}high")


def point_box(point_col: str = "point") -> Box:
    """Return the zero-size bounding box of a point."""
    return F.col(point_col), F.col(point_col)


def gap_km(one: Box, other: Box) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes; zero if they overlap."""
    gaps = (
        F.greatest(one[0][a] - other[1][a], other[0][a] - one[1][a], F.lit(0))
        for a in AXES
    )
    return _length(gaps)


def span_km(one: Box, other: Box) -> Column:
    """Return the maximum Euclidean distance between points in two bounding boxes."""
    return _length(
        F.greatest(one[1][a] - other[0][a], other[1][a] - one[0][a]) for a in AXES
    )


def grid_cell_id(point: Column, cell_size_km: Column | float) -> Column:
    """Return the point's grid cell id. Ids are unique for cells of at least ``MIN_CUBE_KM``."""
    x, y, z = (_encode_axis(point[axis], cell_size_km, axis) for axis in AXES)
    return x + y + z


def nearby_grid_cell_ids(
    point: Column, cell_size_km: Column | float, search_radius_km: Column | float
) -> Column:
    """Return up to eight cell ids near a point. The radius must be under half the cell size."""
    encoded_bounds = (
        [
            _encode_axis(point[axis] + offset, cell_size_km, axis)
            for offset in (-search_radius_km, search_radius_km)
        ]
        for axis in AXES
    )
    return F.array_distinct(
        F.array(*(x + y + z for x, y, z in product(*encoded_bounds)))
    )


def fine_grid_cell_id(point: Column, radius_km: float) -> Column:
    """Return the point's cell id in a grid where any two points in a cell are within the radius."""
    cell_size_km = arc_to_chord_km(radius_km) / 1.7321
    if cell_size_km < MIN_CUBE_KM:
        raise ValueError(f"A radius of {radius_km} km is too small for the grid")
    return grid_cell_id(point, cell_size_km)


def _length(parts: Iterable[Column]) -> Column:
    dx, dy, dz = parts
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _encode_axis(coordinate: Column, cell_size_km: Column | float, axis: str) -> Column:
    return F.floor(coordinate / cell_size_km) * 2 ** (21 * AXES.index(axis))
