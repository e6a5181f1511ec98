"""Geographic points, distances, grid cells and bounding boxes for spatial joins.

A point stores 3D Cartesian coordinates as well as its latitude and longitude. Chord distance
never exceeds great-circle distance and preserves its ordering, so a 3D grid of cubic cells
needs no special cases at the poles or the antimeridian.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    xxhash64,
)

EARTH_RADIUS_METRES = 6_371_000
AXES = ("x", "y", "z")


def make_point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build a struct with ``lat`` and ``lon`` in radians and ``x``, ``y`` and ``z`` in metres."""
    lat = radians(latitude)
    lon = radians(longitude)
    return struct(
        lat.alias("lat"),
        lon.alias("lon"),
        (EARTH_RADIUS_METRES * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_METRES * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_METRES * sin(lat)).alias("z"),
    )


def haversine_distance(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two points in metres."""
    sin_half_dlat = sin((point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlon = sin((point_b["lon"] - point_a["lon"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(point_a["lat"]) * cos(point_b["lat"]) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points, which is much cheaper than haversine."""
    return _euclidean_norm([point_b[axis] - point_a[axis] for axis in AXES])


def grid_cell_index(point: Column, cell_size: float) -> list[Column]:
    """Return the per-axis indices of the grid cell containing a point."""
    return [floor(point[axis] / cell_size) for axis in AXES]


def grid_cell_hash(point: Column, cell_size: float) -> Column:
    """Return the hash of the grid cell containing a point."""
    return xxhash64(lit(cell_size), *grid_cell_index(point, cell_size))


def nearby_cell_hashes(point: Column, cell_size: float) -> Column:
    """Return the hashes of the eight cells covering a ``cell_size / 2`` radius around a point."""
    lower_indices = [floor(point[axis] / cell_size - 0.5) for axis in AXES]
    cells = product(*((index, index + 1) for index in lower_indices))
    return array(*(xxhash64(lit(cell_size), *cell) for cell in cells))


def bounding_box(point: Column) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of the points' bounding box."""
    return [
        struct(*(agg_func(point[axis]).alias(axis) for axis in AXES)).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def min_box_distance(
    box_a: tuple[Column, Column], box_b: tuple[Column, Column]
) -> Column:
    """Return the minimum Euclidean distance between two ``(low, high)`` bounding boxes."""
    (low_a, high_a), (low_b, high_b) = box_a, box_b
    return _euclidean_norm(
        [
            greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], lit(0.0))
            for axis in AXES
        ]
    )


def max_distance_to_box(point: Column, box: tuple[Column, Column]) -> Column:
    """Return the maximum Euclidean distance from a point to any point in a bounding box."""
    low, high = box
    return _euclidean_norm(
        [greatest(point[axis] - low[axis], high[axis] - point[axis]) for axis in AXES]
    )


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)
