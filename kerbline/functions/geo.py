"""The city bounding box, its grid, and distances and directions between points given in degrees.

All formulas cast their inputs to double first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite, as_double

# Bounding box of New York City, in degrees.
WEST = -74.05
EAST = -73.7
SOUTH = 40.5
NORTH = 41.0

# Grid over the bounding box: cell size in degrees, and cells per row. Cell 0 is the north-west corner.
CELL_WIDTH = 0.0014
CELL_HEIGHT = 0.00125
GRID_COLUMNS = 250

KM_PER_DEGREE = 110.25
EARTH_RADIUS_KM = 6372.795
DEGREES_PER_DIRECTION = 45


class Point(NamedTuple):
    """A longitude/latitude pair, given as columns or column names."""

    lon: Column | str
    lat: Column | str

    def doubles(self) -> tuple[Column, Column]:
        return as_double(self.lon), as_double(self.lat)


def in_city(point: Point) -> Column:
    """Check if the point is in the bounding box. NaN is outside; null yields null, which filters drop."""
    lon, lat = point.doubles()
    return lon.between(WEST, EAST) & lat.between(SOUTH, NORTH)


def grid_x(point: Point) -> Column:
    return F.floor((-WEST - F.abs(as_double(point.lon))) / CELL_WIDTH)


def grid_y(point: Point) -> Column:
    return F.floor((NORTH - as_double(point.lat)) / CELL_HEIGHT)


def cell_number(x: Column, y: Column) -> Column:
    return (x + GRID_COLUMNS * y).try_cast("int")


def grid_cell(point: Point) -> Column:
    """Return the point's cell id, or null if it isn't finite. The grid extends beyond the bounding box."""
    x = as_double(grid_x(point))
    y = as_double(grid_y(point))
    return F.when(is_finite(*point), cell_number(x, y))


def cell_x(cell: Column) -> Column:
    return cell % GRID_COLUMNS


def cell_y(cell: Column) -> Column:
    return F.call_function("div", cell, F.lit(GRID_COLUMNS)).cast("int")


def cell_centre(cell: Column) -> Point:
    """Return the centre of a cell inside the bounding box, as 32-bit floats."""
    lon = -(-WEST - CELL_WIDTH * cell_x(cell) - CELL_WIDTH / 2)
    lat = NORTH - CELL_HEIGHT * cell_y(cell) - CELL_HEIGHT / 2
    return Point(lon.cast("float"), lat.cast("float"))


def _offsets(origin: Point, target: Point, true_scale: bool) -> tuple[Column, Column]:
    """Return the east and north offsets of ``origin`` from ``target``, in degrees of latitude."""
    (origin_lon, origin_lat), (target_lon, target_lat) = (
        origin.doubles(),
        target.doubles(),
    )
    scale = F.cos(F.radians(target_lat) if true_scale else target_lat)
    return (origin_lon - target_lon) * scale, origin_lat - target_lat


def planar_km(origin: Point, target: Point, true_scale: bool = False) -> Column:
    """Return the equirectangular distance, scaling longitude by the cosine of the target's latitude.

    By default the cosine is given degrees instead of radians, to match the fleet's existing metrics.
    Set ``true_scale`` to convert to radians and get the actual ground distance in kilometres.
    """
    east, north = _offsets(origin, target, true_scale)
    return KM_PER_DEGREE * F.sqrt(north * north + east * east)


def latitude_bounds(lat: Column | str, radius_km: Column) -> tuple[Column, Column]:
    """Return the latitude range covering all points within a planar radius, padded for rounding error."""
    radius_degrees = radius_km / KM_PER_DEGREE + 1e-9 * (1 + radius_km + F.abs(lat))
    return as_double(lat) - radius_degrees, as_double(lat) + radius_degrees


def approach_angle(origin: Point, target: Point, true_scale: bool = False) -> Column:
    """Return the origin's angle relative to the target in whole degrees (-1 to 359); 179 if coincident."""
    east, north = _offsets(origin, target, true_scale)
    degrees = F.degrees(F.atan2(north, east)).try_cast("int")
    return F.when((east == 0) & (north == 0), 0).otherwise(degrees) + 179


def direction_bucket(angle: Column) -> Column:
    """Bucket an approach angle into one of eight sectors."""
    return F.call_function("div", angle, F.lit(DEGREES_PER_DIRECTION)).cast("int")


def great_circle_km(origin: Point, target: Point) -> Column:
    """Return the great-circle distance, which is exactly 0 for equal points and bit-for-bit symmetric.

    The central angle is twice the arctangent of the chord between the points divided by the chord to
    the antipode. This is numerically stable for both nearby and antipodal points.
    """
    components = list(zip(unit_vector(origin), unit_vector(target)))
    chord_squared = sum((a - b) * (a - b) for a, b in components)
    antipodal_chord_squared = sum((a + b) * (a + b) for a, b in components)
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(chord_squared), F.sqrt(antipodal_chord_squared))
    )


def unit_vector(point: Point) -> tuple[Column, Column, Column]:
    lon, lat = (F.radians(degrees) for degrees in point.doubles())
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
