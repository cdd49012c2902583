"""Geospatial expressions for points, grid cells and distances. Points use the `longitude` and `latitude` columns."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, floor, radians, sin, sqrt

from beatbook.functions.numbers import to_microdegrees

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Return whether both coordinates are non-null and are not the (0, 0) placeholder for a withheld location."""
    longitude = col("longitude")
    latitude = col("latitude")
    return (
        longitude.isNotNull()
        & latitude.isNotNull()
        & ((longitude != 0) | (latitude != 0))
    )


def grid_cell(coordinate: Column, cell_degrees: Decimal) -> Column:
    """Return the grid cell index: the coordinate divided by the cell size, rounded down.

    Uses integer microdegrees so floating-point error cannot assign a boundary point to the wrong cell.
    """
    return floor(to_microdegrees(coordinate) / int(cell_degrees * 1_000_000))


def great_circle_metres(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in metres.

    Decimal subtraction gives exactly zero for identical points and equal distances for mirrored points.
    """
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def to_ecef(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred `x`, `y` and `z` in metres, avoiding edge cases at the poles and date line."""
    lon = radians(longitude)
    lat = radians(latitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def point_key() -> Column:
    """Encode a row's coordinates as a single numeric join key."""
    return to_microdegrees(col("longitude")) * 4_000_000_000 + to_microdegrees(
        col("latitude")
    )
