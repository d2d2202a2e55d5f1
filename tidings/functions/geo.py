"""Geospatial expressions for points, distances and grid cells. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    col,
    cos,
    degrees,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_point(lat: str, lon: str) -> Column:
    """Check that both coordinates are in range. Null and NaN do not pass; (0, 0) is valid."""
    return col(lat).between(-90.0, 90.0) & col(lon).between(-180.0, 180.0)


def make_point(lat: str, lon: str) -> Column:
    """Build a ``struct<lat, lon>``, or null unless both coordinates are in range. Invalid values are not corrected."""
    return when(
        is_valid_point(lat, lon), struct(col(lat).alias("lat"), col(lon).alias("lon"))
    )


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_dlat = sin(radians(col(lat2) - col(lat1)) / 2)
    sin_dlon = sin(radians(col(lon2) - col(lon1)) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_dlon * sin_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(haversine), lit(1.0)))


def cell_row(lat: str, cells_per_degree: int = 1) -> Column:
    """Return the grid row index for a latitude, rounding down. The north pole belongs to the top row."""
    return least(
        floor(col(lat) * cells_per_degree), lit(90 * cells_per_degree - 1)
    ).cast("int")


def cell_column(lon: str, cells_per_degree: int = 1) -> Column:
    """Return the grid column index for a longitude, rounding down. Longitude 180 is the same as -180."""
    return wrap_column(floor(col(lon) * cells_per_degree), cells_per_degree)


def wrap_column(index: Column, cells_per_degree: int = 1) -> Column:
    """Wrap a grid column index that has crossed the antimeridian back into the valid range."""
    half_grid_width = 180 * cells_per_degree
    return (
        pmod(index + half_grid_width, lit(2 * half_grid_width)) - half_grid_width
    ).cast("int")


def cell_rows_in_radius(lat: str, radius_km: float) -> Column:
    """Return the row indices of all one-degree cells that a circle centred at the latitude can overlap."""
    radius_deg = _radius_to_degrees(radius_km)
    min_row = greatest(floor(col(lat) - radius_deg), lit(-90))
    max_row = least(floor(col(lat) + radius_deg), lit(89))
    return sequence(min_row.cast("int"), max_row.cast("int"))


def cell_columns_in_radius(lat: str, lon: str, radius_km: float) -> Column:
    """Return the column indices of all one-degree cells that a circle can overlap: all 360 if it contains a pole."""
    radius_deg = _radius_to_degrees(radius_km)
    half_width = when(F.abs(lat) + radius_deg >= 90, lit(180.0)).otherwise(
        degrees(
            asin(
                least(math.sin(math.radians(radius_deg)) / cos(radians(lat)), lit(1.0))
            )
        )
    )
    column_indices = sequence(
        floor(col(lon) - half_width), floor(col(lon) + half_width)
    )
    return array_distinct(transform(column_indices, lambda index: wrap_column(index)))


def _radius_to_degrees(radius_km: float) -> float:
    # Add a small epsilon so that rounding error cannot exclude a cell on the circle's boundary.
    return math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6
