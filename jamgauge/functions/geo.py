"""Geospatial distance and grid expressions. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    asinh,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
)

EARTH_RADIUS_METRES = 6_371_000.0
AREA_CELLS_PER_DEGREE = 50


def distance_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = sin_half_dlat * sin_half_dlat + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * (sin_half_dlon * sin_half_dlon)
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def cartesian(lat: Column, lon: Column) -> list[Column]:
    """Return Earth-centred x, y and z in metres, continuous across the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_METRES * cos(radians(lat))
    return [
        (axis_distance * cos(radians(lon))).alias("x"),
        (axis_distance * sin(radians(lon))).alias("y"),
        (EARTH_RADIUS_METRES * sin(radians(lat))).alias("z"),
    ]


def area_cell() -> list[Column]:
    """Return cell_y and cell_x of the grid cell (about 2 km wide) containing `lat` and `lon`."""
    return [
        floor(col("lat") * AREA_CELLS_PER_DEGREE).alias("cell_y"),
        floor(col("lon") * AREA_CELLS_PER_DEGREE).alias("cell_x"),
    ]


def web_tile(zoom: int) -> list[Column]:
    """Return tile_x and tile_y of the Web Mercator tile containing `lat` and `lon`."""
    tiles_per_axis = float(2**zoom)
    northing = asinh(tan(radians("lat"))) / math.pi
    return [
        floor((col("lon") + 180) / 360 * tiles_per_axis).alias("tile_x"),
        floor((1 - northing) / 2 * tiles_per_axis).alias("tile_y"),
    ]
