"""Geospatial column expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def has_valid_position() -> Column:
    """Check whether `latitude` and `longitude` are in range and not both 0 (no GPS fix)."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90.0, 90.0)
        & longitude.between(-180.0, 180.0)
        & ((latitude != 0.0) | (longitude != 0.0))
    )


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two structs with `latitude` and `longitude`."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    h = haversine(b["latitude"] - a["latitude"]) + cos_lat_product * haversine(
        b["longitude"] - a["longitude"]
    )
    distance = 2 * EARTH_RADIUS_KM * asin(sqrt(least(h, lit(1.0))))
    return when(a.isNotNull() & b.isNotNull(), distance)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the `cell_y` and `cell_x` indices of a valid position on a latitude-longitude grid."""
    return [
        floor(col(axis) * cells_per_degree).try_cast("int").alias(name)
        for axis, name in (("latitude", "cell_y"), ("longitude", "cell_x"))
    ]


def to_ecef_km() -> dict[str, Column]:
    """Convert to ECEF `x`, `y` and `z`, which are continuous at the poles and the antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }
