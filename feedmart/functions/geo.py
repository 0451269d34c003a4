"""Coordinates and distances on a spherical Earth. A point is a struct with latitude and longitude fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are both non-null and within range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def to_cartesian(point: Column) -> list[Column]:
    """Convert a point to Earth-centred x, y, z in metres, which are continuous at the antimeridian and poles."""
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return [
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    ]


def haversine_distance_m(origin: Column, destination: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return F.pow(
            F.sin(F.radians(destination[coordinate] - origin[coordinate]) / 2), 2
        )

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    hav_central_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))
