"""Coordinates and distances using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lon: str = "lon", lat: str = "lat") -> Column:
    """Return whether the longitude and latitude, in degrees, are within their valid ranges."""
    return expr(f"abs({lon}) <= 180 AND abs({lat}) <= 90")


def great_circle_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Compute the distance in kilometres between two points using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")


def cartesian_km(lon: str = "lon", lat: str = "lat") -> dict[str, Column]:
    """Convert longitude and latitude to Earth-centred ``x``, ``y`` and ``z`` columns, in kilometres."""
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return {
        "x": expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }
