"""Geospatial functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges in degrees."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_metres(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    haversine = F.least(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon,
        F.lit(1.0),
    )
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(haversine))


def to_cartesian_metres(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y``, ``z``, continuous across the poles and date line."""
    axis_distance = EARTH_RADIUS_METRES * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_METRES * F.sin(F.radians(latitude)),
    }
