"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> Column:
    """Check whether latitude and longitude are in range. Return false for null or NaN."""
    return F.coalesce(
        F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False)
    )


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance in km, which is exactly 0 for identical coordinates."""
    sin_half_dlat = F.sin(F.radians(F.col(other_lat) - F.col(lat)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
