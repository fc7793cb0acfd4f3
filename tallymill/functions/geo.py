"""Distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points in km. Null and NaN inputs propagate.

    The complement of the haversine is computed as the haversine to the antipode. Subtracting from 1
    instead would lose half the significant digits for nearly antipodal points.
    """
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav = _haversine(lat_b - lat_a) + cos_lat_product * _haversine(lon_b - lon_a)
    hav_antipode = _haversine(lat_b + lat_a) + cos_lat_product * _haversine(
        lon_b - lon_a + 180
    )
    half_angle = F.atan2(F.sqrt(F.abs(hav)), F.sqrt(F.abs(hav_antipode)))
    return half_angle * (2 * EARTH_RADIUS_KM)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates `x`, `y` and `z` in metres."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M,
        "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(F.least(chord_m / diameter, F.lit(1.0))) * diameter
