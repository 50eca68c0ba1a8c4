"""Geospatial expressions using a spherical earth model, with coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

Position = tuple[ColumnOrName, ColumnOrName]
"""A (latitude, longitude) pair."""

FIRST_POSITION: Position = ("latitude_1", "longitude_1")
LAST_POSITION: Position = ("latitude_2", "longitude_2")


def is_valid_position(position: Position) -> Column:
    """Check whether a position is in range and not (0, 0), which receivers send when they have no fix.

    Returns false for a definitely invalid position, and null if a missing coordinate makes the result unknown.
    """
    latitude, longitude = map(as_column, position)
    return (
        (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
        & ((latitude != 0) | (longitude != 0))
    )


def great_circle_km(start: Position, end: Position) -> Column:
    """Compute the distance in km using the haversine formula, which stays accurate for nearby points."""
    (lat_1, lon_1), (lat_2, lon_2) = map(F.radians, start), map(F.radians, end)
    sin_half_dlat = F.sin((lat_2 - lat_1) / 2)
    sin_half_dlon = F.sin((lon_2 - lon_1) / 2)
    haversine = sin_half_dlat**2 + F.cos(lat_1) * F.cos(lat_2) * sin_half_dlon**2
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(haversine), F.sqrt(F.greatest(1 - haversine, F.lit(0.0))))
    )


def track_km() -> Column:
    """Return the distance between a flight's first and last positions, or null unless both are valid."""
    both_valid = is_valid_position(FIRST_POSITION) & is_valid_position(LAST_POSITION)
    return F.when(both_valid, great_circle_km(FIRST_POSITION, LAST_POSITION)).alias(
        "km"
    )


def cartesian_km(position: Position) -> dict[str, Column]:
    """Convert a position to earth-centred x, y and z, which have no discontinuity at the poles or the antimeridian."""
    latitude, longitude = map(F.radians, position)
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }
