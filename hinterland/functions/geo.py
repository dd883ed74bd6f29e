"""Distances and positions on a spherical Earth. Coordinates are in degrees and not normalised."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hinterland.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0
ANTIPODAL_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def is_located(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are finite. Spark sorts NaN above infinity, so NaN fails too."""
    return (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)


def is_out_of_range(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Check for NaN, a latitude outside [-90, 90] or a longitude outside [-180, 180]."""
    return (F.abs(lat) > 90) | (F.abs(lon) > 180)


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance, or null if any coordinate is null or not finite."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    lat_term = F.sin((phi2 - phi1) * 0.5) ** 2
    lon_term = F.sin((F.radians(lon2) - F.radians(lon1)) * 0.5) ** 2
    haversine = lat_term + F.cos(phi1) * F.cos(phi2) * lon_term
    clipped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.when(
        is_located(lat1, lon1) & is_located(lat2, lon2),
        F.asin(F.sqrt(clipped)) * (2 * EARTH_RADIUS_KM),
    )


def to_unit_vector(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to x, y and z on the unit sphere."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def vector_to_lat_lon(
    x: ColumnOrName, y: ColumnOrName, z: ColumnOrName
) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any length to latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to the corresponding great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(chord_km / diameter, F.lit(1.0))) * diameter
