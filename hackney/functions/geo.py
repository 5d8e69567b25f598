"""Great-circle distance and pickup grid cells as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lon1: Column | str,
    lat1: Column | str,
    lon2: Column | str,
    lat2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance in km between two points given in degrees.

    Longitude comes first.  ``a`` is capped at 1 so that rounding can never
    make ``sqrt(1 - a)`` NaN; a null (or NaN) coordinate gives a null
    distance, so the result is never NaN.
    """
    lam1, phi1 = F.radians(_col(lon1)), F.radians(_col(lat1))
    lam2, phi2 = F.radians(_col(lon2)), F.radians(_col(lat2))
    half_dlat = F.sin((phi2 - phi1) / 2)
    half_dlon = F.sin((lam2 - lam1) / 2)
    a = half_dlat * half_dlat + F.cos(phi1) * F.cos(phi2) * half_dlon * half_dlon
    # NaN sorts above every number in Spark, so it must become null before
    # the cap, or a garbage coordinate would read as half the globe.
    a = F.nanvl(a, F.lit(None).cast("double"))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def trip_distance_km() -> Column:
    """Distance between a trip's pickup and drop-off positions."""
    return haversine_km("lon_start", "lat_start", "lon_end", "lat_end")


def grid_cell(degrees: Column | str, cells_per_degree: int = 100) -> Column:
    """Index of the grid cell holding a coordinate; floors, so -73.951 -> -7396."""
    return F.floor(_col(degrees) * cells_per_degree).cast("bigint")
