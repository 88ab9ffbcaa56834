"""Geographic expressions over latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere; null when any input is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    # Clamp rounding error into [0, 1]; least and greatest skip nulls, so keep nulls null.
    a = F.when(a.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), a)))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def within_box(lat: Column, lon: Column, south: float, north: float, west: float, east: float) -> Column:
    """Inclusive box test; null when a coordinate is null, so ``where`` drops the row.

    Plain range comparisons reach the Parquet scan as pushed filters.
    """
    return lat.between(south, north) & lon.between(west, east)
