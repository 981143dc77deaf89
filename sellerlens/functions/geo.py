"""Great-circle distance as a built-in column expression (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG), the usual haversine default.
EARTH_RADIUS_KM = 6371.0088


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_km(
    lat1: str | Column,
    lng1: str | Column,
    lat2: str | Column,
    lng2: str | Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance in km between two points given in degrees.

    Null when any coordinate is null (never NaN). Rounding can push the
    haversine term a hair above 1 for antipodal points; it is clamped with a
    CASE rather than ``least``, because ``least`` skips nulls and would turn an
    unknown point into a half-circumference.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlng = F.radians(_c(lng2)) - F.radians(_c(lng1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(h))
