"""Geographic expressions on latitude / longitude columns in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_position(lat, lon) -> Column:
    """Usable coordinates: not NULL or NaN, in range, and not both zero."""
    lat, lon = _c(lat), _c(lon)
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
            & ~((lat == 0) & (lon == 0)))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_c(lat1).cast("double")), F.radians(_c(lat2).cast("double"))
    dp = p2 - p1
    dl = F.radians(_c(lon2).cast("double")) - F.radians(_c(lon1).cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def haversine_km_py(lat1, lon1, lat2, lon2) -> float:
    """The same distance in plain Python, for tests and small helpers."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))
