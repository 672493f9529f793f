"""Great-circle distance between two points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions._col import as_col

# Mean Earth radius in kilometres used for shipping distances.
EARTH_RADIUS_KM = 6371.0


def distance_km(
    lng1: Column | str,
    lat1: Column | str,
    lng2: Column | str,
    lat2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL.

    The haversine term is clamped to 1 with ``when`` rather than ``least``,
    because ``least(1, NULL)`` is 1 and would turn a missing coordinate into
    half the Earth's circumference.
    """
    phi1, phi2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(as_col(lng2)) - F.radians(as_col(lng1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))
