"""Spherical geometry as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` is capped at 1 so that
    rounding near antipodes cannot produce NaN, and ``km = 2R·atan2(√a, √(1−a))``.
    Any NULL input gives NULL.  The cap uses ``when`` rather than ``least``
    because ``least`` would turn a NULL ``a`` into 1.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    half_dlat = F.radians((_col(lat2) - _col(lat1)) / 2)
    half_dlon = F.radians((_col(lon2) - _col(lon1)) / 2)
    a = F.pow(F.sin(half_dlat), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(half_dlon), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def grid_cell(c: Column | str, cell_deg: float = 0.01) -> Column:
    """Integer grid index ``floor(value / cell_deg)`` in double arithmetic."""
    return F.floor(_col(c) / F.lit(float(cell_deg))).cast("int")
