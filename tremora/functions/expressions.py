"""Column expressions used across jobs. All are native Spark expressions (no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_index(c: Column | str, size: float = 1.0) -> Column:
    """Grid cell index of a coordinate: nearest multiple of ``size``, halves to even (36.5 -> 36)."""
    x = col_or_name(c)
    if size == 1.0:
        return F.bround(x, 0).cast("int")
    return F.bround(x / F.lit(size), 0).cast("int")


def energy(mag: Column | str) -> Column:
    """Energy proxy of one event, 10^(1.5 * magnitude); null magnitude gives null."""
    return F.pow(F.lit(10.0), F.lit(1.5) * col_or_name(mag))


def exact_decimal(c: Column | str) -> Column:
    """Cast a measurement to a decimal so that sums and means do not depend on summation order."""
    return col_or_name(c).cast("decimal(24,6)")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km (atan2 form, inner term clamped to [0, 1])."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance in plain Python, for bounds and tests."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(max(a, 0.0), 1.0)
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when the quotient is undefined (0/0 or x/0)."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def round_half_up(c: Column, decimals: int) -> Column:
    """Round half away from zero at ``decimals`` places, before formatting numbers as text."""
    scale = 10.0 ** decimals
    x = col_or_name(c)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
