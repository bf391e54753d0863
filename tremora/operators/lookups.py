"""Small lookup tables (region boxes, known events, landmarks, towns) joined to larger tables.

A lookup is broadcast only after its row count is checked against a bound; a larger one is
left to Spark's own join planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def in_box(lat, lon, box_prefix: str = "") -> F.Column:
    p = box_prefix
    return (
        (lat >= F.col(f"{p}lat_min"))
        & (lat <= F.col(f"{p}lat_max"))
        & (lon >= F.col(f"{p}lon_min"))
        & (lon <= F.col(f"{p}lon_max"))
    )
