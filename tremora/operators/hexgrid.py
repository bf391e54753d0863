"""A regional hexagonal grid of about 253 km^2 cells, as native column expressions.

Points are projected with an equal-area cylindrical projection about a standard parallel
(x = R * lon * cos(phi0), y = R * sin(lat) / cos(phi0), R = 6371 km, lon and lat in radians)
and binned into pointy-top hexagons of side ``side_km`` by axial coordinates with cube
rounding. Cell ids are ``"q:r"`` text. The grid is regional: it does not handle the poles or
the antimeridian. Routing treats ids as opaque, so any other hex grid's tables also work.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions.expressions import EARTH_RADIUS_KM, haversine_km

# Six axial neighbour offsets (dq, dr) of a hexagon.
NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1))


@dataclass(frozen=True)
class HexGrid:
    side_km: float = 9.87
    standard_parallel: float = 36.0

    @property
    def cos0(self) -> float:
        return math.cos(math.radians(self.standard_parallel))

    @property
    def area_km2(self) -> float:
        return 1.5 * math.sqrt(3.0) * self.side_km**2


DEFAULT_GRID = HexGrid()


@dataclass(frozen=True)
class Box:
    lat_min: float = 20.0
    lat_max: float = 48.0
    lon_min: float = 120.0
    lon_max: float = 150.0


ROUTING_BOX = Box()


def _axial(lat: Column, lon: Column, grid: HexGrid) -> tuple[Column, Column]:
    x = F.lit(EARTH_RADIUS_KM * grid.cos0) * F.radians(lon)
    y = F.lit(EARTH_RADIUS_KM / grid.cos0) * F.sin(F.radians(lat))
    q = (x / F.lit(math.sqrt(3.0)) - y / F.lit(3.0)) / F.lit(grid.side_km)
    r = F.lit(2.0) * y / F.lit(3.0 * grid.side_km)
    return q, r


def hex_axial(lat: Column, lon: Column, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Struct (q, r) of the hexagon holding each point: cube rounding, where the coordinate with
    the largest rounding change is recomputed from the other two."""
    qf, rf = _axial(lat, lon, grid)
    sf = -qf - rf
    rq, rr, rs = F.round(qf), F.round(rf), F.round(sf)
    dq, dr, ds = F.abs(rq - qf), F.abs(rr - rf), F.abs(rs - sf)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.struct(q.cast("bigint").alias("q"), r.cast("bigint").alias("r"))


def hex_id(q: Column, r: Column) -> Column:
    return F.concat(q.cast("string"), F.lit(":"), r.cast("string"))


def hex_of(lat: Column, lon: Column, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Hex id ``"q:r"`` of the hexagon holding each point."""
    a = hex_axial(lat, lon, grid)
    return F.when(lat.isNull() | lon.isNull(), F.lit(None).cast("string")).otherwise(hex_id(a["q"], a["r"]))


def parse_hex(cell: Column) -> tuple[Column, Column]:
    parts = F.split(cell, ":")
    return parts.getItem(0).cast("bigint"), parts.getItem(1).cast("bigint")


def _unproject(x: Column, y: Column, grid: HexGrid) -> tuple[Column, Column]:
    lat = F.degrees(F.asin(F.least(F.greatest(y * F.lit(grid.cos0 / EARTH_RADIUS_KM), F.lit(-1.0)), F.lit(1.0))))
    lon = F.degrees(x / F.lit(EARTH_RADIUS_KM * grid.cos0))
    return lat, lon


def hex_centre(q: Column, r: Column, grid: HexGrid = DEFAULT_GRID) -> tuple[Column, Column]:
    """(lat, lon) of a hexagon's centre."""
    s = grid.side_km
    x = F.lit(math.sqrt(3.0) * s) * (q.cast("double") + r.cast("double") / 2.0)
    y = F.lit(1.5 * s) * r.cast("double")
    return _unproject(x, y, grid)


def bin_to_hex(df: DataFrame, lat: str = "latitude", lon: str = "longitude", grid: HexGrid = DEFAULT_GRID, out: str = "hex_cell") -> DataFrame:
    return df.withColumn(out, hex_of(F.col(lat), F.col(lon), grid))


def hex_geometry(cells: DataFrame, cell: str = "hex_cell", grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Add each cell's centre and its ring of six (lat, lon) vertices."""
    q, r = parse_hex(F.col(cell))
    c_lat, c_lon = hex_centre(q, r, grid)
    s = grid.side_km
    cx = F.lit(math.sqrt(3.0) * s) * (q.cast("double") + r.cast("double") / 2.0)
    cy = F.lit(1.5 * s) * r.cast("double")
    vertices = []
    for k in range(6):
        ang = math.radians(60 * k - 30)
        vlat, vlon = _unproject(cx + F.lit(s * math.cos(ang)), cy + F.lit(s * math.sin(ang)), grid)
        vertices.append(F.struct(vlat.alias("lat"), vlon.alias("lon")))
    return cells.withColumn("centre_lat", c_lat).withColumn("centre_lon", c_lon).withColumn("ring", F.array(*vertices))


def _axial_bounds(box: Box, grid: HexGrid) -> tuple[int, int, int, int]:
    def proj(lat, lon):
        x = EARTH_RADIUS_KM * grid.cos0 * math.radians(lon)
        y = EARTH_RADIUS_KM / grid.cos0 * math.sin(math.radians(lat))
        return (x / math.sqrt(3.0) - y / 3.0) / grid.side_km, 2.0 * y / (3.0 * grid.side_km)

    corners = [proj(la, lo) for la in (box.lat_min, box.lat_max) for lo in (box.lon_min, box.lon_max)]
    qs = [c[0] for c in corners]
    rs = [c[1] for c in corners]
    return math.floor(min(qs)) - 2, math.ceil(max(qs)) + 2, math.floor(min(rs)) - 2, math.ceil(max(rs)) + 2


def _centre_in_box(lat: Column, lon: Column, box: Box) -> Column:
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def routing_cells(spark: SparkSession, box: Box = ROUTING_BOX, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Every hexagon whose centre lies in the box (bounds inclusive), with its centre.

    Generated in parallel from ``spark.range`` over the axial bounding range of the box.
    """
    q0, q1, r0, r1 = _axial_bounds(box, grid)
    rows = spark.range(r0, r1 + 1).select(F.col("id").alias("r"))
    cand = rows.withColumn("q", F.explode(F.sequence(F.lit(q0), F.lit(q1))))
    c_lat, c_lon = hex_centre(F.col("q"), F.col("r"), grid)
    cand = cand.select("q", "r", c_lat.alias("centre_lat"), c_lon.alias("centre_lon"))
    return cand.filter(_centre_in_box(F.col("centre_lat"), F.col("centre_lon"), box)).select(
        hex_id(F.col("q"), F.col("r")).alias("hex_cell"), "q", "r", "centre_lat", "centre_lon"
    )


def hex_edges(spark: SparkSession, box: Box = ROUTING_BOX, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Directed edges from each routing hexagon to its neighbours whose centre is in the box,
    with the great-circle distance between centres in km. Narrow: no join is needed."""
    cells = routing_cells(spark, box, grid)
    offsets = F.array(*[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr")) for dq, dr in NEIGHBOUR_OFFSETS])
    e = cells.select("hex_cell", "q", "r", "centre_lat", "centre_lon", F.explode(offsets).alias("o"))
    nq, nr = F.col("q") + F.col("o.dq"), F.col("r") + F.col("o.dr")
    n_lat, n_lon = hex_centre(nq, nr, grid)
    e = e.select(
        F.col("hex_cell").alias("src"),
        hex_id(nq, nr).alias("dst"),
        F.col("centre_lat").alias("src_lat"),
        F.col("centre_lon").alias("src_lon"),
        n_lat.alias("dst_lat"),
        n_lon.alias("dst_lon"),
    ).filter(_centre_in_box(F.col("dst_lat"), F.col("dst_lon"), box))
    return e.withColumn("km", haversine_km(F.col("src_lat"), F.col("src_lon"), F.col("dst_lat"), F.col("dst_lon")))
