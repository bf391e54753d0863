"""Route planning over the hexagon grid for whole tables of requests.

* ``resolve_requests`` matches town names exactly and sets aside invalid requests.
* ``cell_risk`` turns predictions into a risk label per (year, hexagon).
* ``weighted_hex_edges`` prices each edge by the risk of the hexagon it enters.
* ``plan_routes`` finds least-cost paths for every request at once (see ``route_search``).
* ``route_steps``, ``route_risk_profile``, ``route_gaps`` and ``compare_routes`` report on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions.expressions import haversine_km
from tremora.operators.hexgrid import DEFAULT_GRID, ROUTING_BOX, Box, HexGrid, hex_edges, hex_of
from tremora.operators.lookups import checked_broadcast
from tremora.operators.route_search import centre_of, risk_factor, route_pairs

MODES = ("safest", "shortest")
RISK_POINTS = {"High": 20, "Medium": 5, "Low": 1}


def resolve_requests(requests: DataFrame, towns: DataFrame) -> DataFrame:
    """Match origin and destination to town names exactly; status 'ok', 'unknown_town' or
    'same_town', with the matched coordinates (null when unmatched)."""
    t = checked_broadcast(towns.select("town_name", "latitude", "longitude"))
    o = t.select(F.col("town_name").alias("origin"), F.col("latitude").alias("start_lat"), F.col("longitude").alias("start_lon"))
    d = t.select(F.col("town_name").alias("destination"), F.col("latitude").alias("end_lat"), F.col("longitude").alias("end_lon"))
    r = requests.join(o, "origin", "left").join(d, "destination", "left")
    status = (
        F.when(F.col("start_lat").isNull() | F.col("end_lat").isNull(), "unknown_town")
        .when(F.col("origin") == F.col("destination"), "same_town")
        .otherwise("ok")
    )
    return r.withColumn("status", status)


def town_distances(towns: DataFrame) -> DataFrame:
    """Great-circle km between every ordered pair of distinct towns (a bounded lookup)."""
    a = towns.select(F.col("town_id").alias("from_town"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    b = checked_broadcast(towns.select(F.col("town_id").alias("to_town"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")))
    pairs = a.join(b, F.col("from_town") != F.col("to_town"))
    return pairs.select("from_town", "to_town", haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("km"))


def cell_risk(pred: DataFrame, grid: HexGrid = DEFAULT_GRID, offset: float = 0.5) -> DataFrame:
    """Predicted label per (year, hexagon at grid cell + offset); when several cells share a
    hexagon, the one of largest (grid_lat, grid_lon) wins."""
    keyed = pred.select(
        "year",
        hex_of(F.col("grid_lat").cast("double") + offset, F.col("grid_lon").cast("double") + offset, grid).alias("hex_cell"),
        "grid_lat",
        "grid_lon",
        "predicted_risk_label",
    )
    return keyed.groupBy("year", "hex_cell").agg(
        F.max_by("predicted_risk_label", F.struct("grid_lat", "grid_lon")).alias("risk_label")
    )


def weighted_hex_edges(spark: SparkSession, risk: DataFrame, year: int, box: Box = ROUTING_BOX, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Edges of the routing graph for one year in both modes: risk of the entered cell and
    weight = km x its factor (unknown cells are Low)."""
    edges = hex_edges(spark, box, grid).select("src", "dst", "km")
    r = risk.filter(F.col("year") == year).select(F.col("hex_cell").alias("dst"), F.col("risk_label").alias("dst_risk"))
    e = edges.join(checked_broadcast(r), "dst", "left").withColumn("dst_risk", F.coalesce(F.col("dst_risk"), F.lit("Low")))
    e = e.withColumn("mode", F.explode(F.array(*[F.lit(m) for m in MODES])))
    return e.select("mode", "src", "dst", "dst_risk", "km", (F.col("km") * risk_factor(F.col("mode"), F.col("dst_risk"))).alias("weight"))


def plan_routes(spark: SparkSession, requests: DataFrame, risk: DataFrame, **kwargs) -> DataFrame:
    """Least-cost routes for ``requests(request_id, year, mode, start_hex, goal_hex)``: one row
    per request with (request_id, mode, path, cost, distance_km). Requests sharing a year, mode
    and start share one search."""
    reqs = requests.select("request_id", "year", "mode", F.col("start_hex").alias("start"), F.col("goal_hex").alias("goal"))
    routes = route_pairs(spark, reqs, risk, **kwargs)
    return reqs.join(routes, ["year", "mode", "start", "goal"], "left").select("request_id", "year", "mode", "path", "cost", "distance_km")


def route_steps(routes: DataFrame, risk: DataFrame, grid: HexGrid = DEFAULT_GRID, keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per cell of each path: step, centre, risk for the route's year, leg and
    running distance. ``routes`` carries the keys, year and path."""
    keys = list(keys)
    steps = routes.filter(F.col("path").isNotNull()).select(*keys, "year", F.posexplode("path").alias("step", "hex_cell"))
    c_lat, c_lon = centre_of(F.col("hex_cell"), grid)
    steps = steps.withColumn("centre_lat", c_lat).withColumn("centre_lon", c_lon)
    steps = steps.join(risk.select("year", "hex_cell", F.col("risk_label").alias("risk")), ["year", "hex_cell"], "left").withColumn(
        "risk", F.coalesce(F.col("risk"), F.lit("Low"))
    )
    w = Window.partitionBy(*keys).orderBy("step")
    leg = F.coalesce(haversine_km(F.lag("centre_lat").over(w), F.lag("centre_lon").over(w), F.col("centre_lat"), F.col("centre_lon")), F.lit(0.0))
    steps = steps.withColumn("leg_km", leg).withColumn("cum_km", F.sum("leg_km").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return steps.select(*keys, F.col("step").cast("int").alias("step"), "hex_cell", "centre_lat", "centre_lon", "risk", "leg_km", "cum_km")


def route_risk_profile(steps: DataFrame, routes: DataFrame, keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Per routed request: cells per risk label (start included), total, km and risk score."""
    keys = list(keys)
    counts = steps.groupBy(*keys).agg(
        F.count_if(F.col("risk") == "High").cast("bigint").alias("high_cells"),
        F.count_if(F.col("risk") == "Medium").cast("bigint").alias("medium_cells"),
        F.count_if(F.col("risk") == "Low").cast("bigint").alias("low_cells"),
        F.count("*").cast("bigint").alias("cells"),
    )
    extra = [c for c in ("mode",) if c not in keys]
    out = counts.join(routes.select(*keys, *extra, "distance_km"), keys)
    score = F.col("high_cells") * RISK_POINTS["High"] + F.col("medium_cells") * RISK_POINTS["Medium"] + F.col("low_cells") * RISK_POINTS["Low"]
    return out.select(*keys, *extra, "high_cells", "medium_cells", "low_cells", "cells", "distance_km", score.cast("bigint").alias("risk_score"))


def route_gaps(routes: DataFrame) -> DataFrame:
    """Hops and cost of the shortest and the safest route per (year, origin, destination), and the
    gap between the costs. Without a path the costs are infinite, and hops and gap null."""

    def of(mode: str, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("mode") == mode, value))

    hops, cost = (F.array_size("path") - 1).cast("int"), F.col("cost")
    both = routes.groupBy("year", "origin", "destination").agg(
        of("shortest", hops).alias("shortest_hops"),
        of("safest", hops).alias("safest_hops"),
        of("shortest", cost).alias("shortest_cost"),
        of("safest", cost).alias("safest_cost"),
    )
    gap = F.round(F.col("safest_cost") - F.col("shortest_cost"), 3) + F.lit(0.0)  # no negative zero
    return both.withColumn("cost_gap", F.when(F.col("safest_hops").isNotNull() & F.col("shortest_hops").isNotNull(), gap))


def compare_routes(profiles: DataFrame) -> DataFrame:
    """Shortest against safest per (year, origin, destination): km, high and medium cells,
    high-risk cells avoided and whether the safest route lowers High or Medium cells."""
    p = profiles
    agg = p.groupBy("year", "origin", "destination").agg(
        F.max(F.when(F.col("mode") == "shortest", F.col("distance_km"))).alias("shortest_km"),
        F.max(F.when(F.col("mode") == "safest", F.col("distance_km"))).alias("safest_km"),
        F.max(F.when(F.col("mode") == "shortest", F.col("high_cells"))).alias("shortest_high"),
        F.max(F.when(F.col("mode") == "safest", F.col("high_cells"))).alias("safest_high"),
        F.max(F.when(F.col("mode") == "shortest", F.col("medium_cells"))).alias("shortest_medium"),
        F.max(F.when(F.col("mode") == "safest", F.col("medium_cells"))).alias("safest_medium"),
    )
    return agg.select(
        "*",
        (F.col("shortest_high") - F.col("safest_high")).alias("high_avoided"),
        ((F.col("safest_high") < F.col("shortest_high")) | (F.col("safest_medium") < F.col("shortest_medium"))).alias("improved"),
    )
