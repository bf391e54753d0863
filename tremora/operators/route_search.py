"""Least-cost paths over the hexagon graph for many pairs of hexagons at once.

The graph is cut into square regions of hexagons. A round of the search takes all hexagons at which
some start's paths enter a region, finds the least costs across that region in one task, and hands
on the costs of the hexagons just outside it and of goals inside. So the rounds grow with the number of
regions that a route crosses, not with its hexagons. A start's costs stop spreading where not even
the straight line to any of its goals could lower that goal's cost. In the end each route is a
short chain of legs across regions, and tasks fill in the hexagons of every distinct leg once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions.expressions import haversine_km
from tremora.operators.hexgrid import DEFAULT_GRID, ROUTING_BOX, Box, HexGrid, hex_centre, hex_edges, parse_hex
from tremora.session import ensure_checkpoint_dir, ship_code

LOG = logging.getLogger(__name__)

# Cost factor of entering a hexagon of each risk label, per routing mode.
RISK_FACTORS = {"safest": {"High": 20.0, "Medium": 5.0, "Low": 1.0}, "shortest": {"High": 1.0, "Medium": 1.0, "Low": 1.0}}

# Hexagons along a region's sides, and starts whose costs one task finds together.
REGION_SIDE, STARTS_AT_ONCE = 32, 64

_SEARCH = ["mode", "risk_year", "start"]
_ENTRY = [*_SEARCH, "cell"]
# What tasks return: hexagons reached around regions, and the hexagons of legs.
_CROSSED = {"mode": pa.string(), "risk_year": pa.int32(), "start": pa.string(), "cell": pa.string(), "cost": pa.float64(), "pred": pa.string()}
_LEGS = {"mode": pa.string(), "risk_year": pa.int32(), "pred": pa.string(), "cell": pa.string(), "hexes": pa.list_(pa.string()), "km": pa.float64()}


def risk_factor(mode: Column, risk: Column) -> Column:
    safest = RISK_FACTORS["safest"]
    return F.when(mode == "shortest", F.lit(1.0)).when(risk == "High", F.lit(safest["High"])).when(risk == "Medium", F.lit(safest["Medium"])).otherwise(F.lit(safest["Low"]))


def centre_of(cell: Column, grid: HexGrid) -> tuple[Column, Column]:
    return hex_centre(*parse_hex(cell), grid)


def _in_box(cell: Column, box: Box, grid: HexGrid) -> Column:
    lat, lon = centre_of(cell, grid)
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max) & cell.isNotNull()


def _region(cell: Column) -> Column:
    q, r = parse_hex(cell)
    return F.concat_ws(":", F.floor(q / REGION_SIDE), F.floor(r / REGION_SIDE))


class RegionGraph:
    """The edges that leave a region's hexagons, priced for one mode and year."""

    def __init__(self, edges: list, risks: list | None):
        sources, targets = (np.array([e[c] for e in edges], dtype=str) for c in ("src", "dst"))
        self.cells = np.unique(np.concatenate([sources, targets]))
        self.source, self.target = self.number(sources), self.number(targets)
        self.km = np.array([e["km"] for e in edges])
        factor = np.ones(len(self.cells))
        for risk in risks if risks is not None else []:
            at = int(np.searchsorted(self.cells, risk["cell"]))
            if at < len(self.cells) and self.cells[at] == risk["cell"]:
                factor[at] = risk["factor"]
        self.weight = self.km * factor[self.target]
        # Edges in groups in which no target comes twice, so that a group can be applied at once.
        order = np.argsort(self.target, kind="stable")
        self.into = np.searchsorted(self.target[order], np.arange(len(self.cells) + 1))
        self.order = order
        turn = np.arange(len(order)) - self.into[self.target[order]]
        self.groups = [order[turn == i] for i in range(turn.max(initial=-1) + 1)]

    def number(self, cells: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cells, cells)

    def outside(self) -> np.ndarray:
        out = np.ones(len(self.cells), bool)
        out[self.source] = False
        return out

    def spread(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least costs (starts x cells) from the given ones, and the cell at which each path entered."""
        entry = np.broadcast_to(np.arange(costs.shape[1]), costs.shape).copy()
        changed = True
        while changed:
            changed = False
            for group in self.groups:
                source, target = self.source[group], self.target[group]
                through = costs[:, source] + self.weight[group]
                better = through < costs[:, target]
                if better.any():
                    changed = True
                    costs[:, target] = np.where(better, through, costs[:, target])
                    entry[:, target] = np.where(better, entry[:, source], entry[:, target])
        return costs, entry

    def path(self, costs: np.ndarray, start: int, end: int) -> tuple[list[str], float]:
        """The cells after ``start`` on the least path to ``end``, and its length in km."""
        found, km = [], 0.0
        while end != start:
            edges = self.order[self.into[end] : self.into[end + 1]]
            edge = edges[np.argmin(costs[self.source[edges]] + self.weight[edges])]
            found.append(str(self.cells[end]))
            km += float(self.km[edge])
            end = int(self.source[edge])
        return found[::-1], km


def _crossed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs of the hexagons around each region, and of the goals in it, from those where paths enter."""
    for batch in batches:
        found = {c: [] for c in _CROSSED}
        for row in batch.to_pylist():
            graph = RegionGraph(row["edges"], row["risks"])
            starts, at = np.unique([e["start"] for e in row["entries"]], return_inverse=True)
            cells = graph.number(np.array([e["cell"] for e in row["entries"]], dtype=str))
            costs = np.full((len(starts), len(graph.cells)), np.inf)
            costs[at, cells] = [e["cost"] for e in row["entries"]]
            costs, entry = graph.spread(costs)
            wanted = graph.outside()
            if row["goals"] is not None:
                wanted[graph.number(np.array(row["goals"], dtype=str))] = True
            i, j = np.nonzero(np.isfinite(costs) & wanted & (entry != np.arange(len(graph.cells))))
            found["mode"] += [row["mode"]] * len(i)
            found["risk_year"] += [row["risk_year"]] * len(i)
            found["start"] += starts[i].tolist()
            found["cell"] += graph.cells[j].tolist()
            found["cost"] += costs[i, j].tolist()
            found["pred"] += graph.cells[entry[i, j]].tolist()
        yield pa.record_batch([pa.array(found[c], kind) for c, kind in _CROSSED.items()], list(_CROSSED))


def _legs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hexagons of each leg: a least path within the region that holds its first hexagon."""
    for batch in batches:
        found = {c: [] for c in _LEGS}
        for row in batch.to_pylist():
            graph = RegionGraph(row["edges"], row["risks"])
            starts, at = np.unique([leg["pred"] for leg in row["legs"]], return_inverse=True)
            costs = np.full((len(starts), len(graph.cells)), np.inf)
            costs[np.arange(len(starts)), graph.number(starts)] = 0.0
            costs, _ = graph.spread(costs)
            for leg, i in zip(row["legs"], at):
                hexes, km = graph.path(costs[i], int(graph.number(leg["pred"])), int(graph.number(leg["cell"])))
                for name, value in zip(found, (row["mode"], row["risk_year"], leg["pred"], leg["cell"], hexes, km)):
                    found[name].append(value)
        yield pa.record_batch([pa.array(found[c], kind) for c, kind in _LEGS.items()], list(_LEGS))


def _improvable(goals: Column, cell: Column, cost: Column, grid: HexGrid) -> Column:
    """Whether a path through ``cell`` could still lower the cost of a goal: no edge costs less than its km."""
    lat, lon = centre_of(cell, grid)
    return F.exists(goals, lambda g: g["best"].isNull() | (cost + haversine_km(lat, lon, g["lat"], g["lon"]) * (1 - 1e-9) < g["best"] - 1e-9))


def route_pairs(
    spark: SparkSession,
    pairs_in: DataFrame,
    risk: DataFrame,
    box: Box = ROUTING_BOX,
    grid: HexGrid = DEFAULT_GRID,
    max_rounds: int = 1000,
) -> DataFrame:
    """Least-cost routes for distinct ``(year, mode, start, goal)`` hexagon pairs.

    Returns (year, mode, start, goal, path, cost, distance_km). Same start and goal:
    ([cell], 0, 0); start or goal outside the routing box, or no path: (null, +inf, 0).
    Raises RuntimeError if costs still improve after ``max_rounds`` rounds.
    """
    ensure_checkpoint_dir(spark)
    ship_code()
    reqs = pairs_in.select("year", "mode", "start", "goal").distinct()
    # Shortest routes are the same in all years.
    reqs = reqs.withColumn("risk_year", F.when(F.col("mode") == "shortest", F.lit(0)).otherwise(F.col("year").cast("int"))).checkpoint()
    routable = reqs.where((F.col("start") != F.col("goal")) & _in_box(F.col("start"), box, grid) & _in_box(F.col("goal"), box, grid))
    lat, lon = centre_of(F.col("goal"), grid)
    goals = routable.select(*_SEARCH, "goal", lat.alias("lat"), lon.alias("lon")).distinct().cache()

    # One row per region of the routing box, whose size doesn't depend on the data.
    edges = hex_edges(spark, box, grid).select(_region(F.col("src")).alias("region"), F.struct("src", "dst", "km").alias("edge"))
    inside = goals.select(_region(F.col("goal")).alias("region"), "goal").groupBy("region").agg(F.collect_set("goal").alias("goals"))
    regions = edges.groupBy("region").agg(F.collect_list("edge").alias("edges")).join(inside, "region", "left").checkpoint()
    # Hexagons that cost more than their km, with the regions from which an edge leads to them.
    risky = risk.where(F.col("risk_label").isin("High", "Medium")).select(
        F.lit("safest").alias("mode"), F.col("year").cast("int").alias("risk_year"), F.col("hex_cell").alias("cell"), risk_factor(F.lit("safest"), F.col("risk_label")).alias("factor")
    )
    ends = edges.select("region", F.col("edge.dst").alias("cell")).distinct()
    risks = risky.join(goals.select("mode", "risk_year").distinct(), ["mode", "risk_year"]).join(ends, "cell")
    risks = risks.groupBy("mode", "risk_year", "region").agg(F.collect_list(F.struct("cell", "factor")).alias("risks")).checkpoint()

    slots = 4 * max(spark.sparkContext.defaultParallelism, 1)

    def with_graph(rows: DataFrame) -> DataFrame:
        # A fixed number of partitions: few rows, but each is much work.
        spread = rows.join(risks, ["mode", "risk_year", "region"], "left").repartition(slots, "mode", "risk_year", "region")
        return spread.join(F.broadcast(regions), "region")

    state = goals.select(*_SEARCH).distinct().select(*_SEARCH, F.col("start").alias("cell"), F.lit(0.0).alias("cost"), F.lit(None).cast("string").alias("pred")).checkpoint()
    bucket = F.pmod(F.xxhash64("start"), F.lit(1 + state.select("start").distinct().count() // STARTS_AT_ONCE)).alias("bucket")
    frontier, rounds = state, 0
    while not frontier.isEmpty():
        if rounds == max_rounds:
            raise RuntimeError(f"route costs still improve after {max_rounds} rounds")
        rounds += 1
        known = state.select(*_SEARCH, F.col("cell").alias("goal"), F.col("cost").alias("best"))
        packed = goals.join(known, [*_SEARCH, "goal"], "left").groupBy(*_SEARCH).agg(F.collect_list(F.struct("lat", "lon", "best")).alias("goals"))
        entries = frontier.groupBy("mode", "risk_year", _region(F.col("cell")).alias("region"), bucket).agg(F.collect_list(F.struct("start", "cell", "cost")).alias("entries"))
        step = with_graph(entries).mapInArrow(_crossed, "mode string, risk_year int, start string, cell string, cost double, pred string")
        step = step.join(packed, _SEARCH).where(_improvable(F.col("goals"), F.col("cell"), F.col("cost"), grid))
        best = step.groupBy(*_ENTRY).agg(F.min(F.struct("cost", "pred")).alias("new"))
        merged = state.select(*_ENTRY, F.struct("cost", "pred").alias("old")).join(best, _ENTRY, "full_outer")
        better = F.col("old").isNull() | F.coalesce(F.col("new.cost") < F.col("old.cost") * (1 - 1e-12), F.lit(False))
        merged = merged.select(*_ENTRY, F.when(better, F.col("new")).otherwise(F.col("old")).alias("now"), better.alias("improved"))
        # Written to the shared folder, so that a lost executor costs at most one round.
        merged = merged.select(*_ENTRY, "now.*", "improved").checkpoint()
        state, frontier = merged.drop("improved"), merged.where("improved").drop("improved")
    LOG.info("route search converged after %d rounds", rounds)

    # Follow the legs of each route back from its goal; there are at most as many as rounds.
    chain = goals.select(*_SEARCH, "goal", F.col("goal").alias("cell"), F.lit(0).alias("step")).join(state, _ENTRY)
    chains = [chain]
    for step in range(1, rounds + 1):
        back = chains[-1].where("pred is not null").select(*_SEARCH, "goal", F.col("pred").alias("cell"), F.lit(step).alias("step")).join(state, _ENTRY).checkpoint()
        if back.isEmpty():
            break
        chains.append(back)
    walk = chains[0]
    for part in chains[1:]:
        walk = walk.unionByName(part)
    walk = walk.checkpoint()
    legs = walk.where("pred is not null").select("mode", "risk_year", "pred", "cell").distinct()
    legs = legs.groupBy("mode", "risk_year", _region(F.col("pred")).alias("region")).agg(F.collect_list(F.struct("pred", "cell")).alias("legs"))
    legs = with_graph(legs).mapInArrow(_legs, "mode string, risk_year int, pred string, cell string, hexes array<string>, km double")
    parts = walk.where("pred is not null").select(*_SEARCH, "goal", "step", "pred", "cell").join(legs, ["mode", "risk_year", "pred", "cell"])
    paths = parts.groupBy(*_SEARCH, "goal").agg(F.sort_array(F.collect_list(F.struct("step", "hexes")), asc=False).alias("parts"), F.sum("km").alias("km"))
    costs = chain.select(*_SEARCH, "goal", "cost")
    found = paths.join(costs, [*_SEARCH, "goal"]).select(*_SEARCH, "goal", F.concat(F.array("start"), F.flatten("parts.hexes")).alias("path"), "cost", "km")

    out = reqs.join(found, [*_SEARCH, "goal"], "left")
    same = F.col("start") == F.col("goal")
    return out.select(
        "year",
        "mode",
        "start",
        "goal",
        F.when(same, F.array("start")).otherwise(F.col("path")).alias("path"),
        F.when(same, F.lit(0.0)).otherwise(F.coalesce("cost", F.lit(float("inf")))).alias("cost"),
        F.when(same, F.lit(0.0)).otherwise(F.coalesce("km", F.lit(0.0))).alias("distance_km"),
    )
