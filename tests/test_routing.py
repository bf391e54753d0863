"""Routes cost what a shortest-path search over the same edges finds."""

import heapq

import pytest
from pyspark.sql import functions as F

from tremora.operators import route_search
from tremora.operators.hexgrid import Box, routing_cells
from tremora.operators.routing import route_gaps, route_pairs, weighted_hex_edges


def least_costs(edges, start):
    found, queue = {}, [(0.0, start)]
    while queue:
        cost, cell = heapq.heappop(queue)
        if cell not in found:
            found[cell] = cost
            for after, weight in edges.get(cell, []):
                heapq.heappush(queue, (cost + weight, after))
    return found


@pytest.mark.parametrize("side", [32, 3])
def test_costs_equal_single_source_search(spark, monkeypatch, side):
    """With small regions, routes cross many of them."""
    monkeypatch.setattr(route_search, "REGION_SIDE", side)
    box = Box(35.0, 35.9, 140.0, 141.2)
    cells = routing_cells(spark, box).select("hex_cell")
    label = F.element_at(F.array(F.lit("Low"), F.lit("Medium"), F.lit("High")), (F.pmod(F.xxhash64("hex_cell"), F.lit(3)) + 1).cast("int"))
    risk = cells.select(F.lit(2024).alias("year"), "hex_cell", label.alias("risk_label")).cache()
    names = sorted(r.hex_cell for r in cells.collect())
    pairs = [(2024, mode, names[0], goal) for mode in ("safest", "shortest") for goal in (names[-1], names[len(names) // 2])]
    routes = route_pairs(spark, spark.createDataFrame(pairs, "year int, mode string, start string, goal string"), risk, box=box).collect()
    assert len(routes) == 4
    for mode in ("safest", "shortest"):
        edges = {}
        for e in weighted_hex_edges(spark, risk, 2024, box=box).where(F.col("mode") == mode).collect():
            edges.setdefault(e.src, []).append((e.dst, e.weight))
        costs = least_costs(edges, names[0])
        for r in routes:
            if r.mode == mode:
                assert r.cost == pytest.approx(costs[r.goal], rel=1e-9)
                steps = [dict(edges[a])[b] for a, b in zip(r.path[:-1], r.path[1:])]
                assert sum(steps) == pytest.approx(r.cost, rel=1e-9)


def test_gap_between_safest_and_shortest(spark):
    far = float("inf")
    rows = [
        (2024, "A", "B", "shortest", ["1", "2"], 5.0),
        (2024, "A", "B", "safest", ["1", "3", "2"], 7.25),
        (2024, "A", "C", "shortest", None, far),
        (2024, "A", "C", "safest", None, far),
    ]
    routes = spark.createDataFrame(rows, "year int, origin string, destination string, mode string, path array<string>, cost double")
    got = {r.destination: tuple(r)[3:] for r in route_gaps(routes).collect()}
    assert got == {"B": (1, 2, 5.0, 7.25, 2.25), "C": (None, None, far, far, None)}
