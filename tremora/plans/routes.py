"""Routing jobs over the request table: resolution, distances, graph, routes and reports.

Jobs that price cells by risk take a ``risk`` table (year, hex_cell, risk_label), for example
``tremora.operators.routing.cell_risk`` of a forest's predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators import routing as rt
from tremora.operators.hexgrid import hex_of
from tremora.plans.analytics import scored_panel
from tremora.session import ensure_checkpoint_dir
from tremora.sources.tables import read_table, table_version


def resolve_route_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve request town names to coordinates; status says which requests are rejected."""
    r = rt.resolve_requests(read_table(spark, data_dir, "trip_requests"), read_table(spark, data_dir, "towns"))
    return r.select("request_id", "year", "mode", "status", "start_lat", "start_lon", "end_lat", "end_lon")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests set aside, with the reason."""
    return resolve_route_requests_job(spark, data_dir).filter(F.col("status") != "ok")


def town_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between every ordered pair of towns."""
    return rt.town_distances(read_table(spark, data_dir, "towns"))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved 'ok' requests with start and goal hexagons."""
    r = rt.resolve_requests(read_table(spark, data_dir, "trip_requests"), read_table(spark, data_dir, "towns"))
    r = r.filter(F.col("status") == "ok")
    return r.select(
        "request_id", "year", "mode", "origin", "destination",
        hex_of(F.col("start_lat"), F.col("start_lon")).alias("start_hex"),
        hex_of(F.col("end_lat"), F.col("end_lon")).alias("goal_hex"),
    )


_SEARCHES: dict[tuple, DataFrame] = {}


def searched_routes(spark: SparkSession, data_dir: str, risk: DataFrame, risk_key: str | None = None) -> DataFrame:
    """Routes in both modes for every distinct (year, origin, destination) among valid requests:
    (year, origin, destination, mode, start, goal, path, cost, distance_km).

    One search serves every routing report. With a ``risk_key`` naming the risk table, the
    result is checkpointed to the shared folder once per session and data folder and reused.
    """
    versions = [table_version(spark, data_dir, name) for name in ("quake_feed", "trip_requests", "towns")]
    key = (spark.sparkContext.applicationId, data_dir, *versions, risk_key)
    if risk_key is not None and key in _SEARCHES:
        return _SEARCHES[key]
    triples = valid_requests(spark, data_dir).select("year", "origin", "destination", "start_hex", "goal_hex").distinct()
    both = triples.withColumn("mode", F.explode(F.array(*[F.lit(m) for m in rt.MODES])))
    pairs = both.select("year", "mode", F.col("start_hex").alias("start"), F.col("goal_hex").alias("goal"))
    routes = rt.route_pairs(spark, pairs, risk)
    keyed = both.select("year", "origin", "destination", "mode", F.col("start_hex").alias("start"), F.col("goal_hex").alias("goal")).join(
        routes, ["year", "mode", "start", "goal"]
    )
    keyed = keyed.checkpoint(eager=True)
    if risk_key is not None:
        _SEARCHES[key] = keyed
    return keyed


def planned_routes(spark: SparkSession, data_dir: str, risk: DataFrame, risk_key: str | None = None) -> DataFrame:
    """Each valid request's route in its own mode and year."""
    found = searched_routes(spark, data_dir, risk, risk_key)
    reqs = valid_requests(spark, data_dir)
    return reqs.join(found.drop("start", "goal"), ["year", "origin", "destination", "mode"], "left").select(
        "request_id", "year", "mode", "path", "cost", "distance_km"
    )


def plan_routes_job(spark: SparkSession, data_dir: str, risk: DataFrame, risk_key: str | None = None) -> DataFrame:
    """Least-cost route of every valid request in its own mode and year."""
    return planned_routes(spark, data_dir, risk, risk_key).select("request_id", "mode", "path", "cost", "distance_km")


def route_steps_job(spark: SparkSession, data_dir: str, risk: DataFrame, risk_key: str | None = None) -> DataFrame:
    return rt.route_steps(planned_routes(spark, data_dir, risk, risk_key), risk)


def route_risk_profile_job(spark: SparkSession, data_dir: str, risk: DataFrame, risk_key: str | None = None) -> DataFrame:
    routes = planned_routes(spark, data_dir, risk, risk_key)
    steps = rt.route_steps(routes, risk)
    return rt.route_risk_profile(steps, routes)


def route_gaps_job(spark: SparkSession, data_dir: str, risk: DataFrame, risk_key: str | None = None) -> DataFrame:
    """Per valid request, how much longer and dearer its safest route is than its shortest."""
    gaps = rt.route_gaps(searched_routes(spark, data_dir, risk, risk_key))
    return valid_requests(spark, data_dir).join(gaps, ["year", "origin", "destination"]).select(
        "request_id", "year", "shortest_hops", "safest_hops", "shortest_cost", "safest_cost", "cost_gap"
    )


def compare_routes_job(spark: SparkSession, data_dir: str, risk: DataFrame, risk_key: str | None = None) -> DataFrame:
    """Both modes for every distinct (year, origin, destination) among valid requests."""
    keyed = searched_routes(spark, data_dir, risk, risk_key)
    keys = ("year", "origin", "destination", "mode")
    steps = rt.route_steps(keyed, risk, keys=keys)
    profiles = rt.route_risk_profile(steps, keyed, keys=keys)
    return rt.compare_routes(profiles)


def plan_routes_on_forest_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and safest route of every valid request, over the risk that the fitted forest predicts."""
    ensure_checkpoint_dir(spark)
    risk = rt.cell_risk(scored_panel(spark, data_dir)).checkpoint()
    keys = ("year", "origin", "destination", "mode")
    found = searched_routes(spark, data_dir, risk, risk_key="forest")
    steps = rt.route_steps(found, risk, keys=keys).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("step", "risk"))).alias("steps"))
    routes = found.join(steps, list(keys), "left").withColumn("risks", F.col("steps.risk"))
    requests = valid_requests(spark, data_dir).select("request_id", "year", "origin", "destination")
    return requests.join(routes, ["year", "origin", "destination"]).select("request_id", "year", "mode", "path", "risks", "cost", "distance_km")
