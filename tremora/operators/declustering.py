"""Separating mainshocks from their foreshocks and aftershocks, and how often mainshocks recur.

An event of magnitude M opens a window around itself that grows with M, in km and in days. From the
strongest event down, each event outside the windows of all stronger mainshocks is a mainshock.

That order is kept without going through the events one by one. They are decided in levels of
magnitude. Before a level starts, all events in windows of stronger levels are gone, so few
neighbours are left however dense the catalog is. Within a level, tasks decide blocks of space and
time side by side. An event waits for the next round only if a neighbour from another block that
could claim it is still open.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions.expressions import EARTH_RADIUS_KM, exact_decimal, haversine_km
from tremora.operators.panel import add_cell
from tremora.operators.zones import tag_regions
from tremora.session import ensure_checkpoint_dir, ship_code

# Lower magnitude bounds of the levels: each holds about ten times the events of the one before.
LEVELS = (6.0, 5.0, float("-inf"))
DAY_MICROS = 86_400_000_000


class Block(NamedTuple):
    degrees: int
    days: int


# Tasks decide large blocks, so that few events wait for a neighbour. Events look for their mainshock
# in small ones, which hold few mainshocks besides those whose windows reach the event.
DECIDED_BLOCK, SEARCHED_BLOCK = Block(6, 3 * 365), Block(1, 365)

CATALOG_FLOOR = 4.0
MAGNITUDE_STEP = 0.1
RECURRENCE_MAGNITUDES = (5.0, 6.0, 7.0, 8.0)

_BLOCK = ["lat_block", "lon_block", "day_block"]
_POINT = ["event_code", "micros", "latitude", "longitude", "mag"]
_DECIDED = "event_code string, micros long, latitude double, longitude double, mag double, mainshock boolean"


def window_km(mag: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def window_days(mag: Column) -> Column:
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def _degree_block(degree: Column, size: Block) -> Column:
    return F.floor(degree / size.degrees)


def _day_block(micros: Column, size: Block) -> Column:
    return F.floor(micros / (size.days * DAY_MICROS))


def _around_globe(block: Column, size: Block) -> Column:
    return F.pmod(block, F.lit(360 // size.degrees))


def _with_own_block(events: DataFrame, size: Block) -> DataFrame:
    return (
        events.withColumn("lat_block", _degree_block(F.col("latitude"), size))
        .withColumn("lon_block", _around_globe(_degree_block(F.col("longitude"), size), size))
        .withColumn("day_block", _day_block(F.col("micros"), size))
    )


def _with_reached_blocks(events: DataFrame, size: Block) -> DataFrame:
    """One copy of each event for every block that its window may touch, its own included."""
    lat, lon, mag = F.col("latitude"), F.col("longitude"), F.col("mag")
    angle = window_km(mag) / EARTH_RADIUS_KM + 1e-9
    up = F.degrees(angle)
    # The widest meridians that a circle touches; a circle around a pole touches all of them.
    aside = F.when(F.abs(lat) + up < 90, F.degrees(F.asin(F.least(F.sin(angle) / F.cos(F.radians(lat)), F.lit(1.0))))).otherwise(180.0)
    west = _degree_block(lon - aside, size)
    east = F.least(_degree_block(lon + aside, size), west + (360 // size.degrees - 1))
    span = (window_days(mag) * DAY_MICROS + 1).cast("long")
    return (
        events.withColumn("lat_block", F.explode(F.sequence(_degree_block(lat - up, size), _degree_block(lat + up, size))))
        .withColumn("lon_block", F.explode(F.sequence(west, east)))
        .withColumn("lon_block", _around_globe(F.col("lon_block"), size))
        .withColumn("day_block", F.explode(F.sequence(_day_block(F.col("micros") - span, size), _day_block(F.col("micros") + span, size))))
    )


def _decide_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Decide a block's own events as far as its neighbours allow; null marks those still open."""
    rows = rows.sort_values(["mag", "micros", "event_code"], ascending=[False, True, True], ignore_index=True)
    micros, mag = rows["micros"].to_numpy(), rows["mag"].to_numpy()
    lat, lon = np.radians(rows["latitude"].to_numpy()), np.radians(rows["longitude"].to_numpy())
    km = 10 ** (0.1238 * mag + 0.983)
    days = 10 ** np.where(mag >= 6.5, 0.032 * mag + 2.7389, 0.5409 * mag - 0.547)
    known, own = rows["mainshock"].eq(True).to_numpy(), rows["own"].to_numpy()
    claimed, maybe = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    main = np.zeros(len(rows), bool)
    for i in range(len(rows)):
        if claimed[i]:
            continue
        main[i] = known[i] or (own[i] and not maybe[i])
        near = i + 1 + np.flatnonzero(np.abs(micros[i + 1 :] - micros[i]) / DAY_MICROS <= days[i])
        half = np.sin((lat[near] - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[near]) * np.sin((lon[near] - lon[i]) / 2) ** 2
        near = near[2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1))) <= km[i]]
        (claimed if main[i] else maybe)[near] = True
    verdict = pd.Series(np.where(claimed, False, True), dtype="boolean").mask(~claimed & ~main)
    return rows[_POINT].assign(mainshock=verdict)[own]


def _mainshocks(level: DataFrame) -> DataFrame:
    """The mainshocks among events that no stronger level has claimed."""
    ship_code()
    # A stated number of partitions keeps small rounds on all cores.
    tasks = int(level.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = level.select(*_POINT, F.lit(None).cast("boolean").alias("mainshock"))
    while True:
        own = reduce(lambda a, b: a & b, [F.col(b) == F.col(f"own_{b}") for b in _BLOCK])
        placed = _with_own_block(state, DECIDED_BLOCK).withColumnsRenamed({b: f"own_{b}" for b in _BLOCK})
        copies = _with_reached_blocks(placed, DECIDED_BLOCK).withColumn("own", own).select(*_BLOCK, *_POINT, "mainshock", "own")
        decided = copies.repartition(tasks, *_BLOCK).groupBy(*_BLOCK).applyInPandas(_decide_block, _DECIDED)
        state = decided.where("mainshock is null or mainshock").checkpoint()
        if state.where("mainshock is null").isEmpty():
            return state.select(*_POINT)


def decluster(events: DataFrame) -> DataFrame:
    """One row per event with its role, its mainshock and how far from it the event lies.

    ``events`` has one row per ``event_code`` with ``time``, ``latitude``, ``longitude`` and ``mag``,
    none of them null. A dependent event belongs to the strongest mainshock whose window holds it;
    of equal magnitudes the earlier event is stronger, then the one with the smaller code.
    """
    ensure_checkpoint_dir(events.sparkSession)
    columns = ["event_code", "time", "latitude", "longitude", "mag"]
    rest = events.select(*columns, F.unix_micros("time").alias("micros")).checkpoint()
    parts = []
    for floor in LEVELS:
        mains = _with_reached_blocks(_mainshocks(rest.where(F.col("mag") >= floor)), SEARCHED_BLOCK)
        mains = mains.select(*_BLOCK, *[F.col(c).alias(f"main_{c}") for c in _POINT])
        days = (F.col("micros") - F.col("main_micros")) / DAY_MICROS
        km = haversine_km(F.col("main_latitude"), F.col("main_longitude"), F.col("latitude"), F.col("longitude"))
        strength = F.struct((-F.col("main_mag")).alias("weakness"), F.col("main_micros").alias("micros"), F.col("main_event_code").alias("code"))
        own_strength = F.struct((-F.col("mag")).alias("weakness"), F.col("micros").alias("micros"), F.col("event_code").alias("code"))
        held = (F.abs(days) <= window_days(F.col("main_mag"))) & (km <= window_km(F.col("main_mag"))) & (strength <= own_strength)
        hits = _with_own_block(rest, SEARCHED_BLOCK).join(mains, _BLOCK).where(held)
        best = hits.groupBy("event_code").agg(F.min(F.struct(strength.alias("main"), days.alias("days"), km.alias("km"))).alias("best"))
        judged = rest.join(best, "event_code", "left").checkpoint()
        parts.append(judged.where("best is not null").select(*columns, F.col("best.main.code").alias("main_code"), "best.days", "best.km"))
        rest = judged.where("best is null").drop("best")
    found = reduce(DataFrame.unionByName, parts)
    role = F.when(F.col("main_code") == F.col("event_code"), "mainshock").when(F.col("days") < 0, "foreshock").otherwise("aftershock")
    return found.select(*columns, role.alias("role"), "main_code", "days", "km")


def zone_recurrence(mainshocks: DataFrame, boxes: DataFrame, years: int) -> DataFrame:
    """Observed and expected mainshocks per seismic zone from magnitudes 5, 6, 7 and 8 up.

    The b-value, by which rates fall with magnitude, is the maximum-likelihood estimate from the
    zone's mean magnitude. Zones without a mainshock have no row. ``years`` is the
    length of the catalog.
    """
    strong = add_cell(mainshocks.where(F.col("mag") >= CATALOG_FLOOR))
    placed = tag_regions(strong.select("grid_lat", "grid_lon", "mag"), boxes)
    counts = [F.count_if(F.col("mag") >= m).alias(f"from_{i}") for i, m in enumerate(RECURRENCE_MAGNITUDES)]
    zones = placed.groupBy("zone_name").agg(F.count("*").alias("n"), F.avg(exact_decimal("mag")).cast("double").alias("mean_mag"), *counts)
    bands = F.array(*[F.struct(F.lit(m).alias("min_mag"), F.col(f"from_{i}").alias("observed")) for i, m in enumerate(RECURRENCE_MAGNITUDES)])
    b_value = F.log10(F.exp(F.lit(1.0))) / (F.col("mean_mag") - (CATALOG_FLOOR - MAGNITUDE_STEP / 2))
    rate = F.col("n") / F.lit(years) * F.pow(F.lit(10.0), -F.col("b_value") * (F.col("min_mag") - CATALOG_FLOOR))
    return (
        zones.select("zone_name", "n", b_value.alias("b_value"), F.inline(bands))
        .withColumn("yearly_rate", rate)
        .select("zone_name", "min_mag", "observed", "b_value", "yearly_rate", (1 / F.col("yearly_rate")).alias("return_years"))
    )
