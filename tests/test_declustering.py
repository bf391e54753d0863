"""Roles of events against a search that goes through them one by one, from the strongest down.
The events are made up for the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tremora.functions.expressions import haversine_km_py
from tremora.operators import declustering as dec
from tremora.plans import hazard


def one_by_one(events):
    mains, found = [], {}
    for code, time, lat, lon, mag in sorted(events, key=lambda e: (-e[4], e[1], e[0])):
        for main, main_time, main_lat, main_lon, main_mag in mains:
            days = (time - main_time) / dt.timedelta(days=1)
            km = haversine_km_py(main_lat, main_lon, lat, lon)
            limit = 10 ** (0.032 * main_mag + 2.7389 if main_mag >= 6.5 else 0.5409 * main_mag - 0.547)
            if abs(days) <= limit and km <= 10 ** (0.1238 * main_mag + 0.983):
                found[code] = ("foreshock" if days < 0 else "aftershock", main, days, km)
                break
        else:
            mains.append((code, time, lat, lon, mag))
            found[code] = ("mainshock", code, 0.0, 0.0)
    return found


def random_events(seed, n):
    rng = random.Random(seed)
    # a dense sequence, the date line, a pole and scattered events; many equal magnitudes and times
    centres = [(38.0, 142.0, 0.6), (38.0, 142.0, 0.6), (10.0, 179.9, 0.8), (89.7, 0.0, 0.3), (30.0, 130.0, 8.0)]
    out = []
    for i in range(n):
        lat, lon, spread = rng.choice(centres)
        lon = rng.uniform(-180, 180) if lat > 80 else lon + rng.uniform(-spread, spread)
        time = dt.datetime(2008, 1, 1) + dt.timedelta(days=rng.randrange(3000), hours=rng.choice([0, 0, 7]))
        mag = round(min(3.5 + rng.expovariate(2.0), 9.0), 1)
        out.append((f"e{i}", time, round(min(lat + rng.uniform(-spread, spread), 90.0), 3), round((lon + 180) % 360 - 180, 3), mag))
    return out


SCHEMA = "event_code string, time timestamp, latitude double, longitude double, mag double"


@pytest.mark.parametrize("seed", [1, 2])
def test_roles_equal_a_search_one_by_one(spark, seed):
    events = random_events(seed, 2500)
    got = {r.event_code: r for r in dec.decluster(spark.createDataFrame(events, SCHEMA)).collect()}
    want = one_by_one(events)
    assert set(got) == set(want) and len({role for role, *_ in want.values()}) == 3
    for code, (role, main, days, km) in want.items():
        r = got[code]
        assert (r.role, r.main_code) == (role, main), (r, want[code])
        assert math.isclose(r.days, days, abs_tol=1e-9) and math.isclose(r.km, km, abs_tol=1e-6)


def test_events_meet_few_mainshocks_out_of_reach(spark):
    # one mainshock in each square degree and year of a region, and one event to place
    mains = [(f"m{i}", dt.datetime(2001 + i % 9, 7, 1), 30.5 + i // 9 % 6, 130.5 + i // 54, 6.0) for i in range(9 * 36)]
    micros = F.unix_micros("time").alias("micros")
    reached = dec._with_reached_blocks(spark.createDataFrame(mains, SCHEMA).select("*", micros), dec.SEARCHED_BLOCK)
    event = spark.createDataFrame([("e", dt.datetime(2005, 7, 2), 32.5, 132.5, 4.0)], SCHEMA).select("*", micros)
    met = dec._with_own_block(event, dec.SEARCHED_BLOCK).join(reached.select("lat_block", "lon_block", "day_block", F.col("event_code").alias("main")), ["lat_block", "lon_block", "day_block"])
    found = [r.main for r in met.collect()]
    assert "m{}".format(4 + 9 * 2 + 54 * 2) in found and len(found) == len(set(found)) <= 50


def test_event_without_code_is_left_out_but_claims_others(spark):
    events = [(None, dt.datetime(2008, 1, 1), 10.0, 10.0, 5.0), ("a", dt.datetime(2008, 1, 2), 10.0, 10.0, 4.0), ("b", dt.datetime(2008, 1, 2), -0.0, 50.0, 4.0)]
    got = {r.event_code: (r.role, r.main_code, str(r.latitude)) for r in dec.decluster(spark.createDataFrame(events, SCHEMA)).collect()}
    assert got == {"a": ("aftershock", None, "10.0"), "b": ("mainshock", "b", "-0.0")}


def test_no_events(spark):
    assert dec.decluster(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recurrence_follows_from_the_mean_magnitude(spark):
    boxes = spark.createDataFrame([(1, "east", 30.0, 40.0, 140.0, 150.0), (2, "east", 20.0, 30.0, 140.0, 150.0)], "priority int, zone_name string, lat_min double, lat_max double, lon_min double, lon_max double")
    rows = [("a", 35.0, 145.0, 4.0), ("b", 25.0, 145.0, 6.0), ("c", 25.0, 145.0, 5.0), ("d", 35.0, 145.0, 3.9), ("e", 0.0, 0.0, 4.5)]
    got = {(r.zone_name, r.min_mag): r for r in dec.zone_recurrence(spark.createDataFrame(rows, "event_code string, latitude double, longitude double, mag double"), boxes, 10).collect()}
    assert len(got) == 8 and [got["east", m].observed for m in (5.0, 6.0, 7.0, 8.0)] == [2, 1, 0, 0]
    b = math.log10(math.e) / (5.0 - 3.95)
    assert math.isclose(got["east", 6.0].b_value, b) and math.isclose(got["east", 6.0].yearly_rate, 0.3 * 10 ** (-2 * b))
    assert math.isclose(got["east", 6.0].return_years * got["east", 6.0].yearly_rate, 1.0)


def test_repeats_in_the_feed_change_nothing(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    feed = spark.read.parquet(str(source / "quake_feed.parquet"))
    feed.union(feed.where("mag > 4.5")).write.parquet(str(tmp_path / "quake_feed.parquet"))
    once, twice = (hazard.decluster_catalog_job(spark, str(d)).collect() for d in (source, tmp_path))
    assert sorted(once) == sorted(twice) and once
