"""Catalog, panel and labels on hand-built rows and against DuckDB statements."""

import math

import pytest
from pyspark.sql import functions as F

from tremora.operators import catalog as cat
from tremora.operators import labels as lab
from tremora.operators import panel as pan
from tremora.plans import core
from tremora.plans import sql as statements
from tremora.schemas import FEED
from tests import oracle

RAW = [
    ("2000-06-01T00:00:00Z", 36.5, 140.5, 10.0, 4.0, "earthquake"),
    ("2001-03-01T00:00:00Z", 35.5, 139.5, 20.0, 5.0, "earthquake"),
    ("2001-09-01T00:00:00Z", 36.1, 140.2, 30.0, 6.0, "earthquake"),
    ("2002-05-05T00:00:00Z", 36.0, 140.0, 0.0, 5.0, "explosion"),
    ("2002-12-31T23:59:59.999Z", 35.9, 139.8, 60.0, 6.0, "earthquake"),
    ("2003-01-01 00:00:00+00:00", 36.0, 140.0, 40.0, 8.0, "earthquake"),
    ("2025-05-05T00:00:00Z", 37.5, 141.5, 300.0, 4.0, "earthquake"),
    ("2025-05-06T00:00:00Z", 37.5, 141.5, 300.0, 4.0, "Earthquake"),
]


def feed(spark, rows=RAW):
    df = spark.createDataFrame(rows, "time string, latitude double, longitude double, depth double, mag double, type string")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED.fields])


def test_clean_catalog_keeps_exact_type_and_parses_all_forms(spark):
    c = cat.clean_catalog(feed(spark)).collect()
    assert len(c) == 6
    assert {r.year for r in c} == {2000, 2001, 2002, 2003, 2025}
    last_2002 = [r for r in c if r.year == 2002][0]
    assert (last_2002.month, last_2002.day) == (12, 31)


def test_unparseable_time_fails(spark):
    bad = feed(spark, [("not a time", 36.0, 140.0, 1.0, 4.0, "earthquake")])
    with pytest.raises(Exception):
        cat.clean_catalog(bad).collect()


def test_grid_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(36.5, 37.5), (-0.5, 1.5)], "latitude double, longitude double")
    got = pan.add_cell(df).select("grid_lat", "grid_lon").collect()
    assert [(r.grid_lat, r.grid_lon) for r in got] == [(36, 38), (0, 2)]


def test_panel_hand_case(spark):
    panel = pan.build_panel(cat.clean_catalog(feed(spark)))
    rows = {(r.grid_lat, r.grid_lon, r.year): r for r in panel.collect()}
    assert len(rows) == 2 * 23
    r = rows[(36, 140, 2002)]
    assert (r.eq_count_3yr, r.eq_count_1yr) == (4, 1)
    assert r.mean_mag_3yr == pytest.approx(5.25) and r.max_mag_3yr == 6 and r.mean_depth_3yr == pytest.approx(30)
    assert r.seismic_energy_3yr == pytest.approx(2.0326228e9, rel=1e-7) and r.seismic_energy_1yr == pytest.approx(1e9)
    assert r.freq_trend == pytest.approx(0.625) and r.mag_trend == pytest.approx(1.0)
    assert (r.target_count, r.target_max_mag) == (1, 8.0)
    r = rows[(36, 140, 2003)]
    assert r.mean_mag_3yr == pytest.approx(6.25) and r.mag_trend == pytest.approx(7 / 3) and r.target_max_mag == 0.0
    r = rows[(36, 140, 2004)]
    assert (r.eq_count_3yr, r.eq_count_1yr, r.mag_trend) == (2, 0, pytest.approx(-3.0))
    r = rows[(38, 142, 2024)]
    assert (r.eq_count_3yr, r.mean_mag_3yr, r.max_mag_3yr, r.mean_depth_3yr, r.target_count) == (0, 4.0, 4.0, 0.0, 1)
    scored = lab.add_risk_score(panel).collect()
    s = {(x.grid_lat, x.grid_lon, x.year): x.target_hrs for x in scored}
    assert s[(36, 140, 2002)] == pytest.approx(math.log10(2) + 16)
    assert s[(38, 142, 2024)] == pytest.approx(math.log10(2) + 8)


def test_thresholds_and_labels(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 0, 9, 10, 12, 15)], "target_hrs double")
    p50, p85 = lab.risk_thresholds(df)
    assert (p50, p85) == (pytest.approx(9.5), pytest.approx(12.75))
    got = [r.risk_label for r in lab.add_risk_label(df, (p50, p85)).collect()]
    assert got.count("Low") == 3 and got.count("Medium") == 2 and got.count("High") == 1


@pytest.mark.parametrize("name,job", [
    ("clean_catalog", core.clean_catalog_job),
    ("build_panel", core.build_panel_job),
    ("label_panel", core.label_panel_job),
])
def test_jobs_match_duckdb(spark, data_root, name, job):
    d = str(data_root / "sf0.01")
    ok, msg = oracle.compare(job(spark, d), oracle.duck(d), statements.statement(name))
    assert ok, msg


def test_odd_rows_survive(spark, data_root):
    d = str(data_root / "odd")
    panel = core.label_panel_job(spark, d)
    assert panel.count() > 0
    profile = {r.column_name: r.missing for r in core.catalog_null_profile_job(spark, d).collect()}
    assert len(profile) == 9 and profile["time"] == 0


def test_jobs_share_one_written_panel(spark, tmp_path):
    from tremora import schemas
    from tremora.plans import core

    event = {"event_code": "a1", "time": "2010-05-01T00:00:00.000Z", "latitude": 35.2, "longitude": 140.1, "depth": 10.0, "mag": 5.0, "type": "earthquake"}
    feed = spark.createDataFrame([tuple(event.get(f.name) for f in schemas.FEED.fields)], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FEED.fields))
    feed.write.parquet(f"{tmp_path}/quake_feed.parquet")
    panel = core.panel_of(spark, str(tmp_path))
    assert panel.count() == 23
    assert not any("quake_feed" in file for file in panel.inputFiles())
    assert core.panel_of(spark, str(tmp_path)).inputFiles() == panel.inputFiles()
    feed.union(feed.withColumn("latitude", feed["latitude"] + 5)).write.mode("overwrite").parquet(f"{tmp_path}/quake_feed.parquet")
    assert core.panel_of(spark, str(tmp_path)).count() == 46
