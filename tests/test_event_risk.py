"""Event risk follows revisions, late rows and restarts. The feed rows are made up for the test."""

import datetime as dt

from tremora.schemas import FEED
from tremora.streaming import event_risk

BOXES = "priority int, zone_name string, lat_min double, lat_max double, lon_min double, lon_max double"
RISK = "grid_lat int, grid_lon int, year int, predicted_risk_label string, predicted_prob_High double"


def row(code, updated, mag=5.0, kind="earthquake", time="2012-01-01T00:00:00Z", lat=38.2):
    return (code, time, lat, 142.0, 10.0, mag, "mw", None, None, None, "us", dt.datetime(2020, 1, updated), "sea", kind, "reviewed")


FILES = [
    [row("a", 2), row("b", 2, kind="Earthquake"), row("c", 2), row("c", 2)],
    [row("a", 1, mag=9.0), row("c", 3, kind="explosion"), row("d", 1, mag=None, time="2011-12-31T23:59:59Z")],
    [row("b", 3, mag=6.0), row("e", 1, lat=10.0), row("a", 2, mag=None)],
]
WANT = {
    "a": (5.0, "sea zone", "High", 0.9),  # an older version and one without a magnitude change nothing
    "b": (6.0, "sea zone", "High", 0.9),
    "d": (None, "sea zone", None, None),  # no forecast was made for 2011
    "e": (5.0, "Other Seismic Zone", None, None),
}


def test_any_order_and_restarts_give_the_same_rows(spark, tmp_path):
    boxes = spark.createDataFrame([(1, "sea zone", 30.0, 40.0, 140.0, 150.0)], BOXES)
    risk_map = spark.createDataFrame([(38, 142, 2011, "High", 0.9), (38, 142, 2012, "Low", 0.1)], RISK)
    for order in ([0, 1, 2], [2, 1, 0]):
        source, out, ckpt = (str(tmp_path / f"{part}-{order[0]}") for part in ("feed", "out", "checkpoint"))
        assert event_risk.read_event_risk(spark, out).count() == 0
        for i in order:
            spark.createDataFrame(FILES[i], FEED).coalesce(1).write.mode("append").parquet(source)
            event_risk.stream_event_risk(spark, source, risk_map, boxes, out, ckpt).awaitTermination()
            if order[0] == 0 and i == 0:
                assert {r.event_code for r in event_risk.read_event_risk(spark, out).collect()} == {"a", "c"}
        got = event_risk.read_event_risk(spark, out).collect()
        assert len(got) == 4 and {r.event_code: (r.mag, r.zone_name, r.forecast_label, r.forecast_prob_high) for r in got} == WANT
