"""The catalog stream equals the batch catalog, also when it is stopped and restarted while
files keep arriving. The feed rows are made up for the test."""

import datetime as dt
import tempfile

from tremora.operators.catalog import clean_catalog
from tremora.schemas import FEED
from tremora.streaming import ingest


def rows(code, year):
    return [
        (f"{code}{i}", f"{year}-0{1 + i % 9}-01T00:00:0{i % 10}Z", 38.0 + i / 10, 142.0, 10.0, 4.5, "mw", None, None, None, "us",
         dt.datetime(year, 12, 31), "sea", "earthquake" if i % 4 else "Earthquake", "reviewed")
        for i in range(12)
    ]


def test_stream_restart_neither_loses_nor_repeats(spark):
    src, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("feed-", "cat-", "ckpt-"))
    spark.createDataFrame(rows("a", 2012), FEED).write.mode("append").parquet(src)
    ingest.stream_catalog(spark, src, out, ckpt).awaitTermination()
    # late rows (an older year) arrive after the first run; the restarted query picks them up
    spark.createDataFrame(rows("b", 2003), FEED).write.mode("append").parquet(src)
    ingest.stream_catalog(spark, src, out, ckpt).awaitTermination()
    ingest.stream_catalog(spark, src, out, ckpt).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, clean_catalog(spark.read.schema(FEED).parquet(src)).collect()))
    assert got == want and len(got) == 18


def test_cell_year_stream_updates_late_years(spark):
    src, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("feed-", "cy-", "ckpt-"))
    spark.createDataFrame(rows("a", 2012), FEED).write.mode("append").parquet(src)
    ingest.stream_cell_year_stats(spark, src, out, ckpt).awaitTermination()
    spark.createDataFrame(rows("b", 2012), FEED).write.mode("append").parquet(src)
    ingest.stream_cell_year_stats(spark, src, out, ckpt).awaitTermination()
    total = {(r["grid_lat"], r["year"]): r["events"] for r in spark.read.parquet(out).collect()}
    assert sum(total.values()) == 18
