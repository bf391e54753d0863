"""CSV files give back every value, also texts that CSV handles badly. The places are made up for the test."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tremora import schemas
from tremora.plans import core, exports
from tremora.sources.tables import changed_rows, read_feed, read_stage, write_stage

PLACES = [None, "", " ", "  12 km N of Ōlvik Bay ", 'the "old" port', '"', '""', "a,b", "back\\slash\\", '\\"', "two\nlines", "two\r\nlines", "one\rreturn", "\n", "NaN", "null", "#1", "\tx\t"]


def catalog(spark):
    time = dt.datetime(2011, 3, 11, 5, 46, 24, 120512)
    rows = [(time, 2011, 3, 11, 0.1 + 0.2, 1e-300, None, 9.0, place) for place in PLACES]
    return spark.createDataFrame(rows + rows[:3] + [(None,) * 9], schemas.CATALOG)


def test_all_texts_times_and_numbers_survive(spark, tmp_path):
    table = catalog(spark)
    (row,) = exports.export_csv({"catalog": table}, str(tmp_path)).collect()
    assert tuple(row) == ("catalog", len(PLACES) + 4, 0)
    back = read_stage(spark, str(tmp_path / "catalog"), "catalog", "csv")
    assert back.schema == schemas.CATALOG and {r.place for r in back.collect()} == set(PLACES)


def test_changes_are_counted(spark):
    table = catalog(spark)
    assert tuple(changed_rows(table, table.where("place <> 'NaN'")).first()) == (len(PLACES) + 4 - 4, 4)
    assert tuple(changed_rows(table, table.union(table.where("place = ''"))).first())[1] == 2
    assert tuple(changed_rows(table.limit(0), table.limit(0)).first()) == (0, 0)


def test_missing_and_foreign_tables_are_errors(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_stage(spark, str(tmp_path / "none"), "catalog", "csv")
    write_stage(catalog(spark).withColumnRenamed("place", "site"), str(tmp_path / "other"), "csv")
    with pytest.raises(Exception, match="site"):
        read_stage(spark, str(tmp_path / "other"), "catalog", "csv").collect()


def test_feed_from_csv_equals_feed_from_parquet(spark, data_root, tmp_path):
    path = str(data_root / "sf0.001" / "quake_feed.parquet")
    feed = read_feed(spark, path)
    columns = feed.columns[::-1]  # columns are bound by name, in any order
    write_stage(feed.select(*columns).where("place is not null"), str(tmp_path / "feed"), "csv")
    back = read_feed(spark, str(tmp_path / "feed"), "csv").select(*feed.columns)
    assert changed_rows(feed.where("place is not null"), back).first().changed == 0


def test_every_stage_table_has_its_declared_columns(spark, data_root, monkeypatch):
    looked_up, table_version = [], core.table_version
    monkeypatch.setattr(core, "table_version", lambda *a: looked_up.append(a) or table_version(*a))
    tables = exports.stage_tables(spark, str(data_root / "sf0.001"))
    assert len(looked_up) == 1  # one scan of the feed tells the version of all tables
    assert list(tables) == list(schemas.STAGES)
    for name, table in tables.items():
        assert table.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.STAGES[name].fields], name


def test_later_jobs_see_a_changed_feed(spark, data_root, tmp_path):
    feed = spark.read.parquet(str(data_root / "sf0.001" / "quake_feed.parquet"))
    feed.write.parquet(str(tmp_path / "quake_feed.parquet"))
    folder = str(tmp_path)
    with core.shared_feed_version(spark, folder):
        before = core.feed_version(spark, folder)
        feed.limit(5).write.mode("append").parquet(str(tmp_path / "quake_feed.parquet"))
        assert core.feed_version(spark, folder) == before
        assert core.feed_version(spark, str(data_root / "sf0.001")) != before  # another folder has its own
    assert core.feed_version(spark, folder)[1] == before[1] + 5
