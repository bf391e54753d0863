"""Event upserts: any split of the feed into batches, in any order, gives the merged table, and
re-running a batch changes nothing. The feed rows below are made up for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tremora.operators import revisions
from tremora.schemas import FEED

T = dt.datetime


def feed(spark):
    rows = [
        # an event revised twice; the last revision wins
        ("us1", "2011-03-11T05:46:24Z", 38.1, 142.9, 20.0, 8.9, "mww", None, 10.0, 1.0, "us", T(2011, 3, 11, 6), "off coast", "earthquake", "automatic"),
        ("us1", "2011-03-11T05:46:24Z", 38.1, 142.9, 20.0, 9.0, "Mww", 400, 10.0, 1.0, "us", T(2011, 3, 12), "off coast", "earthquake", "reviewed"),
        ("us1", "2011-03-11T05:46:24Z", 38.1, 142.9, 20.0, 9.0, "Mww", 400, 10.0, 1.0, "us", T(2011, 3, 12), "off coast", "earthquake", "reviewed"),
        # same latest `updated`, different magnitudes: the larger wins
        ("jp2", "2005-01-01T00:00:00Z", 36.5, 140.5, 10.0, 4.2, "mb", None, None, None, "jp", T(2005, 1, 2), None, "earthquake", "reviewed"),
        ("jp2", "2005-01-01T00:00:00Z", 36.5, 140.5, 10.0, 4.4, "mb", None, None, None, "jp", T(2005, 1, 2), None, "earthquake", "reviewed"),
        # codes differ only by case: two events; a null magnitude loses to any value
        ("JP2", "2005-01-01T00:00:00Z", 36.5, 140.5, 10.0, None, None, None, None, None, "jp", T(2005, 1, 2), "x", "Earthquake", "automatic"),
        ("JP2", "2005-01-01 00:00:00.5+00:00", 36.5, 140.5, 10.0, 4.0, None, None, None, None, "jp", T(2005, 1, 2), "x", "Earthquake", "automatic"),
        ("qb3", "2020-06-01T10:00:00.120Z", 35.0, 139.0, -1.0, 2.1, "ml", 5, 80.0, 0.2, "jp", T(2020, 6, 1), "quarry", "quarry blast", "reviewed"),
    ]
    return spark.createDataFrame(rows, FEED)


def as_dict(df):
    return {r["event_code"]: r.asDict() for r in df.collect()}


def test_merge_keeps_latest_and_counts_versions(spark):
    out = as_dict(revisions.latest_event_versions(feed(spark)))
    assert set(out) == {"us1", "jp2", "JP2", "qb3"}
    assert out["us1"]["mag"] == 9.0 and out["us1"]["status"] == "reviewed" and out["us1"]["versions"] == 3
    assert out["jp2"]["mag"] == 4.4 and out["jp2"]["versions"] == 2
    assert out["JP2"]["mag"] == 4.0
    assert out["qb3"]["type"] == "quarry blast" and out["qb3"]["versions"] == 1


def test_batches_in_any_order_and_reruns(spark):
    rows = feed(spark).withColumn("part", F.monotonically_increasing_id() % 3).cache()
    expected = as_dict(revisions.latest_event_versions(rows.drop("part")))
    for order in ([0, 1, 2], [2, 0, 1]):
        table = tempfile.mkdtemp(prefix="events-")
        for i in order:
            revisions.upsert_events(spark, table, rows.filter(F.col("part") == i).drop("part"), f"batch-{i}")
        again = revisions.upsert_events(spark, table, rows.filter(F.col("part") == order[0]).drop("part"), f"batch-{order[0]}")
        assert as_dict(again) == expected


def test_small_batches_rewrite_few_buckets(spark, tmp_path):
    table = str(tmp_path / "events")
    rows = feed(spark).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(99)))).withColumn("event_code", F.concat("event_code", "i")).drop("i")
    whole = revisions.upsert_events(spark, table, rows, "first", buckets=16)
    assert whole.count() == 400 and len(list(tmp_path.glob("events/data/v=00000001/bucket=*"))) == 16
    late = rows.where("event_code = 'us17'").withColumn("updated", F.lit(T(2030, 1, 1))).withColumn("mag", F.lit(1.5))
    for _ in range(2):  # the second run changes nothing
        found = as_dict(revisions.upsert_events(spark, table, late, "second"))
        assert len(found) == 400 and found["us17"]["mag"] == 1.5 and found["us17"]["versions"] == 6
    assert len(list(tmp_path.glob("events/data/v=00000002/bucket=*"))) == 1
    assert not (tmp_path / "events/data/v=00000003").exists()
    assert revisions.upsert_events(spark, table, late.limit(0), "nothing").count() == 400


def test_merge_carries_each_record_once(spark):
    merged = revisions.latest_event_versions(spark.createDataFrame([], FEED))
    (totals,) = [line for line in merged._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate" in line]
    assert totals.count("struct(") == 1


def test_first_upsert_merges_once(spark, tmp_path, monkeypatch):
    merges, merge = [], revisions.merge_versions
    monkeypatch.setattr(revisions, "merge_versions", lambda records: merges.append(1) or merge(records))
    table, expected = str(tmp_path / "events"), as_dict(revisions.latest_event_versions(feed(spark)))
    merges.clear()
    assert as_dict(revisions.upsert_events(spark, table, feed(spark), "first")) == expected
    assert len(merges) == 1


def test_first_batch_is_written_in_one_pass(spark, tmp_path, monkeypatch):
    stored, rows = [], feed(spark)
    persist = type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *a: stored.append(1) or persist(df, *a))
    table = str(tmp_path / "events")
    revisions.upsert_events(spark, table, rows, "first")
    assert not stored
    revisions.upsert_events(spark, table, rows, "second")
    assert len(stored) == 1


def test_empty_first_batch_and_rows_without_values(spark, tmp_path):
    table = str(tmp_path / "events")
    assert revisions.upsert_events(spark, table, feed(spark).limit(0), "empty").count() == 0
    bare = spark.createDataFrame([(None,) * len(FEED), (None,) * len(FEED), ("us1", *(None,) * (len(FEED) - 1))], FEED)
    rows = feed(spark).union(bare)
    expected = as_dict(revisions.latest_event_versions(rows))
    assert expected[None]["versions"] == 2 and expected["us1"]["versions"] == 4 and expected["us1"]["mag"] == 9.0
    returned = revisions.upsert_events(spark, table, rows, "rows")
    assert as_dict(returned) == as_dict(revisions.read_event_table(spark, table)) == expected
