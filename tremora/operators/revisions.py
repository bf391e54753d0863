"""Merging feed revisions into one current record per event, and upserting batches of the
feed into an event table.

The merge is a commutative, associative reduction per ``event_code``: the kept record is the
maximum by (updated, mag, time text, then every other column) and ``versions`` adds up. Any
split of the feed into batches, applied in any order, therefore gives the same table. Each
upsert records its batch id, so re-running a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tremora.schemas import FEED

LOG_SCHEMA = "version int, batch_id string, buckets int, rewritten array<int>"
FEED_COLUMNS = [f.name for f in FEED.fields]
ORDER = ["updated", "mag", "time"] + [c for c in FEED_COLUMNS if c not in ("updated", "mag", "time", "event_code")]


def with_versions(feed: DataFrame) -> DataFrame:
    """Feed rows as event records carrying one version each."""
    return feed.select(*FEED_COLUMNS, F.lit(1).cast("bigint").alias("versions"))


def merge_versions(records: DataFrame) -> DataFrame:
    """One row per event_code: the latest record (ties: larger mag, then larger time text, then
    the other columns) and the total number of versions. Partial aggregation before the
    shuffle keeps an event with many revisions cheap. The order names every column, so the greatest
    of its values is the whole record."""
    merged = records.groupBy("event_code").agg(F.max(F.struct(*ORDER)).alias("r"), F.sum("versions").cast("bigint").alias("versions"))
    return merged.select("event_code", *[F.col(f"r.{c}").alias(c) for c in FEED_COLUMNS if c != "event_code"], "versions")


def latest_event_versions(feed: DataFrame) -> DataFrame:
    return merge_versions(with_versions(feed))


def _log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/_log")
    except AnalysisException as err:  # no log yet: an empty table
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _bucket_path(table_dir: str, version: int, bucket: int) -> str:
    return f"{table_dir}/data/v={version:08d}/bucket={bucket}"


def _bucket_paths(log: DataFrame, table_dir: str) -> dict[int, str]:
    """Where the current rows of each bucket lie: in the latest version that rewrote it."""
    latest = log.select("version", F.explode("rewritten").alias("bucket")).groupBy("bucket").agg(F.max("version").alias("version"))
    return {r.bucket: _bucket_path(table_dir, r.version, r.bucket) for r in latest.collect()}


def _written_buckets(spark: SparkSession, version_dir: str) -> list[int]:
    """The buckets that a version has rows in, by the folders of its files."""
    files = spark.read.schema(FEED).parquet(version_dir).inputFiles()
    return sorted({int(f.rsplit("/", 2)[1].removeprefix("bucket=")) for f in files})


def _read(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    paths = list(paths)
    schema = StructType([*FEED.fields, StructField("versions", LongType())])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's current rows; None before the first upsert."""
    log = _log(spark, table_dir)
    return None if log is None else _read(spark, _bucket_paths(log, table_dir).values())


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("event_code"), F.lit(buckets)).cast("int")


def _commit(spark: SparkSession, table_dir: str, version: int, batch_id: str, buckets: int, rewritten: list[int]) -> None:
    entry = spark.createDataFrame([(version, batch_id, buckets, rewritten)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/_log")


def upsert_events(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: str, buckets: int = 64) -> DataFrame:
    """Merge a batch of feed rows into the event table at ``table_dir``, keyed by event_code.

    Rows lie in buckets by a hash of their event code; the first upsert sets the number of
    buckets. Only buckets that the batch touches are read and written again, into a new
    version's folder. One row appended to the table's log then makes all of them current at
    once. A batch id that is already in the log is skipped, so re-running a batch changes nothing.
    """
    log = _log(spark, table_dir)
    version, paths = 0, {}
    if log is not None:
        state = log.agg(F.max("version"), F.max("buckets"), F.max(F.col("batch_id") == batch_id)).first()
        version, buckets, done = state
        if done:
            return read_event_table(spark, table_dir)
        paths = _bucket_paths(log, table_dir)
    bucket, version = _bucket(buckets), version + 1
    merged = incoming = merge_versions(with_versions(batch))
    if paths:  # an empty table has nothing to merge with, so its first batch is written in one pass
        incoming.persist()
        touched = [r.bucket for r in incoming.select(bucket.alias("bucket")).distinct().collect()]
        older = [paths[b] for b in touched if b in paths]
        merged = merge_versions(_read(spark, older).unionByName(incoming)) if older else incoming
    version_dir = f"{table_dir}/data/v={version:08d}"
    merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(version_dir)
    incoming.unpersist()
    rewritten = _written_buckets(spark, version_dir)
    _commit(spark, table_dir, version, batch_id, buckets, rewritten)
    return _read(spark, (paths | {b: _bucket_path(table_dir, version, b) for b in rewritten}).values())


def refresh_derived(spark: SparkSession, table_dir: str, derived_dir: str, derive: Callable[[DataFrame], DataFrame]) -> None:
    """Bring the table at ``derived_dir`` up to date with the event table at ``table_dir``.

    ``derive`` turns event records into rows that keep their ``event_code``. Only buckets written since
    the last refresh are derived again. A refresh that stopped half-way is made good by the next one.
    """
    log, done = _log(spark, table_dir), _log(spark, derived_dir)
    if log is None:
        return
    last = done.agg(F.max("version")).first()[0] if done is not None else 0
    newer = log.where(F.col("version") > last)
    version, buckets = newer.agg(F.max("version"), F.max("buckets")).first()
    if version is None:
        return
    changed = sorted(r.bucket for r in newer.select(F.explode("rewritten").alias("bucket")).distinct().collect())
    paths = _bucket_paths(log, table_dir)
    rows = derive(_read(spark, [paths[b] for b in changed])).withColumn("bucket", _bucket(buckets))
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{derived_dir}/data/v={version:08d}")
    _commit(spark, derived_dir, version, "refresh", buckets, changed)


def read_derived(spark: SparkSession, derived_dir: str, schema: StructType) -> DataFrame:
    """Current rows of a table that :func:`refresh_derived` keeps; none before its first refresh."""
    log = _log(spark, derived_dir)
    if log is None:
        return spark.createDataFrame([], schema)
    current = log.select("version", F.explode("rewritten").alias("bucket")).groupBy("bucket").agg(F.max("version").alias("v"))
    placed = StructType([*schema.fields, StructField("v", IntegerType()), StructField("bucket", IntegerType())])
    rows = spark.read.schema(placed).parquet(f"{derived_dir}/data")
    return rows.join(current, ["v", "bucket"], "left_semi").select(*schema.names)
