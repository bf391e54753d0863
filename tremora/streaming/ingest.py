"""Structured Streaming jobs over the event feed.

* :func:`stream_catalog` appends cleaned catalog rows to a Parquet table. The file sink and the
  query checkpoint give exactly-once output across restarts; no watermark is used, so late
  rows are never dropped.
* :func:`stream_cell_year_stats` keeps per-cell, per-year statistics current. The aggregation
  state lives in the checkpoint (bounded by cells x years); each trigger rewrites the result
  table from the complete aggregate, so late rows update their year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremora.functions.expressions import energy
from tremora.operators.catalog import clean_catalog
from tremora.operators.panel import add_cell
from tremora.schemas import FEED
from tremora.session import use_utc


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source wants a folder or a glob; a plain path to one Parquet file is refused. A
    glob whose only match is ``path`` itself serves both a single file and a folder of files,
    and new files landing in such a folder are picked up by later triggers.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed (Parquet files at ``path``: a file, a folder or a glob) as a stream, with its schema."""
    reader = spark.readStream.schema(FEED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(path))


def stream_catalog(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending the cleaned catalog of the feed stream to ``out_path``."""
    use_utc(spark)
    catalog = clean_catalog(read_feed_stream(spark, feed_path))
    writer = catalog.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_path)


def cell_year_stats_stream(feed: DataFrame) -> DataFrame:
    """Streaming aggregate per (cell, year): rows, magnitude and depth sums with non-null
    counts, peak magnitude and energy."""
    catalog = add_cell(clean_catalog(feed))
    return catalog.groupBy("grid_lat", "grid_lon", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.sum("mag").alias("mag_sum"),
        F.count("mag").cast("bigint").alias("mag_n"),
        F.max("mag").alias("max_mag"),
        F.sum("depth").alias("depth_sum"),
        F.count("depth").cast("bigint").alias("depth_n"),
        F.coalesce(F.sum(energy("mag")), F.lit(0.0)).alias("energy"),
    )


def stream_cell_year_stats(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the cell-year statistics table at ``out_path``."""
    use_utc(spark)
    stats = cell_year_stats_stream(read_feed_stream(spark, feed_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = stats.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
