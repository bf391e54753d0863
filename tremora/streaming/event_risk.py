"""Live events beside the risk that had been forecast for them.

Each batch of the feed is merged into an event table, which keeps one current version per event.
Then the result is derived again for the buckets of that table that the batch touched. The merge
doesn't depend on order, and a batch that runs twice counts once. So late, repeated and revised rows, batch
sizes and restarts all lead to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremora.operators.catalog import filter_event_type, parse_event_time
from tremora.operators.panel import add_cell
from tremora.operators.revisions import read_derived, refresh_derived, upsert_events
from tremora.operators.zones import tag_regions
from tremora.schemas import EVENT_RISK
from tremora.session import use_utc
from tremora.streaming.ingest import read_feed_stream


def with_forecast(events: DataFrame, risk_map: DataFrame, boxes: DataFrame) -> DataFrame:
    """Earthquakes among event records, with their zone and the forecast made for their cell and year.

    A risk map row of one year forecasts the next. Events without such a row have a null forecast.
    """
    forecast = risk_map.select(
        "grid_lat",
        "grid_lon",
        (F.col("year") + 1).alias("event_year"),
        F.col("predicted_risk_label").alias("forecast_label"),
        F.col("predicted_prob_High").alias("forecast_prob_high"),
    )
    quakes = add_cell(parse_event_time(filter_event_type(events))).withColumn("event_year", F.year("time"))
    return tag_regions(quakes.join(forecast, ["grid_lat", "grid_lon", "event_year"], "left"), boxes).select(*EVENT_RISK.names)


def stream_event_risk(
    spark: SparkSession, feed_path: str, risk_map: DataFrame, boxes: DataFrame, out_dir: str, checkpoint: str,
    available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the table at ``out_dir`` current; :func:`read_event_risk` reads it at any time.

    Start it again with the same folders to go on after a stop.
    """
    use_utc(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_events(spark, f"{out_dir}/events", batch, f"batch-{batch_id}")
        refresh_derived(spark, f"{out_dir}/events", f"{out_dir}/risk", lambda events: with_forecast(events, risk_map, boxes))

    writer = read_feed_stream(spark, feed_path, files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_event_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_derived(spark, f"{out_dir}/risk", EVENT_RISK)
