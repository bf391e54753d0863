"""Keeping tables current as the feed grows: event upserts, streaming jobs, and an
incremental rescoring of the panel, labels and risk map."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tremora.operators import revisions
from tremora.plans.analytics import build_risk_map_job
from tremora.session import shared_dir
from tremora.sources.tables import read_quake_feed, read_table, table_path
from tremora.streaming import event_risk, ingest


def _fresh(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/tremora-streams/{name}-{uuid.uuid4().hex}"


def latest_event_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a new event table keyed by event code and return the table: one
    current record per event with the number of versions seen. The feed's path is the batch
    id, so running the upsert again leaves the table as it is."""
    feed_path = table_path(data_dir, "quake_feed")
    return revisions.upsert_events(spark, _fresh(spark, "events"), read_quake_feed(spark, data_dir), batch_id=feed_path)


def stream_catalog_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog stream over the feed until all input is processed; return the table."""
    out, ckpt = _fresh(spark, "catalog"), _fresh(spark, "catalog-checkpoint")
    ingest.stream_catalog(spark, table_path(data_dir, "quake_feed"), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_cell_year_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cell-year statistics stream over the feed; return the result table."""
    out, ckpt = _fresh(spark, "cell-year"), _fresh(spark, "cell-year-checkpoint")
    ingest.stream_cell_year_stats(spark, table_path(data_dir, "quake_feed"), out, ckpt).awaitTermination()
    return spark.read.parquet(out).select(
        "grid_lat", "grid_lon", "year", "events", "mag_sum", "mag_n", "max_mag", "depth_sum", "depth_n", "energy"
    )


def stream_event_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the feed and set each current earthquake beside the risk forecast for its cell and year."""
    risk_map = build_risk_map_job(spark, data_dir)
    out, ckpt = _fresh(spark, "event-risk"), _fresh(spark, "event-risk-checkpoint")
    boxes = read_table(spark, data_dir, "zone_boxes")
    event_risk.stream_event_risk(spark, table_path(data_dir, "quake_feed"), risk_map, boxes, out, ckpt).awaitTermination()
    return event_risk.read_event_risk(spark, out)
