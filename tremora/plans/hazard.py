"""Jobs on seismic hazard: which events are independent, and how often each zone must expect one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators.catalog import filter_event_type, parse_event_time
from tremora.operators.declustering import decluster, zone_recurrence
from tremora.operators.revisions import latest_event_versions
from tremora.plans.core import catalog_of
from tremora.session import use_utc
from tremora.sources.tables import read_quake_feed, read_table


def decluster_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current earthquake with its role: mainshock, foreshock or aftershock, and of which mainshock.

    Hazard rates count mainshocks only, so that one long sequence doesn't dominate them.
    """
    use_utc(spark)
    current = filter_event_type(latest_event_versions(read_quake_feed(spark, data_dir)))
    return decluster(parse_event_time(current.where("mag is not null")))


def zone_recurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seismic zone, how many years pass on average between mainshocks of magnitude 5, 6, 7 or 8."""
    mainshocks = decluster_catalog_job(spark, data_dir).where("role = 'mainshock'")
    first, last = catalog_of(spark, data_dir).agg(F.min("year"), F.max("year")).first()
    years = last - first + 1 if first is not None else 0
    return zone_recurrence(mainshocks, read_table(spark, data_dir, "zone_boxes"), years)
