"""Handing the stage tables to tools that read CSV."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.plans import analytics, core, reports
from tremora.session import shared_dir
from tremora.sources.tables import changed_rows, publish, read_stage, write_stage


def stage_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every stage table by name, computed once and written."""
    with core.shared_feed_version(spark, data_dir):
        by_class, compared = reports.forest_importance_tables(spark, data_dir)
        return {
            "catalog": publish(core.catalog_of(spark, data_dir), "catalog"),
            "panel": core.build_panel_job(spark, data_dir),
            "labeled": publish(core.labeled_of(spark, data_dir), "labeled"),
            "anomalies": analytics.detect_anomalies_job(spark, data_dir),
            "region_clusters": analytics.regimes_of(spark, data_dir)[0],
            "risk_map": analytics.build_risk_map_job(spark, data_dir),
            "global_importance": by_class,
            "importance_comparison": compared,
        }


def export_csv(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV to ``<out_dir>/<name>``, replacing older exports, and read it back.

    Returns one row per table: the rows read, and how many rows changed on the way. That is 0 unless
    another tool has touched the files.
    """
    found = []
    for name, table in tables.items():
        write_stage(table, f"{out_dir}/{name}", "csv")
        back = read_stage(table.sparkSession, f"{out_dir}/{name}", name, "csv")
        found.append(changed_rows(table, back).select(F.lit(name).alias("table_name"), "rows", "changed"))
    return reduce(DataFrame.unionByName, found)


def export_csv_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stage tables as the CSV files that dashboards load, and prove that nothing changed."""
    return export_csv(stage_tables(spark, data_dir), f"{shared_dir(spark)}/tremora-exports/{uuid.uuid4().hex}")
