"""The whole batch pipeline in order, each stage written as a table that later stages read.

Stages: catalog, panel, labeled panel, forest (saved model), risk map, region clusters,
anomalies and forest explanations of the test years. Writing each stage and reading it back
keeps every plan short, and a lost executor costs at most the stage it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators import anomaly as ano
from tremora.operators import catalog as cat
from tremora.operators import classify as clf
from tremora.operators import cluster as clu
from tremora.operators import explain as exp
from tremora.operators import labels as lab
from tremora.operators import panel as pan
from tremora.operators import riskmap as rmap
from tremora.operators import zones
from tremora.schemas import PANEL_KEYS
from tremora.session import shared_dir, use_utc
from tremora.sources.models import save_model
from tremora.sources.tables import publish, read_quake_feed, read_table, write_stage


def run_all_stages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage on the tables in ``data_dir`` and write them below ``out_dir`` (a new
    folder below the shared checkpoint folder by default). Returns one row per written
    table: (step, stage, path, rows)."""
    use_utc(spark)
    out = (out_dir or f"{shared_dir(spark)}/tremora-stages/run-{uuid.uuid4().hex}").rstrip("/")
    written: list[tuple[int, str, str]] = []

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        write_stage(df, path)
        written.append((len(written) + 1, name, path))
        return spark.read.parquet(path)

    catalog = stage("catalog", cat.clean_catalog(read_quake_feed(spark, data_dir)))
    panel = stage("panel", pan.build_panel(catalog))
    labeled = stage("labeled", lab.label_panel(panel))
    train, test = clf.split_by_year(labeled)
    model = clf.fit_forest(train)
    save_model(model, f"{out}/forest_model")
    scored = clf.predict_risk(model, labeled)
    stage("risk_map", rmap.build_risk_map(scored))
    stage("test_predictions", scored.filter(F.col("year") >= clf.TEST_FROM_YEAR))
    profiles = publish(clu.region_profiles(panel), "profiles")
    clusters, _, _ = clu.cluster_regions(profiles)
    stage("clusters", zones.tag_regions(clusters, read_table(spark, data_dir, "zone_boxes")))
    nodes, psi = ano.fit_isolation_forest(panel)
    flagged, _ = ano.flag_anomalies(ano.score_isolation(nodes, psi, panel))
    stage("anomalies", flagged.drop("raw_score"))
    attr, _ = exp.attribute_predictions(spark, model, test, PANEL_KEYS)
    stage("explanations", attr.select(*PANEL_KEYS, "class", "feature", "feature_value", "shap_value"))

    rows = [(step, name, path, spark.read.parquet(path).count()) for step, name, path in written]
    return spark.createDataFrame(rows, "step int, stage string, path string, rows bigint")
