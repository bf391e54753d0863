"""Reports on the models fitted to a folder's catalog: how the forest performs, what it expects
next, which region-years are anomalous and which seismic regime each cell belongs to.

Tables and models that a report leaves for later use go below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.operators import anomaly as ano
from tremora.operators import catalog as cat
from tremora.operators import classify as clf
from tremora.operators import cluster as clu
from tremora.operators import evaluate as ev
from tremora.operators import explain as exp
from tremora.operators import labels as lab
from tremora.operators import panel as pan
from tremora.operators import riskmap as rmap
from tremora.operators import zones
from tremora.operators.hexgrid import hex_geometry, hex_of
from tremora.operators.revisions import latest_event_versions
from tremora.plans.analytics import PROB_COLUMNS, anomalies_of, importance_tables, isolation_forest, regimes_of, risk_forest, scored_panel
from tremora.plans.core import catalog_of, labeled_of, panel_of
from tremora.schemas import CLASSIFIER_FEATURES, HISTORY_FEATURES, MODEL_LABELS, PANEL_KEYS
from tremora.sources.models import load_regimes
from tremora.sources.tables import publish, read_quake_feed, read_table

# The pivot year of a forecast: the last year of the catalog.
LAST_YEAR = 2025


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each risk label, with the next-year activity behind it."""
    return lab.label_distribution(labeled_of(spark, data_dir))


def hex_geometry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and outline of every hexagon with an event or the centre of a panel cell, for maps."""
    catalog = catalog_of(spark, data_dir)
    events = catalog.select(hex_of(F.col("latitude"), F.col("longitude")).alias("hex_cell"))
    cells = pan.active_cells(catalog).select(hex_of(F.col("grid_lat") + 0.5, F.col("grid_lon") + 0.5).alias("hex_cell"))
    return hex_geometry(events.unionByName(cells).distinct())


def evaluate_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's report on all test years ('test') and on the first alone ('backtest').

    Its labels of the landmark cases are written beside the expected ones.
    """
    scored = scored_panel(spark, data_dir)
    publish(ev.validate_landmarks(scored, read_table(spark, data_dir, "landmark_cases")), "landmarks")
    known = scored.where("risk_label is not null and predicted_risk_label is not null")
    test = ev.evaluation(known.where(F.col("year") >= clf.TEST_FROM_YEAR))
    backtest = ev.evaluation(known.where(F.col("year") == clf.TEST_FROM_YEAR))
    return test.select(F.lit("test").alias("evaluation"), "*").unionByName(backtest.select(F.lit("backtest").alias("evaluation"), "*"))


def top_forest_risk_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hexagons to which the forest gives the highest mean probability of high risk."""
    return rmap.top_risk_zones(rmap.build_risk_map(scored_panel(spark, data_dir)), read_table(spark, data_dir, "zone_boxes"))


def forecast_next_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every cell in the year after the catalog ends, from its latest three years."""
    history = pan.panel_from_stats(pan.cell_year_stats(catalog_of(spark, data_dir)), LAST_YEAR, LAST_YEAR)
    scored = clf.predict_risk(risk_forest(spark, data_dir), history.select(*PANEL_KEYS, *HISTORY_FEATURES))
    forecast = scored.select(
        hex_of(F.col("grid_lat") + 0.5, F.col("grid_lon") + 0.5).alias("hex_cell"),
        *PANEL_KEYS,
        *HISTORY_FEATURES,
        "predicted_risk_label",
        *PROB_COLUMNS,
        ev.threat_index(F.col("predicted_prob_High"), F.col("predicted_prob_Medium")).alias("threat_index"),
    )
    return publish(forecast, "forecast")


def report_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flagged region-years, most anomalous first, with severity and known event."""
    found = ano.detected_anomalies(anomalies_of(spark, data_dir))
    position = F.row_number().over(Window.orderBy("anomaly_score", *PANEL_KEYS)).alias("position")
    listed = zones.tag_known_events(found.select(position, "*"), read_table(spark, data_dir, "notable_quakes"))
    return listed.select("position", *PANEL_KEYS, "anomaly_score", "severity", "eq_count_3yr", "max_mag_3yr", "mean_depth_3yr", "reference")


def anomaly_yearly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-years and flagged ones per seismic zone and year."""
    named = zones.tag_regions(anomalies_of(spark, data_dir), read_table(spark, data_dir, "zone_boxes"))
    return named.groupBy("zone_name", "year").agg(
        F.count("*").alias("region_years"), F.count_if(F.col("anomaly_flag") == -1).alias("flagged")
    )


def screen_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypothetical region-years that the panel's isolation forest would flag as anomalous."""
    nodes, psi, offset = isolation_forest(spark, data_dir)
    scored = ano.score_isolation(nodes, psi, read_table(spark, data_dir, "what_if"))
    complete = F.when(~clf.any_null(HISTORY_FEATURES), F.col("raw_score"))
    return ano.apply_offset(scored.withColumn("raw_score", complete), offset).select("scenario_id", "anomaly_score", "anomaly_flag")


def cluster_assignments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's named regime, checked against the saved centroids."""
    clusters, saved = regimes_of(spark, data_dir)
    checked = clu.check_assignments(clusters, *load_regimes(spark, saved))
    publish(clu.cluster_summary(clusters.where("cluster is not null")), "regimes")
    return checked


def forest_importance_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written importance tables of the fitted forest: attributions by class, and their comparison with impurity."""
    _, test = clf.split_by_year(labeled_of(spark, data_dir))
    attributions, _ = exp.attribute_predictions(spark, risk_forest(spark, data_dir), test, PANEL_KEYS)
    return importance_tables(spark, data_dir, attributions.where("shap_value is not null"))


def forest_importance_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives the forest: mean absolute attribution per class beside impurity importance."""
    by_class, compared = forest_importance_tables(spark, data_dir)
    classes = [f"mean_abs_shap_{label}" for label in MODEL_LABELS]
    return compared.join(by_class.select("feature", *classes), "feature").select("feature", "mean_abs_shap", *classes, "rf_gini_importance", "rf_rank", "shap_rank")


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a forest fitted before each test year on all earlier years, beside the majority label's."""
    known = labeled_of(spark, data_dir).where(~clf.any_null([*CLASSIFIER_FEATURES, "risk_label"])).cache()
    years = [r.year for r in known.where(F.col("year") >= clf.TEST_FROM_YEAR).select("year").distinct().orderBy("year").collect()]
    forests = clf.fit_forests_before(known, years)
    predicted, majority = {}, {}
    for year, forest in forests.items():
        test = known.where(F.col("year") == year)
        # Written at once: any later stage on unwritten predictions is sent all the forests.
        predicted[str(year)] = publish(clf.predict_risk(forest, test).select("risk_label", "predicted_risk_label"), f"predicted-{year}")
        majority[str(year)] = ev.majority_baseline(known.where(F.col("year") < year), test)
    rows = known.groupBy("year").count()
    sizes = rows.select("year", F.coalesce(F.sum("count").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("train_rows"), F.col("count").alias("test_rows"))
    of_majority = ev.compare_models(majority).select(F.col("model").cast("int").alias("year"), F.col("accuracy").alias("majority_accuracy"))
    of_forest = ev.compare_models(predicted).select(F.col("model").cast("int").alias("year"), "accuracy", "macro_f1")
    return sizes.join(of_majority, "year").join(of_forest, "year").select("year", "train_rows", "test_rows", "majority_accuracy", "accuracy", "macro_f1")


def relabel_current_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which risk labels change when revisions and repeated deliveries of an event count once."""
    feed = read_quake_feed(spark, data_dir)

    def labels(name: str, labeled: DataFrame) -> DataFrame:
        columns = {"eq_count_1yr": "count", "target_hrs": "hrs", "risk_label": "label"}
        return labeled.select(*PANEL_KEYS, *[F.col(c).alias(f"{name}_{short}") for c, short in columns.items()])

    current = lab.label_panel(pan.build_panel(cat.clean_catalog(latest_event_versions(feed).drop("versions"))).cache())
    both = labels("feed", labeled_of(spark, data_dir)).join(labels("current", current), list(PANEL_KEYS), "left")
    pairs = [f"{name}_{c}" for c in ("count", "hrs", "label") for name in ("feed", "current")]
    return both.select(*PANEL_KEYS, *pairs, (~F.col("feed_label").eqNullSafe(F.col("current_label"))).alias("changed"))
