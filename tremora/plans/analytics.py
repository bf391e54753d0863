"""Jobs over the labeled panel: splits, weights, models, risk map, clusters, anomalies,
attributions, zones and hexagon activity. Each takes (spark, data_dir) and returns a DataFrame.

Fitted models are kept per version of a folder's feed within a session, so the jobs that share the
forest (predictions, importances, risk map, attributions, scenarios) fit it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.operators import anomaly as ano
from tremora.operators import classify as clf
from tremora.operators import cluster as clu
from tremora.operators import evaluate as ev
from tremora.operators import explain as exp
from tremora.operators import riskmap as rmap
from tremora.operators import zones
from tremora.plans.core import catalog_of, feed_version, labeled_of, panel_of
from tremora.schemas import PANEL_KEYS
from tremora.sources.models import load_isolation_forest, load_model, model_path, save_isolation_forest, save_model, save_regimes
from tremora.sources.tables import publish, read_table

_MODELS: dict[tuple, object] = {}


def _memo(spark: SparkSession, data_dir: str, name: str, build):
    key = (spark.sparkContext.applicationId, data_dir, feed_version(spark, data_dir), name)
    if key not in _MODELS:
        _MODELS[key] = build()
    return _MODELS[key]


def risk_forest(spark: SparkSession, data_dir: str):
    """The class-weighted forest fitted on training years of this folder's panel, saved and loaded."""

    def build():
        train, _ = clf.split_by_year(labeled_of(spark, data_dir))
        return load_model(save_model(clf.fit_forest(train), model_path(spark, "forest")))

    return _memo(spark, data_dir, "forest", build)


def _test_predictions(spark: SparkSession, data_dir: str, model) -> DataFrame:
    _, test = clf.split_by_year(labeled_of(spark, data_dir))
    return clf.predict_risk(model, test)


PRED_COLUMNS = ("grid_lat", "grid_lon", "year", "risk_label", "predicted_risk_label")
PROB_COLUMNS = ("predicted_prob_High", "predicted_prob_Low", "predicted_prob_Medium")


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each panel row 'train' (pivot year < 2019) or 'test'."""
    labeled = labeled_of(spark, data_dir)
    split = F.when(F.col("year") < clf.TEST_FROM_YEAR, "train").otherwise("test")
    return labeled.select("grid_lat", "grid_lon", "year", split.alias("split"), "risk_label")


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over labeled training rows."""
    train, _ = clf.split_by_year(labeled_of(spark, data_dir))
    return ev.class_weights(train)


def sample_panel_rows_job(spark: SparkSession, data_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) panel rows, by lowest keyed hash (top-k)."""
    panel = panel_of(spark, data_dir)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in PANEL_KEYS])
    return panel.orderBy(h, *PANEL_KEYS).limit(n)


def train_risk_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year predictions of the forest, with a probability per class."""
    forest = risk_forest(spark, data_dir)
    predicted = publish(_test_predictions(spark, data_dir, forest).select(*PRED_COLUMNS, *PROB_COLUMNS), "test-predictions")
    publish(ev.evaluation(predicted), "forest-evaluation")
    publish(ev.backtest(predicted, clf.TEST_FROM_YEAR), "forest-backtest")
    publish(_impurity_importance(spark, forest), "forest-importance")
    return predicted


def _impurity_importance(spark: SparkSession, forest) -> DataFrame:
    return spark.createDataFrame(clf.feature_importance(forest), "feature string, importance double")


def forest_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the twelve features, ranked (ties by name)."""
    df = _impurity_importance(spark, risk_forest(spark, data_dir))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))


def majority_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = clf.split_by_year(labeled_of(spark, data_dir))
    return ev.majority_baseline(train, test)


def fit_logistic_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = labeled_of(spark, data_dir)
    train, test = clf.split_by_year(labeled)
    model = _memo(spark, data_dir, "logistic", lambda: clf.fit_logistic(train))
    return clf.predict_risk(model, test).select(*PRED_COLUMNS)


def fit_tree_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = labeled_of(spark, data_dir)
    train, test = clf.split_by_year(labeled)
    model = _memo(spark, data_dir, "tree", lambda: clf.fit_tree(train))
    return clf.predict_risk(model, test).select(*PRED_COLUMNS)


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro metrics of the majority, logistic, tree and forest models on test years."""
    preds = {
        "majority": majority_baseline_job(spark, data_dir),
        "logistic": fit_logistic_baseline_job(spark, data_dir),
        "tree": fit_tree_baseline_job(spark, data_dir),
        "forest": _test_predictions(spark, data_dir, risk_forest(spark, data_dir)),
    }
    # Written first: any later stage on unwritten predictions is sent all the models.
    return ev.compare_models({name: publish(df.select("risk_label", "predicted_risk_label"), f"predicted-{name}") for name, df in preds.items()})


def scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labeled panel row with the forest's prediction."""
    return clf.predict_risk(risk_forest(spark, data_dir), labeled_of(spark, data_dir))


def build_risk_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for all panel rows keyed by hexagon for mapping; reports the top zones."""
    risk_map = publish(rmap.build_risk_map(scored_panel(spark, data_dir)), "risk-map")
    publish(rmap.top_risk_zones(risk_map, read_table(spark, data_dir, "zone_boxes")), "top-risk-zones")
    return risk_map


def score_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score what-if feature rows with the forest, with threat index and confidence."""
    scenarios = read_table(spark, data_dir, "what_if")
    pred = clf.predict_risk(risk_forest(spark, data_dir), scenarios)
    gauge = ev.add_threat_gauge(pred)
    return gauge.select(
        "scenario_id", "predicted_risk_label", *PROB_COLUMNS, "threat_index", "confidence", "confidence_level"
    )


def importance_tables(spark: SparkSession, data_dir: str, attributions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write mean absolute attributions by class, and their comparison with impurity importance."""
    by_class = publish(exp.global_importance(attributions), "global-importance")
    impurity = _impurity_importance(spark, risk_forest(spark, data_dir)).withColumnRenamed("importance", "rf_gini_importance")
    return by_class, publish(exp.compare_importances(impurity, by_class), "importance-comparison")


def explain_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley values of the forest's class probabilities for every test row."""
    _, test = clf.split_by_year(labeled_of(spark, data_dir))
    attr, _ = exp.attribute_predictions(spark, risk_forest(spark, data_dir), test, PANEL_KEYS)
    attr = publish(attr.select(*PANEL_KEYS, "class", "feature", "feature_value", "shap_value"), "attributions")
    importance_tables(spark, data_dir, attr)
    return attr


def explain_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of each complete what-if row's predicted class, with direction."""
    model = risk_forest(spark, data_dir)
    scenarios = read_table(spark, data_dir, "what_if")
    pred = clf.predict_risk(model, scenarios).select("scenario_id", "predicted_risk_label")
    attr, _ = exp.attribute_predictions(spark, model, scenarios, ["scenario_id"])
    chosen = attr.join(pred, (attr["scenario_id"] == pred["scenario_id"]) & (attr["class"] == pred["predicted_risk_label"]))
    return chosen.select(
        attr["scenario_id"], "predicted_risk_label", "feature", "feature_value", "shap_value", exp.direction(F.col("shap_value")).alias("direction")
    )


def standardize_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the five cell profile measures."""
    profiles = clu.region_profiles(panel_of(spark, data_dir))
    z = clu.standardize(profiles)
    return z.select("grid_lat", "grid_lon", *[f"{c}_z" for c in clu.PROFILE_COLUMNS])


def regimes_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The written clusters, and where their scaler statistics and centroids are saved."""
    profiles = publish(clu.region_profiles(panel_of(spark, data_dir)), "profiles")
    clusters, stats, model = clu.cluster_regions(profiles)
    clusters = publish(clusters, "clusters")
    return clusters, save_regimes(spark, stats, model.clusterCenters(), model_path(spark, "regimes"))


def cluster_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four seismic regimes by k-means on standardized profiles, ranked by activity; reports their profiles."""
    clusters, _ = regimes_of(spark, data_dir)
    publish(clu.cluster_summary(clusters.where("cluster is not null")), "regimes")
    return clusters


def sweep_cluster_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of k-means for k = 2..8."""
    return clu.sweep_k(publish(clu.region_profiles(panel_of(spark, data_dir)), "profiles"))


def isolation_forest(spark: SparkSession, data_dir: str):
    """Nodes, sample size and score offset of the isolation forest fitted on this folder's panel."""

    def build():
        panel = panel_of(spark, data_dir).cache()
        nodes, psi = ano.fit_isolation_forest(panel)
        _, offset = ano.flag_anomalies(ano.score_isolation(nodes, psi, panel))
        panel.unpersist()
        return save_isolation_forest(spark, nodes, psi, offset, model_path(spark, "isolation"))

    return load_isolation_forest(spark, _memo(spark, data_dir, "isolation", build))


def detect_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores for all panel rows, the most isolated 1% flagged, as a written table."""
    return publish(anomalies_of(spark, data_dir), "anomalies")


def anomalies_of(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, psi, offset = isolation_forest(spark, data_dir)
    panel = panel_of(spark, data_dir)
    flagged = ano.apply_offset(ano.score_isolation(nodes, psi, panel), offset)
    return flagged.select(*panel.columns, "anomaly_flag", "anomaly_score")


def tag_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seismic zone of every panel cell."""
    cells = panel_of(spark, data_dir).select("grid_lat", "grid_lon").distinct()
    return zones.tag_regions(cells, read_table(spark, data_dir, "zone_boxes"))


def tag_known_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-event, rupture or swarm reference of every panel row."""
    panel = panel_of(spark, data_dir)
    tagged = zones.tag_known_events(panel, read_table(spark, data_dir, "notable_quakes"))
    return tagged.select("grid_lat", "grid_lon", "year", "reference")


def zone_year_risk_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per risk label, peak magnitude and events per zone and pivot year."""
    return rmap.zone_year_risk_summary(labeled_of(spark, data_dir), read_table(spark, data_dir, "zone_boxes"))


def hex_cells_of_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hexagon of every distinct epicentre, with its catalog rows."""
    return rmap.hex_cells_of_points(catalog_of(spark, data_dir))


def hex_year_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly events, peak magnitude and energy per hexagon."""
    return rmap.hex_year_activity(catalog_of(spark, data_dir))

