"""Laws that reports on fitted models keep, on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from tremora.operators.hexgrid import hex_of
from tremora.plans import analytics, core, reports, routes
from tremora.sources.tables import publish


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_evaluation_counts_add_up_and_beat_the_majority(spark, folder):
    rows = {(r.evaluation, r.label): r for r in reports.evaluate_forest_job(spark, folder).collect()}
    assert len(rows) == 12
    for (part, label), r in rows.items():
        if label in ("Low", "Medium", "High"):
            assert r.predicted_low + r.predicted_medium + r.predicted_high == r.support
            assert r.support >= rows["backtest", label].support
        else:
            assert r.predicted_low is None
    supports = [rows["test", label].support for label in ("Low", "Medium", "High")]
    majority_f1 = 2 * max(supports) / (max(supports) + sum(supports)) / 3
    assert rows["test", "macro avg"].f1 > majority_f1


def test_forecast_covers_every_panel_cell(spark, folder):
    forecast = reports.forecast_next_year_job(spark, folder)
    cells = analytics.panel_of(spark, folder).select("grid_lat", "grid_lon").distinct()
    assert forecast.count() == cells.count() == forecast.join(cells, ["grid_lat", "grid_lon"]).count()
    total = F.col("predicted_prob_High") + F.col("predicted_prob_Low") + F.col("predicted_prob_Medium")
    assert forecast.where(F.abs(total - 1) > 1e-9).count() == 0 and forecast.where("year != 2025").count() == 0


def test_anomaly_reports_agree(spark, folder):
    found = analytics.detect_anomalies_job(spark, folder)
    listed = reports.report_anomalies_job(spark, folder).orderBy("position").collect()
    assert [r.position for r in listed] == list(range(1, len(listed) + 1)) and listed[0].severity == "high"
    assert [r.anomaly_score for r in listed] == sorted(r.anomaly_score for r in listed)
    totals = reports.anomaly_yearly_counts_job(spark, folder).agg(F.sum("region_years"), F.sum("flagged")).first()
    assert tuple(totals) == (found.count(), len(listed))


def test_scenarios_without_history_have_no_score(spark, folder):
    got = reports.screen_scenarios_job(spark, folder)
    complete = spark.read.parquet(f"{folder}/what_if.parquet").dropna(subset=list(reports.HISTORY_FEATURES)).count()
    assert got.where("anomaly_score is not null").count() == got.where("anomaly_flag is not null").count() == complete


def test_every_cell_has_its_nearest_regime(spark, folder):
    got = reports.cluster_assignments_job(spark, folder).cache()
    assert got.where("not is_nearest").count() == 0
    assert got.where("cluster is not null").select("cluster", "activity_rank", "activity_name", "centroid").distinct().count() == 4


def test_hexagon_centre_lies_in_its_hexagon(spark, folder):
    got = reports.hex_geometry_job(spark, folder).cache()
    assert got.count() == got.select("hex_cell").distinct().count() > 0
    assert got.where(hex_of(F.col("centre_lat"), F.col("centre_lon")) != F.col("hex_cell")).count() == 0


def runs_models(df):
    """Whether computing ``df`` still applies fitted models, which every task is then sent."""
    return "UDF(" in df._jdf.queryExecution().analyzed().toString()


def test_compared_models_have_written_predictions(spark, folder):
    assert runs_models(analytics.fit_tree_baseline_job(spark, folder))
    found = analytics.compare_models_job(spark, folder)
    assert not runs_models(found)
    assert {r.model for r in found.collect()} == {"majority", "logistic", "tree", "forest"}


def test_walk_forward_backtest(spark, folder):
    """Each year's rows are added to the next year's training rows, and forests beat the majority label."""
    found = reports.walk_forward_backtest_job(spark, folder)
    assert not runs_models(found)
    rows = found.orderBy("year").collect()
    assert [r.year for r in rows] == list(range(2019, 2025))
    assert all(a.train_rows + a.test_rows == b.train_rows for a, b in zip(rows, rows[1:]))
    known = analytics.labeled_of(spark, folder).dropna(subset=[*reports.CLASSIFIER_FEATURES, "risk_label"]).cache()
    assert rows[0].train_rows == known.where("year < 2019").count()
    for r in rows:
        counts = dict(known.where(F.col("year") < r.year).groupBy("risk_label").count().collect())
        majority = min(counts, key=lambda label: (-counts[label], label))
        share = known.where(F.col("year") == r.year).agg(F.avg((F.col("risk_label") == majority).cast("int"))).first()[0]
        assert r.majority_accuracy == pytest.approx(share)
        assert r.macro_f1 > 2 * share / (1 + share) / 3


def test_relabelled_events(spark, folder, tmp_path):
    """Labels of current events don't depend on how often the feed repeats a delivery."""
    found = reports.relabel_current_events_job(spark, folder).cache()
    assert found.count() == analytics.panel_of(spark, folder).count()
    assert found.where("current_count > feed_count").count() == 0 < found.where("current_count < feed_count").count()
    assert found.where("changed != (feed_label is distinct from current_label)").count() == 0
    feed = spark.read.parquet(f"{folder}/quake_feed.parquet")
    feed.unionByName(feed.where("mag > 5")).write.parquet(f"{tmp_path}/quake_feed.parquet")
    current = [*reports.PANEL_KEYS, "current_count", "current_label", F.round("current_hrs", 9)]
    again = reports.relabel_current_events_job(spark, str(tmp_path)).select(*current)
    assert again.exceptAll(found.select(*current)).count() == found.select(*current).exceptAll(again).count() == 0


def test_jobs_leave_their_tables_and_reports(spark, folder, monkeypatch):
    written = {}

    def kept(df, name):
        written[name] = publish(df, name)
        return written[name]

    for module in (core, analytics, reports):
        monkeypatch.setattr(module, "publish", kept)
    catalog = core.clean_catalog_job(spark, folder)
    missing = written["missing-values"].collect()
    assert written["catalog"].count() == catalog.count() and len(missing) == len(catalog.columns)
    assert core.build_panel_job(spark, folder).count() == written["panel"].count() == core.label_panel_job(spark, folder).count()
    assert written["labels"].agg(F.sum("rows")).first()[0] == written["labeled"].where("risk_label is not null").count()
    assert analytics.build_risk_map_job(spark, folder).count() == written["risk-map"].count() and written["top-risk-zones"].count() == 10
    predictions = analytics.train_risk_forest_job(spark, folder)
    right = predictions.agg(F.avg((F.col("risk_label") == F.col("predicted_risk_label")).cast("int"))).first()[0]
    assert written["forest-evaluation"].where("label = 'accuracy'").first().f1 == pytest.approx(right, abs=0.01)
    assert written["forest-backtest"].count() == 6 and written["forest-importance"].count() == 12
    assert analytics.detect_anomalies_job(spark, folder).count() == written["anomalies"].count()
    clusters = analytics.cluster_regions_job(spark, folder)
    assert written["regimes"].agg(F.sum("cell_count")).first()[0] == clusters.where("cluster is not null").count()


def test_routes_over_forest_risk(spark, folder):
    rows = {(r.request_id, r.mode): r for r in routes.plan_routes_on_forest_risk_job(spark, folder).collect()}
    requests = {r.request_id for r in routes.valid_requests(spark, folder).collect()}
    assert set(rows) == {(i, mode) for i in requests for mode in ("safest", "shortest")}
    for (i, mode), r in rows.items():
        if r.path:
            assert len(r.risks) == len(r.path) and rows[i, "shortest"].distance_km <= rows[i, "safest"].distance_km + 1e-6
            assert r.cost == pytest.approx(r.distance_km) if mode == "shortest" or set(r.risks[1:]) <= {"Low"} else r.cost > r.distance_km
