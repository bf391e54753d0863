"""Anomaly reports on the output of a fitted isolation forest, and label shares."""

import numpy as np

from tremora.operators import anomaly, labels
from tremora.plans import analytics


def test_reports_run_on_fitted_scores(spark, data_root):
    found = analytics.detect_anomalies_job(spark, str(data_root / "sf0.001"))
    assert found.columns[-5:] == ["target_count", "target_max_mag", "target_energy", "anomaly_flag", "anomaly_score"]
    assert {"eq_count_3yr", "mag_trend"} < set(found.columns)
    assert anomaly.anomaly_kpis(found).count() > 0
    flagged = found.where("anomaly_flag = -1").count()
    assert 0 < flagged == anomaly.detected_anomalies(found).count() == found.where("anomaly_score < 0").count()


def test_planted_outlier_scores_lowest(spark):
    rng = np.random.default_rng(1)
    rows = [(i, *map(float, rng.normal(size=2))) for i in range(300)] + [(300, 40.0, -40.0)]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    nodes, psi = anomaly.fit_isolation_forest(df, key=["k"], features=["a", "b"], trees=30, psi=128)
    scored = anomaly.score_isolation(nodes, psi, df, features=["a", "b"])
    assert scored.columns == ["k", "a", "b", "raw_score"]
    assert scored.orderBy("raw_score").first().k == 300


def test_absent_label_has_share_zero(spark):
    df = spark.createDataFrame([("Low", 0, 0.0), ("Low", 2, 5.0), ("High", 9, 7.0), ("High", 5, 6.0), (None, 1, None)], "risk_label string, target_count long, target_max_mag double")
    assert {tuple(r) for r in labels.label_distribution(df).collect()} == {
        ("Low", 2, 50.0, 0, 1.0, 2, 0.0, 2.5, 5.0),
        ("Medium", 0, 0.0, None, None, None, None, None, None),
        ("High", 2, 50.0, 5, 7.0, 9, 6.0, 6.5, 7.0),
    }
