"""Attributions against Shapley's formula over all subsets of features."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest

from tremora.operators.explain import attribute_predictions, expected_values, leaf_table, shap_values
from tremora.plans import analytics, reports
from tremora.schemas import CLASSIFIER_FEATURES, PANEL_KEYS


def grown(rng, features, depth):
    """Nodes of a random tree: covers of two classes add up, and features may come again on a path."""
    rows = []

    def grow(level, stats):
        node = len(rows)
        rows.append(None)
        if level == depth or stats.min() < 2:
            rows[node] = (node, -1, [], -1, -1, stats)
            return node
        left = np.array([rng.integers(1, s) for s in stats], float)
        split = int(rng.integers(features)), [float(rng.normal())]
        rows[node] = (node, *split, grow(level + 1, left), grow(level + 1, stats - left), stats)
        return node

    grow(0, np.array([4000.0, 3000.0]))
    return rows


def expectation(nodes, row, known, node=0):
    _, feature, threshold, left, right, stats = nodes[node]
    if left < 0:
        return stats / stats.sum()
    if feature in known:
        return expectation(nodes, row, known, left if row[feature] <= threshold[0] else right)
    below = [nodes[c][5].sum() * expectation(nodes, row, known, c) for c in (left, right)]
    return sum(below) / stats.sum()


def test_values_equal_the_sum_over_all_subsets():
    rng = np.random.default_rng(1)
    d = 5
    forest = [grown(rng, d, 6) for _ in range(3)]
    table = pd.DataFrame([(t, *node) for t, nodes in enumerate(forest) for node in nodes], columns=["tree", "node", "feature", "threshold", "left", "right", "stats"])
    trees, x = leaf_table(table, d, 2), rng.normal(size=(20, d))
    got = shap_values(trees, x, rows_at_once=7)
    for row, values in zip(x, got):
        for i in range(d):
            others = [j for j in range(d) if j != i]
            want = 0.0
            for size in range(d):
                for some in combinations(others, size):
                    weight = factorial(size) * factorial(d - size - 1) / factorial(d)
                    want += weight * np.mean([expectation(t, row, {*some, i}) - expectation(t, row, {*some}) for t in forest], axis=0)
            assert values[i] == pytest.approx(want, abs=1e-12)
        whole = np.mean([expectation(t, row, set(range(d))) for t in forest], axis=0)
        assert expected_values(trees) + values.sum(axis=0) == pytest.approx(whole)


def test_infinite_values_go_the_way_the_trees_send_them():
    rng = np.random.default_rng(2)
    d = 4
    forest = [grown(rng, d, 5) for _ in range(8)]
    table = pd.DataFrame([(t, *node) for t, nodes in enumerate(forest) for node in nodes], columns=["tree", "node", "feature", "threshold", "left", "right", "stats"])
    trees, x = leaf_table(table, d, 2), rng.normal(size=(30, d))
    x[rng.random(x.shape) < 0.3] = -np.inf
    x[rng.random(x.shape) < 0.3] = np.inf
    for row, values in zip(x, shap_values(trees, x, rows_at_once=8)):
        whole = np.mean([expectation(t, row, set(range(d))) for t in forest], axis=0)
        assert expected_values(trees) + values.sum(axis=0) == pytest.approx(whole)


def test_attributions_add_up_to_probabilities_and_reports_are_written(spark, data_root):
    folder = str(data_root / "sf0.001")
    model, panel = analytics.risk_forest(spark, folder), analytics.scored_panel(spark, folder).where("year = 2020").cache()
    attributions, base = attribute_predictions(spark, model, panel.select(*PANEL_KEYS, *[c for c in CLASSIFIER_FEATURES if c not in PANEL_KEYS]), PANEL_KEYS)
    sums = attributions.groupBy(*PANEL_KEYS).pivot("class", ["High", "Low", "Medium"]).sum("shap_value")
    rows = panel.join(sums, list(PANEL_KEYS)).where("predicted_prob_High is not null").collect()
    assert len(rows) > 100
    for r in rows:
        for place, label in enumerate(("High", "Low", "Medium")):
            assert base[place] + r[label] == pytest.approx(r[f"predicted_prob_{label}"], abs=1e-6)

    report = {r.feature: r for r in reports.forest_importance_report_job(spark, folder).collect()}
    assert set(report) == set(CLASSIFIER_FEATURES)
    assert sum(r.rf_gini_importance for r in report.values()) == pytest.approx(1)
    for r in report.values():
        means = sorted([r.mean_abs_shap_High, r.mean_abs_shap_Low, r.mean_abs_shap_Medium])
        assert means[2] <= means[0] + means[1] + 1e-12 and r.mean_abs_shap == pytest.approx(sum(means) / 3)
