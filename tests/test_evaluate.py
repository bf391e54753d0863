"""Evaluation reports, weights and ranks on hand-computed cases."""

import pytest
from tremora.operators import explain as exp

PAIRS = [("Low", "Low")] * 3 + [("Low", "Medium")] + [("Medium", "Medium")] * 2 + [("Medium", "Low"), ("High", "Medium")]


def pred(spark):
    return spark.createDataFrame(
        [(i, 0, 2020, a, p) for i, (a, p) in enumerate(PAIRS)], "grid_lat int, grid_lon int, year int, risk_label string, predicted_risk_label string"
    )


def test_average_rank(spark):
    df = spark.createDataFrame([(v,) for v in (9.0, 5.0, 5.0, 5.0, 1.0)], "v double")
    got = sorted((r.v, r.r) for r in df.select("v", exp.average_rank("v").alias("r")).collect())
    assert [r for _, r in sorted(got, key=lambda x: -x[0])] == [1, 3, 3, 3, 5]
