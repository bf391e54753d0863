"""Anomalous region-years: an isolation forest fitted and applied as Spark jobs, the 1% flag,
severity bands, headline figures and the top list matched to known events.

Fitting (after Liu, Ting and Zhou, 2008): each of ``trees`` trees draws ``psi = min(256, n)``
rows without replacement, chosen as the rows of lowest hash of (seed, tree, row key), so the
draw does not depend on partitioning. A cheap hash prefilter keeps only a few times ``psi``
candidate rows per tree before the shuffle; trees are then grown in parallel, one group per
tree, with ``applyInPandas``. Scoring broadcasts the node table (bounded by trees x 2^depth)
and walks all trees for Arrow batches of rows in ``mapInPandas``.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.operators.zones import tag_known_events
from tremora.session import ship_code
from tremora.schemas import HISTORY_FEATURES

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long"


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _grow(features: Sequence[str], psi: int, seed: int):
    limit = max(1, math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        pdf = pdf.sort_values(["_h", "_k"]).head(psi)
        x = pdf[list(features)].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([seed, tree])
        nodes: list[tuple] = []

        def build(idx: np.ndarray, depth: int) -> int:
            me = len(nodes)
            nodes.append(None)
            sub = x[idx]
            if depth >= limit or len(idx) <= 1:
                nodes[me] = (tree, me, -1, 0.0, -1, -1, len(idx))
                return me
            with warnings.catch_warnings():
                warnings.simplefilter("ignore", RuntimeWarning)  # an all-missing feature has no bounds
                lo = np.nanmin(sub, axis=0)
                hi = np.nanmax(sub, axis=0)
            usable = np.where(np.isfinite(lo) & np.isfinite(hi) & (hi > lo))[0]
            if len(usable) == 0:
                nodes[me] = (tree, me, -1, 0.0, -1, -1, len(idx))
                return me
            f = int(usable[rng.integers(len(usable))])
            t = float(rng.uniform(lo[f], hi[f]))
            col = sub[:, f]
            go_left = ~(col >= t)  # a missing value follows the left branch
            left = build(idx[go_left], depth + 1)
            right = build(idx[~go_left], depth + 1)
            nodes[me] = (tree, me, f, t, left, right, len(idx))
            return me

        build(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

    return grow


def fit_isolation_forest(
    df: DataFrame,
    key: Sequence[str] = ("grid_lat", "grid_lon", "year"),
    features: Sequence[str] = HISTORY_FEATURES,
    trees: int = 100,
    psi: int = 256,
    seed: int = 42,
) -> tuple[pd.DataFrame, int]:
    """Grow the forest; returns the node table (a model, bounded by trees x 2^(depth+1) rows)
    and the sample size used per tree."""
    n = df.count()
    psi = int(min(psi, n))
    if psi == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    # Uniform hash in [0, 1) per (seed, tree, row key).
    rowkey = F.xxhash64(*[F.col(k) for k in key])
    cols = [*key, *features]
    base = df.select(*cols).withColumn("_k", rowkey)
    trees_col = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree")
    expanded = base.select("*", trees_col)
    h = (F.xxhash64(F.lit(seed), F.col("_tree"), F.col("_k")).cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    expanded = expanded.withColumn("_h", h)
    factor = 4.0
    while True:
        cut = min(1.0, factor * psi / n + 32.0 / n)
        cand = expanded.filter(F.col("_h") < F.lit(cut)) if cut < 1.0 else expanded
        if cut >= 1.0:
            break
        short = cand.groupBy("_tree").count().filter(F.col("count") < psi).limit(1).count()
        have = cand.select("_tree").distinct().count()
        if short == 0 and have == trees:
            break
        factor *= 4.0
    ship_code()
    schema = NODE_SCHEMA
    nodes = cand.groupBy("_tree").applyInPandas(_grow(features, psi, seed), schema)
    return nodes.toPandas(), psi


def _scorer(nodes: Broadcast[pd.DataFrame], features: Sequence[str], psi: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _score_rows(nodes.value, features, psi, batches)

    return score


def _score_rows(nodes: pd.DataFrame, features: Sequence[str], psi: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    nodes = nodes.sort_values(["tree", "node"])
    tree_ids = sorted(nodes["tree"].unique())
    per_tree = []
    for t in tree_ids:
        nd = nodes[nodes["tree"] == t]
        per_tree.append(
            (
                nd["feature"].to_numpy(np.int64),
                nd["threshold"].to_numpy(np.float64),
                nd["left"].to_numpy(np.int64),
                nd["right"].to_numpy(np.int64),
                np.array([average_path(s) for s in nd["size"].to_numpy()], dtype=np.float64),
            )
        )
    c_psi = average_path(psi)

    for pdf in batches:
        x = pdf[list(features)].to_numpy(dtype=np.float64)
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feat, thr, left, right, leaf_c in per_tree:
            node = np.zeros(len(x), dtype=np.int64)
            depth = np.zeros(len(x))
            while True:
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                xv = x[rows, np.where(inner, f, 0)]
                go_left = ~(xv >= thr[node])
                nxt = np.where(go_left, left[node], right[node])
                node = np.where(inner, nxt, node)
                depth = depth + inner
            total += depth + leaf_c[node]
        mean_path = total / len(per_tree)
        out = pdf.drop(columns=list(features)).copy()
        out["raw_score"] = -np.power(2.0, -mean_path / c_psi) if c_psi > 0 else -np.ones(len(x))
        yield out


def score_isolation(nodes: pd.DataFrame, psi: int, df: DataFrame, features: Sequence[str] = HISTORY_FEATURES) -> DataFrame:
    """Add ``raw_score`` = -2^(-mean path length / c(psi)) to all columns; lower is more anomalous."""
    inputs = [f"_input{i}" for i in range(len(features))]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + ", raw_score double"
    ship_code()
    scorer = _scorer(df.sparkSession.sparkContext.broadcast(nodes), inputs, psi)
    return df.select("*", *[F.col(c).cast("double").alias(i) for c, i in zip(features, inputs)]).mapInPandas(scorer, schema)


def flag_anomalies(scored: DataFrame, contamination: float = 0.01, raw: str = "raw_score") -> tuple[DataFrame, float]:
    """``anomaly_score`` = raw minus its interpolated ``contamination`` quantile over all rows;
    ``anomaly_flag`` = -1 below zero, else 1. Returns the table and the offset (kept with the model)."""
    offset = scored.agg(F.percentile(F.col(raw), F.lit(contamination)).alias("p")).first()["p"]
    return apply_offset(scored, offset, raw), offset


def apply_offset(scored: DataFrame, offset: float, raw: str = "raw_score") -> DataFrame:
    """Score and flag relative to a fitted offset; a row without a raw score gets nulls."""
    score = F.col("anomaly_score")
    return scored.withColumn("anomaly_score", F.col(raw) - F.lit(offset)).withColumn("anomaly_flag", F.when(score < 0, -1).when(score >= 0, 1))


def detected_anomalies(anomalies: DataFrame) -> DataFrame:
    """Flagged rows with a severity band from min-max scaled scores over the flagged rows."""
    flagged = anomalies.filter(F.col("anomaly_flag") == -1)
    lo_hi = flagged.agg(F.min("anomaly_score").alias("lo"), F.max("anomaly_score").alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        x = F.lit(None).cast("double")
    else:
        x = (F.col("anomaly_score") - F.lit(lo)) / (F.lit(hi) - F.lit(lo) + F.lit(1e-9))
    sev = F.when(x < 0.33, "high").when(x < 0.66, "moderate").otherwise("low")
    return flagged.withColumn("severity", sev)


def anomaly_kpis(anomalies: DataFrame) -> DataFrame:
    """Rows scored, rows flagged, and over flagged rows: peak magnitude, latest year, mean score."""
    flag = F.col("anomaly_flag") == -1
    return anomalies.agg(
        F.count("*").cast("bigint").alias("total_rows"),
        F.count_if(flag).cast("bigint").alias("flagged"),
        F.max(F.when(flag, F.col("max_mag_3yr"))).alias("peak_mag"),
        F.max(F.when(flag, F.col("year"))).cast("int").alias("latest_year"),
        F.avg(F.when(flag, F.col("anomaly_score"))).alias("mean_score"),
    )


def top_anomalies(anomalies: DataFrame, rules: DataFrame, k: int = 15) -> DataFrame:
    """The k flagged rows of lowest score (ties by cell and year), numbered, with a reference."""
    order = [F.asc("anomaly_score"), F.asc("grid_lat"), F.asc("grid_lon"), F.asc("year")]
    top = anomalies.filter(F.col("anomaly_flag") == -1).orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    tagged = tag_known_events(top, rules)
    return tagged.select(
        "position", "grid_lat", "grid_lon", "year", "anomaly_score", "eq_count_3yr", "max_mag_3yr", "mean_depth_3yr", "reference"
    ).orderBy("position")
