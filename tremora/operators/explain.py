"""Explaining forest predictions with exact path-dependent tree Shapley values, and the
importance tables built from attributions.

Attribution method. For one tree, the path-dependent conditional expectation of a class
probability given the features in S is a sum over leaves l of
``v_l * prod_j (o_lj if j in S else z_lj)``, where, for the splits on feature j along the
leaf's path, ``o_lj`` says whether the row satisfies all of them and ``z_lj`` is the product of
their cover fractions (Lundberg et al., 2020). Each leaf is therefore a product game whose
Shapley value for feature i is ``v_l (o_li - z_li) * integral_0^1 prod_{j != i}
(z_lj + (o_lj - z_lj) u) du``. The integrand is a polynomial of degree below the number of
features, so a Gauss-Legendre rule with enough nodes evaluates it exactly. Features absent from
a path have ``o = z = 1`` and contribute nothing. The row enters only through the ``o`` of the leaf's own
features, so each leaf's values are tabulated by their combinations and looked up per row.

Execution. The fitted trees are saved, their node table is read back as a DataFrame and
reduced to per-leaf intervals and cover fractions (a model-sized table, broadcast once), and
rows are explained in Arrow batches with NumPy inside ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.operators.classify import any_null
from tremora.schemas import CLASSIFIER_FEATURES, MODEL_LABELS
from tremora.session import ship_code
from tremora.sources.models import model_path, save_model


def tree_nodes(spark: SparkSession, model: PipelineModel, path: str | None = None) -> pd.DataFrame:
    """Node table of the model's trees: tree, node, feature, threshold, left, right, stats.

    The fitted model is saved (to ``path`` or a fresh folder under the shared folder) and its
    tree data read back; a single tree model is treated as a forest of one."""
    path = path or model_path(spark, "explained-forest")
    save_model(model, path)
    stage = len(model.stages) - 1
    data = spark.read.parquet(f"{path}/stages/{stage}_*/data")
    if "treeID" not in data.columns:
        data = data.select(F.lit(0).alias("treeID"), F.struct("*").alias("nodeData"))
    return data.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("threshold"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.impurityStats").alias("stats"),
    ).toPandas()


def leaf_table(nodes: pd.DataFrame, n_features: int, n_classes: int) -> list[dict]:
    """Per tree: leaf values, per-feature intervals (lo, hi] and cover fractions."""
    trees = []
    for _, nd in nodes.groupby("tree"):
        nd = nd.sort_values("node")
        left, right = (np.searchsorted(nd["node"], nd[side]) for side in ("left", "right"))
        stats = np.stack(nd["stats"].to_numpy()).astype(np.float64)
        cover, leaf = stats.sum(axis=1), nd["left"].to_numpy() < 0
        feature = nd["feature"].to_numpy(np.int64)
        threshold = np.array([np.nan if end else t[0] for end, t in zip(leaf, nd["threshold"])])
        lo, hi, z = (np.full((len(nd), n_features), x) for x in (-np.inf, np.inf, 1.0))
        level = np.flatnonzero(nd["node"] == 0)
        while len(level := level[~leaf[level]]):
            f, t = feature[level], threshold[level]
            for child in (left[level], right[level]):
                lo[child], hi[child], z[child] = lo[level], hi[level], z[level]
                z[child, f] *= np.divide(cover[child], cover[level], out=np.zeros(len(level)), where=cover[level] > 0)
            hi[left[level], f] = np.minimum(hi[left[level], f], t)
            lo[right[level], f] = np.maximum(lo[right[level], f], t)
            level = np.concatenate([left[level], right[level]])
        values = np.zeros((leaf.sum(), n_classes))
        total = cover[leaf, None]
        values[:, : stats.shape[1]] = np.divide(stats[leaf], total, out=np.zeros_like(stats[leaf]), where=total > 0)
        trees.append({"lo": lo[leaf], "hi": hi[leaf], "z": z[leaf], "v": values})
    return trees


def expected_values(trees: list[dict]) -> np.ndarray:
    """Base value per class: cover-weighted mean leaf value, averaged over trees."""
    return np.mean([t["v"].T @ np.prod(t["z"], axis=1) for t in trees], axis=0)


def _pattern_weights(z: np.ndarray) -> np.ndarray:
    """Shapley weights (leaves x features x 2^features) of leaves with cover fractions ``z``.

    Pattern p says by its bits which of the leaf's features a row satisfies.
    """
    leaves, m = z.shape
    points, weights = np.polynomial.legendre.leggauss((m + 1) // 2 + 1)
    u = (points + 1.0) / 2.0
    missed = z[:, :, None] * (1.0 - u)
    met = missed + u
    # Products of all factors by pattern, built up feature by feature.
    products = np.ones((leaves, len(u), 1))
    for j in range(m):
        products = np.concatenate([products * missed[:, j, :, None], products * met[:, j, :, None]], axis=2)
    # Dividing by a feature's factor leaves it out. That of a met feature is never 0, and without the
    # feature both of its patterns have the same product.
    total = (weights / 2.0 / met) @ products
    for j in range(m):
        pairs = total[:, j].reshape(leaves, -1, 2, 1 << j)
        pairs[:, :, 0] = pairs[:, :, 1] * -z[:, j, None, None]
        pairs[:, :, 1] *= 1.0 - z[:, j, None, None]
    return total


def shap_values(trees: list[dict], x: np.ndarray, rows_at_once: int = 1024) -> np.ndarray:
    """Exact path-dependent Shapley values, shape (rows, features, classes), averaged over trees.

    A leaf's values depend on a row only through the set of the leaf's own features that the row
    satisfies. So they are computed once per leaf and set, and looked up for every row. Leaves of all
    trees with the same features are summed in one product, which has no columns for other features.
    """
    n, d = x.shape
    lo, hi, z, v = (np.concatenate([tree[c] for tree in trees]) for c in ("lo", "hi", "z", "v"))
    used = np.isfinite(lo) | np.isfinite(hi)
    sizes, kinds = used.sum(axis=1), used @ (1 << np.arange(d))
    out = np.zeros((d, v.shape[1], n))
    # A value's place among all thresholds of its feature decides as the value does, in a small integer.
    places = np.zeros((d, n), np.int32)
    above, upto = np.full(lo.shape, -1, np.int32), np.zeros(hi.shape, np.int32)
    for f in range(d):
        cuts = np.unique(np.concatenate([lo[:, f], hi[:, f]]))
        cuts = cuts[np.isfinite(cuts)]
        places[f] = np.where(np.isnan(x[:, f]), -1, np.searchsorted(cuts, x[:, f]))
        above[:, f] = np.where(np.isfinite(lo[:, f]), np.searchsorted(cuts, lo[:, f]), -1)
        upto[:, f] = np.where(np.isfinite(hi[:, f]), np.searchsorted(cuts, hi[:, f]), len(cuts))
    if lo.size and upto.max() < 2**15:
        places, above, upto = (a.astype(np.int16) for a in (places, above, upto))
    for m in np.unique(sizes[sizes > 0]):
        same = np.flatnonzero(sizes == m)
        same = same[np.argsort(kinds[same], kind="stable")]
        for some in np.array_split(same, -(-len(same) * (m << m) // 2_000_000)):
            features = np.nonzero(used[some])[1].reshape(-1, m)
            weights = np.ascontiguousarray(_pattern_weights(np.take_along_axis(z[some], features, axis=1)).transpose(0, 2, 1))
            bounds = np.flatnonzero(np.diff(kinds[some], prepend=-1, append=-1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                leaves, own = some[a:b], features[a]
                table, values = weights[a:b].reshape(-1, m), np.ascontiguousarray(v[leaves].T)
                first_row = (np.arange(b - a) << m)[:, None]
                for first in range(0, n, rows_at_once):
                    part = places[:, first : first + rows_at_once]
                    pattern = np.zeros((b - a, part.shape[1]), np.int32)
                    for j, f in enumerate(own):
                        met = (part[f] > above[leaves, f, None]) & (part[f] <= upto[leaves, f, None])
                        pattern |= met.astype(np.int32) << j
                    found = table.take(pattern + first_row, axis=0).reshape(b - a, -1)
                    out[own, :, first : first + rows_at_once] += (values @ found).reshape(len(values), -1, m).transpose(2, 0, 1)
    return out.transpose(2, 0, 1) / len(trees)


def _explainer(trees_bc, keys: Sequence[str], features: Sequence[str], labels: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = trees_bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(features)].to_numpy(dtype=np.float64)
            phi = shap_values(trees, x)  # rows x features x classes
            n, d, c = phi.shape
            out = {k: np.repeat(pdf[k].to_numpy(), d * c) for k in keys}
            out["class"] = np.tile(np.repeat(np.array(labels, dtype=object), d), n)
            out["feature"] = np.tile(np.array(features, dtype=object), n * c)
            out["feature_value"] = np.repeat(x, c, axis=0).reshape(-1)
            out["shap_value"] = np.transpose(phi, (0, 2, 1)).reshape(-1)
            yield pd.DataFrame(out)

    return run


def attribute_predictions(
    spark: SparkSession,
    model: PipelineModel,
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = CLASSIFIER_FEATURES,
    labels: Sequence[str] = MODEL_LABELS,
) -> tuple[DataFrame, np.ndarray]:
    """Long table (keys..., class, feature, feature_value, shap_value) for every row, and the base
    value per class. Base plus a row's values equals its probability. Rows with a null feature
    have no probability, so their shap_value is null."""
    nodes = tree_nodes(spark, model)
    trees = leaf_table(nodes, len(features), len(labels))
    base = expected_values(trees)
    bc = spark.sparkContext.broadcast(trees)
    ship_code()
    key_fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    tmp_keys = [f"_key{i}" for i in range(len(keys))]
    schema = ", ".join(f"`{t}` {key_fields[k]}" for t, k in zip(tmp_keys, keys)) + ", class string, feature string, feature_value double, shap_value double"
    complete = df.filter(~any_null(features)).select(
        *[F.col(k).alias(t) for k, t in zip(keys, tmp_keys)], *[F.col(c).cast("double").alias(c) for c in features]
    )
    # One part per task slot at least: each part tabulates the leaves once, then looks its rows up.
    complete = complete.repartition(max(spark.sparkContext.defaultParallelism, 1))
    out = complete.mapInPandas(_explainer(bc, tmp_keys, features, labels), schema)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("feature_value")) for c in features])).alias("_value")
    unexplained = (
        df.filter(any_null(features))
        .select(*[F.col(k).alias(t) for k, t in zip(keys, tmp_keys)], values)
        .select(*tmp_keys, F.explode(F.array(*[F.lit(c) for c in labels])).alias("class"), "_value.*", F.lit(None).cast("double").alias("shap_value"))
    )
    out = out.unionByName(unexplained)
    return out.select(*[F.col(t).alias(k) for t, k in zip(tmp_keys, keys)], "class", "feature", "feature_value", "shap_value"), base


def global_importance(attr: DataFrame, labels: Sequence[str] = MODEL_LABELS) -> DataFrame:
    """Mean absolute attribution per feature and class, and the plain mean over classes."""
    piv = attr.groupBy("feature").pivot("class", list(labels)).agg(F.avg(F.abs("shap_value")))
    cols = [F.coalesce(F.col(lab), F.lit(0.0)) for lab in labels]
    return piv.select(
        "feature",
        (sum(cols[1:], cols[0]) / float(len(labels))).alias("mean_abs_shap"),
        *[F.col(lab).alias(f"mean_abs_shap_{lab}") for lab in labels],
    )


def average_rank(col: str) -> F.Column:
    """Descending rank with ties given the mean of their positions, truncated (9,5,5,5,1 -> 1,3,3,3,5).

    Used on feature-sized tables (one row per feature)."""
    r = F.rank().over(Window.orderBy(F.desc(col)))
    ties = F.count("*").over(Window.partitionBy(col))
    return F.floor(r + (ties - 1) / 2.0).cast("int")


def compare_importances(gini: DataFrame, global_imp: DataFrame) -> DataFrame:
    """Impurity and attribution importance per feature with their average-tie ranks."""
    joined = gini.join(global_imp.select("feature", "mean_abs_shap"), "feature", "inner")
    return joined.select(
        "feature",
        "rf_gini_importance",
        "mean_abs_shap",
        average_rank("rf_gini_importance").alias("rf_rank"),
        average_rank("mean_abs_shap").alias("shap_rank"),
    ).orderBy("shap_rank", "feature")


def rank_features(importances: DataFrame, source: str, value: str, order: DataFrame) -> DataFrame:
    """Features numbered 1.. by importance descending, ties by feature order."""
    w = Window.orderBy(F.desc(value), F.asc("feature_index"))
    return importances.join(F.broadcast(order), "feature").select(
        F.lit(source).alias("source"),
        F.row_number().over(w).cast("int").alias("position"),
        "feature",
        F.col(value).alias("importance"),
    )


def feature_order(spark: SparkSession, features: Sequence[str] = CLASSIFIER_FEATURES) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, feature_index int")


def feature_values(df: DataFrame, keys: Sequence[str], features: Sequence[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """Unpivot rows into (keys..., feature, feature_value)."""
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(list(keys), list(features), "feature", "feature_value")


def direction(value: F.Column) -> F.Column:
    """'Increases Risk' for a positive contribution, otherwise (zero included) 'Decreases Risk'."""
    return F.when(value > 0, F.lit("Increases Risk")).otherwise(F.lit("Decreases Risk"))


def local_explanations(attr: DataFrame, pred: DataFrame, keys: Sequence[str], order: DataFrame) -> DataFrame:
    """Per row, every feature's value and contribution to the row's predicted class, numbered by
    absolute contribution (ties by feature order), with direction."""
    chosen = attr.join(
        pred.select(*keys, F.col("predicted_risk_label").alias("class")), [*keys, "class"], "inner"
    ).join(F.broadcast(order), "feature")
    w = Window.partitionBy(*keys).orderBy(F.desc(F.abs("shap_value")), F.asc("feature_index"))
    return chosen.select(
        *keys,
        F.col("class").alias("predicted_risk_label"),
        F.row_number().over(w).cast("int").alias("position"),
        "feature",
        "feature_value",
        "shap_value",
        direction(F.col("shap_value")).alias("direction"),
    )


def top_drivers(local: DataFrame, keys: Sequence[str], order: DataFrame, up: int = 2, down: int = 1) -> DataFrame:
    """Per row: the ``up`` largest positive and ``down`` most negative contributions, each with a
    sentence; zero contributions never appear."""
    df = local if "feature_index" in local.columns else local.join(F.broadcast(order), "feature")
    kind = F.when(F.col("shap_value") > 0, "up").when(F.col("shap_value") < 0, "down")
    df = df.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    w = Window.partitionBy(*keys, "kind").orderBy(F.desc(F.abs("shap_value")), F.asc("feature_index"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.filter(((F.col("kind") == "up") & (F.col("rank") <= up)) | ((F.col("kind") == "down") & (F.col("rank") <= down)))
    sentence = F.format_string(
        "%s %s the predicted risk by %.4f",
        F.col("feature"),
        F.when(F.col("kind") == "up", F.lit("raises")).otherwise(F.lit("lowers")),
        F.abs(F.col("shap_value")),
    )
    return ranked.select(*keys, "kind", "rank", "feature", "shap_value", sentence.alias("sentence"))
