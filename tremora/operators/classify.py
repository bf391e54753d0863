"""Risk classifiers: chronological split, balanced class weights, the class-weighted random
forest and its baselines (logistic regression, one decision tree), scoring and importances.

Labels are encoded with a fixed three-class nominal attribute (High, Low, Medium), so a class
missing from the training rows still gets a probability column (of zero).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.schemas import CLASSIFIER_FEATURES, MODEL_LABELS

TEST_FROM_YEAR = 2019
# Rows of a task of a fit. Fits are chains of short jobs, which many tiny tasks would slow down.
FIT_ROWS = 2_000


def split_by_year(df: DataFrame, first_test: int = TEST_FROM_YEAR) -> tuple[DataFrame, DataFrame]:
    """Chronological split on the pivot year: (year < first_test, year >= first_test)."""
    return df.filter(F.col("year") < first_test), df.filter(F.col("year") >= first_test)


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def label_index(label: str = "risk_label", labels: Sequence[str] = MODEL_LABELS) -> Column:
    """Class index with nominal metadata listing all classes, so every class is modelled."""
    idx = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label)) - 1
    meta = {"ml_attr": {"type": "nominal", "vals": list(labels), "name": "label"}}
    return idx.cast("double").alias("label", metadata=meta)


def add_class_weights(train: DataFrame, label: str = "risk_label", n_classes: int | None = None) -> DataFrame:
    """``weight`` = n / (k * n_class); k is the number of classes present unless given."""
    counts = train.groupBy(label).agg(F.count("*").alias("_n")).collect()
    total = sum(r["_n"] for r in counts)
    k = n_classes or len(counts)
    weights = {r[label]: total / (k * r["_n"]) for r in counts}
    expr = F.lit(None).cast("double")
    for lab, w in weights.items():
        expr = F.when(F.col(label) == F.lit(lab), F.lit(w)).otherwise(expr)
    return train.withColumn("weight", expr)


def training_rows(train: DataFrame, features: Sequence[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """Rows usable for a fit: every feature and the label present; ordered for repeatable fits."""
    rows = train.filter(~any_null([*features, "risk_label"]))
    keys = ("grid_lat", "grid_lon", "year")
    return rows.repartitionByRange(1 + rows.count() // FIT_ROWS, *keys).sortWithinPartitions(*keys)


def _prepare(train: DataFrame, features: Sequence[str]) -> DataFrame:
    rows = add_class_weights(training_rows(train, features), n_classes=len(MODEL_LABELS))
    return rows.select(*features, label_index(), "weight").cache()


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = CLASSIFIER_FEATURES,
    trees: int = 100,
    depth: int = 12,
    seed: int = 42,
    subset: str = "3",
    max_bins: int = 128,
) -> PipelineModel:
    """Class-weighted random forest on the classifier features (a feature assembler + forest)."""
    data = _prepare(train, features)
    rf = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy=subset,
        maxBins=max_bins,
        weightCol="weight",
        labelCol="label",
        featuresCol="features",
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), rf]).fit(data)
    data.unpersist()
    return model


def fit_forests_before(labeled: DataFrame, years: Sequence[int], at_once: int = 3) -> dict[int, PipelineModel]:
    """For each year, a forest fitted on all earlier years. Fits run side by side, ``at_once`` at a time:
    each alone leaves most of a cluster idle between its many short jobs."""
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(years, pool.map(lambda year: fit_forest(labeled.where(F.col("year") < year)), years)))


def fit_logistic(train: DataFrame, features: Sequence[str] = CLASSIFIER_FEATURES, max_iter: int = 1000) -> PipelineModel:
    """Class-weighted multinomial logistic regression with an L2 penalty of strength 1/n."""
    data = _prepare(train, features)
    n = data.count()
    lr = LogisticRegression(
        family="multinomial",
        maxIter=max_iter,
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=True,
        weightCol="weight",
        labelCol="label",
        featuresCol="features",
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), lr]).fit(data)
    data.unpersist()
    return model


def fit_tree(train: DataFrame, features: Sequence[str] = CLASSIFIER_FEATURES, depth: int = 8, seed: int = 42, max_bins: int = 128) -> PipelineModel:
    """Class-weighted single decision tree."""
    data = _prepare(train, features)
    dt = DecisionTreeClassifier(maxDepth=depth, seed=seed, maxBins=max_bins, weightCol="weight", labelCol="label", featuresCol="features")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), dt]).fit(data)
    data.unpersist()
    return model


def predict_risk(model: PipelineModel, df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Add ``predicted_risk_label`` and ``predicted_prob_<class>``; a row with a null feature
    gets nulls. Scoring is narrow: no shuffle, no join."""
    features = list(features or model.stages[0].getInputCols())
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    clf = model.stages[-1]
    scored = clf.transform(assembler.transform(df))
    missing = any_null(features)
    probs = vector_to_array(F.col("probability"))
    labels = F.array(*[F.lit(v) for v in MODEL_LABELS])
    out = scored.withColumn("_probs", probs).withColumn(
        "predicted_risk_label", F.when(missing, F.lit(None).cast("string")).otherwise(F.element_at(labels, F.col("prediction").cast("int") + 1))
    )
    for i, lab in enumerate(MODEL_LABELS):
        out = out.withColumn(f"predicted_prob_{lab}", F.when(missing, F.lit(None).cast("double")).otherwise(F.col("_probs")[i]))
    drop = [c for c in ("features", "rawPrediction", "probability", "prediction", "_probs") if c in out.columns]
    return out.drop(*drop)


def feature_importance(model: PipelineModel, features: Sequence[str] | None = None) -> list[tuple[str, float]]:
    """Impurity importance per feature from a fitted tree model (sums to 1)."""
    features = list(features or model.stages[0].getInputCols())
    imp = model.stages[-1].featureImportances.toArray()
    return [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(features)]
