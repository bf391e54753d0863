"""Saving and loading fitted models below a shared folder."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tremora.session import shared_dir


def model_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a model below the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/tremora-models/{name}-{uuid.uuid4().hex}"


def save_model(model: PipelineModel, path: str) -> str:
    """Save a pipeline (its feature assembler records the feature order), overwriting."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_isolation_forest(spark: SparkSession, nodes: pd.DataFrame, psi: int, offset: float, path: str) -> str:
    """Save an isolation forest's nodes with its sample size and score offset."""
    spark.createDataFrame(nodes.assign(psi=psi, offset=offset)).write.mode("overwrite").parquet(path)
    return path


def load_isolation_forest(spark: SparkSession, path: str) -> tuple[pd.DataFrame, int, float]:
    """The node table (bounded by the number and depth of the trees), sample size and offset."""
    saved = spark.read.parquet(path).toPandas()
    return saved.drop(columns=["psi", "offset"]), int(saved["psi"][0]), float(saved["offset"][0])


def save_regimes(spark: SparkSession, stats: dict[str, tuple[float, float]], centroids: list[np.ndarray], path: str) -> str:
    """Save a clustering: mean and deviation per measure, and the standardized centroids."""
    row = ({c: list(x) for c, x in stats.items()}, [c.tolist() for c in centroids])
    spark.createDataFrame([row], "stats map<string, array<double>>, centroids array<array<double>>").write.mode("overwrite").parquet(path)
    return path


def load_regimes(spark: SparkSession, path: str) -> tuple[dict[str, tuple[float, float]], list[list[float]]]:
    row = spark.read.parquet(path).first()
    return {c: tuple(x) for c, x in row.stats.items()}, row.centroids
