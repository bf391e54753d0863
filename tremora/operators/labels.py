"""Next-year risk score and its Low / Medium / High labels by score percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.schemas import REPORT_LABELS


def risk_score(count: Column, max_mag: Column) -> Column:
    """log10(count + 1) + 2 * max magnitude, and 0.0 with no events."""
    return F.when(count == 0, F.lit(0.0)).otherwise(F.log10(count.cast("double") + 1.0) + F.lit(2.0) * max_mag)


def add_risk_score(panel: DataFrame) -> DataFrame:
    return panel.withColumn("target_hrs", risk_score(F.col("target_count"), F.col("target_max_mag")))


def risk_thresholds(df: DataFrame, column: str = "target_hrs", qs: Sequence[float] = (0.5, 0.85)) -> list[float]:
    """Exact, linearly interpolated percentiles of a column (nulls skipped), as driver scalars."""
    row = df.agg(F.percentile(F.col(column), F.array(*[F.lit(q) for q in qs])).alias("p")).first()
    return list(row["p"]) if row and row["p"] is not None else [None] * len(qs)


def label_from_thresholds(score: Column, p50: float | None, p85: float | None) -> Column:
    """Low up to p50, Medium up to p85, else High; equal to a threshold takes the lower label."""
    if p50 is None:
        return F.lit(None).cast("string")
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score <= F.lit(p50), F.lit("Low"))
        .when(score <= F.lit(p85), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def add_risk_label(df: DataFrame, thresholds: Sequence[float], column: str = "target_hrs") -> DataFrame:
    p50, p85 = thresholds
    return df.withColumn("risk_label", label_from_thresholds(F.col(column), p50, p85))


def label_panel(panel: DataFrame, thresholds: Sequence[float] | None = None) -> DataFrame:
    """Panel + ``target_hrs`` + ``risk_label``. Thresholds default to the p50/p85 of this panel
    (all years); pass thresholds fitted elsewhere (for example on training years) to reuse them."""
    scored = add_risk_score(panel)
    if thresholds is None:
        thresholds = risk_thresholds(scored)
    return add_risk_label(scored, thresholds)


def label_distribution(labeled: DataFrame, labels: Sequence[str] = REPORT_LABELS) -> DataFrame:
    """Rows, percent of all labeled rows, and range and mean of next-year count and magnitude per
    label; an absent label has 0 rows."""
    aggs = [F.count("*").alias("rows")]
    for column, name in (("target_count", "count"), ("target_max_mag", "mag")):
        aggs += [F.min(column).alias(f"min_{name}"), F.avg(column).alias(f"mean_{name}"), F.max(column).alias(f"max_{name}")]
    names = labeled.sparkSession.createDataFrame([(label,) for label in labels], "risk_label string")
    found = names.join(labeled.groupBy("risk_label").agg(*aggs), "risk_label", "left").fillna(0, ["rows"])
    total = F.sum("rows").over(Window.partitionBy())
    percent = F.coalesce(F.try_divide(F.col("rows") * 100.0, total), F.lit(0.0)).alias("percent")
    return found.select("risk_label", "rows", percent, *[f"{x}_{name}" for name in ("count", "mag") for x in ("min", "mean", "max")])
