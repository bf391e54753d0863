"""Cleaning the raw feed into the event catalog, and the cleaning job's quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("time", "year", "month", "day", "latitude", "longitude", "depth", "mag", "place")


def filter_event_type(raw: DataFrame, kind: str = "earthquake") -> DataFrame:
    """Keep rows whose type equals ``kind`` exactly; other cases and null types drop out."""
    return raw.filter(F.col("type") == F.lit(kind))


def parse_time_text(text: Column) -> Column:
    """Parse ISO-8601 origin times ('T' or space, with or without fractions, 'Z' or an offset).

    Text that does not parse fails the job instead of becoming null, whatever the ANSI setting.
    """
    parsed = F.try_to_timestamp(text)
    return F.when(parsed.isNull() & text.isNotNull(), F.raise_error(F.concat(F.lit("unparseable event time: "), text))).otherwise(
        parsed
    )


def parse_event_time(df: DataFrame, column: str = "time") -> DataFrame:
    return df.withColumn(column, parse_time_text(F.col(column)))


def add_date_parts(df: DataFrame, column: str = "time") -> DataFrame:
    """UTC calendar parts; the session time zone must be UTC (see ``tremora.session.use_utc``)."""
    ts = F.col(column)
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts)).withColumn("day", F.dayofmonth(ts))


def clean_catalog(raw: DataFrame, kind: str = "earthquake") -> DataFrame:
    """Raw feed -> catalog of nine columns. No deduplication, null drop or coordinate box:
    repeats and revisions of an event all stay, as the feed delivered them."""
    events = filter_event_type(raw, kind).select(*[c for c in ("time", "latitude", "longitude", "depth", "mag", "place")])
    return add_date_parts(parse_event_time(events)).select(*CATALOG_COLUMNS)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column, one row per column (zeros included), in one pass."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint").alias("missing")
    )


def describe_table(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max of numeric columns;
    count, distinct count, most frequent value and its frequency of text columns.

    Numeric statistics come from one aggregation pass; each text column's mode comes from a
    grouped count (partial aggregation before the shuffle keeps hot values cheap).
    """
    stats = []
    for c in numeric:
        x = F.col(c).cast("double")
        stats += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    parts = []
    if numeric:
        one = df.agg(*stats)
        rows = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").cast("bigint").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__q")[0].alias("p25"),
                F.col(f"{c}__q")[1].alias("p50"),
                F.col(f"{c}__q")[2].alias("p75"),
                F.col(f"{c}__max").alias("max"),
                F.lit(None).cast("bigint").alias("distinct"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq"),
            )
            for c in numeric
        ]
        parts.append(one.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    for c in text:
        freq = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n"))
        summary = freq.agg(
            F.sum("n").cast("bigint").alias("count"),
            F.count("*").cast("bigint").alias("distinct"),
            F.max_by(F.struct("value", "n"), F.struct("n", F.col("value"))).alias("mode"),
        )
        parts.append(
            summary.select(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                *[F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "p25", "p50", "p75", "max")],
                F.col("distinct"),
                F.col("mode.value").alias("top"),
                F.col("mode.n").cast("bigint").alias("freq"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
