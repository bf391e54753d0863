"""Readers for the event feed, lookup tables and stage tables; writers for stage tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora import schemas
from tremora.session import shared_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``; a missing table is an error."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Newest modification time and row count of a table: they change when its files do."""
    times = read_table(spark, data_dir, name).select(F.col("_metadata.file_modification_time").alias("time"))
    return tuple(times.agg(F.max("time"), F.count("*")).first())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL, so aggregates skip missing values instead of returning NaN."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


# CSV as spreadsheets and dashboards read it: quotes are doubled, spaces and line breaks kept, times
# have microseconds. A missing value is an empty field, an empty text is "".
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A file whose texts hold line breaks is read by one task, so files stay below this many rows.
_CSV_FILE_ROWS = 1_000_000


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw event feed, binding columns by name; extra columns are allowed and ignored.

    CSV input is read as text with a header and each needed column is cast by name, since a
    supplied schema would bind CSV columns by position.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
        present = set(raw.columns)
        missing = [c for c in schemas.RAW_CATALOG_COLUMNS if c not in present]
        if missing:
            raise ValueError(f"feed lacks columns {missing}")
        cols = [
            F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.FEED.fields
        ]
        return nan_to_null(raw.select(*cols))
    df = spark.read.format(fmt).load(path)
    missing = [c for c in schemas.RAW_CATALOG_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks columns {missing}")
    return nan_to_null(df)


def read_quake_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "quake_feed"))


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a stage table; CSV gets a header row in every file."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**_CSV, emptyValue='""', maxRecordsPerFile=_CSV_FILE_ROWS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write a table or report to a new folder below the shared checkpoint folder; returns what was written."""
    path = f"{shared_dir(df.sparkSession)}/tremora-reports/{name}-{uuid.uuid4().hex}"
    write_stage(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stage(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the stage table named ``table`` from ``path`` with its declared columns and types.

    A missing folder and a CSV header with other columns are errors. All values come back from
    CSV as :func:`write_stage` got them, empty texts apart from missing ones.
    """
    schema = schemas.STAGES[table]
    reader = spark.read.format(fmt).schema(schema)
    if fmt != "csv":
        return reader.load(path)
    # Spark tells an empty text from a missing value only by a text that stands for it while reading.
    empty = uuid.uuid4().hex
    rows = reader.options(**_CSV, emptyValue=empty, multiLine=True, enforceSchema=False, mode="FAILFAST").load(path)
    texts = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    return rows.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns])


def changed_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """One row: how many rows ``other`` has, and how many of either table lack an equal partner in the other.

    Repeated rows count as often as they occur, and nulls are equal.
    """
    sides = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(-1)))
    kinds = sides.groupBy(*one.columns).agg(F.sum("_side").alias("surplus"), F.count_if(F.col("_side") == -1).alias("rows"))
    total = kinds.agg(F.sum("rows").alias("rows"), F.sum(F.abs("surplus")).alias("changed"))
    return total.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "changed")])
