"""Jobs over the raw feed: catalog, panel, labels and their reports.

Each ``*_job(spark, data_dir)`` reads the tables it needs from ``data_dir`` and returns a
DataFrame; nothing is collected except scalar thresholds. Tables and reports that a job leaves go
below the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators import catalog as cat
from tremora.operators import labels as lab
from tremora.operators import panel as pan
from tremora.session import use_utc
from tremora.sources.tables import publish, read_quake_feed, table_version

TEST_FROM_YEAR = 2019

_PANELS: dict[tuple, str] = {}
# Folder and version of the feed that the jobs of one run share.
_SHARED_FEED: ContextVar[tuple[str, tuple] | None] = ContextVar("shared_feed", default=None)


def feed_version(spark: SparkSession, data_dir: str) -> tuple:
    """The version of the folder's feed, by which its panel and fitted models are kept."""
    shared = _SHARED_FEED.get()
    return shared[1] if shared and shared[0] == data_dir else table_version(spark, data_dir, "quake_feed")


@contextmanager
def shared_feed_version(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Jobs called inside take their panel and models from one version of the feed, which is looked up once."""
    token = _SHARED_FEED.set((data_dir, feed_version(spark, data_dir)))
    try:
        yield
    finally:
        _SHARED_FEED.reset(token)


def catalog_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return cat.clean_catalog(read_quake_feed(spark, data_dir))


def panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel, written once per version of the folder's feed within a session.

    It has one row per cell and year however many events the feed holds, so jobs that read it
    several times scan the feed once, and their many short steps run in few tasks.
    """
    use_utc(spark)
    key = (spark.sparkContext.applicationId, data_dir, feed_version(spark, data_dir))
    if key in _PANELS:
        try:
            return spark.read.parquet(_PANELS[key])
        except AnalysisException:  # the shared folder has been cleaned since
            del _PANELS[key]
    panel = publish(pan.build_panel(catalog_of(spark, data_dir)), "panel")
    _PANELS[key] = panel.inputFiles()[0].rsplit("/", 1)[0]
    return panel


def labeled_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_panel(panel_of(spark, data_dir))


def clean_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed -> cleaned earthquake catalog (times parsed, UTC date parts)."""
    catalog = publish(catalog_of(spark, data_dir), "catalog")
    publish(cat.null_profile(catalog, cat.CATALOG_COLUMNS), "missing-values")
    return catalog


def build_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog -> cell-by-year panel of trailing history and next-year targets."""
    return publish(panel_of(spark, data_dir), "panel")


def label_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel -> risk score and Low / Medium / High label per row; reports what stands behind each label."""
    labeled = publish(labeled_of(spark, data_dir), "labeled")
    publish(lab.label_distribution(labeled), "labels")
    return labeled


def catalog_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalog column."""
    return cat.null_profile(catalog_of(spark, data_dir), cat.CATALOG_COLUMNS)


def describe_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the catalog's numeric columns and its place text."""
    catalog = catalog_of(spark, data_dir)
    return cat.describe_table(catalog, ["year", "month", "day", "latitude", "longitude", "depth", "mag"], ["place"])


def active_cells_and_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with any earthquake (kind 'cell') and catalog years (kind 'year')."""
    catalog = catalog_of(spark, data_dir)
    cells = pan.active_cells(catalog).select(
        F.lit("cell").alias("kind"), "grid_lat", "grid_lon", F.lit(None).cast("int").alias("year")
    )
    years = pan.available_years(catalog).select(
        F.lit("year").alias("kind"), F.lit(None).cast("int").alias("grid_lat"), F.lit(None).cast("int").alias("grid_lon"), "year"
    )
    return cells.unionByName(years)


def stage_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: raw feed, catalog, active cells, panel, train and test rows."""
    use_utc(spark)
    raw = read_quake_feed(spark, data_dir)
    catalog = cat.clean_catalog(raw)
    stats = pan.cell_year_stats(catalog).cache()
    panel = pan.panel_from_stats(stats)
    parts = [
        raw.agg(F.count("*").alias("rows")).select(F.lit("raw").alias("stage"), "rows"),
        catalog.agg(F.count("*").alias("rows")).select(F.lit("cleaned").alias("stage"), "rows"),
        stats.select("grid_lat", "grid_lon").distinct().agg(F.count("*").alias("rows")).select(F.lit("cells").alias("stage"), "rows"),
        panel.agg(
            F.count("*").alias("panel"),
            F.count_if(F.col("year") < TEST_FROM_YEAR).alias("train"),
            F.count_if(F.col("year") >= TEST_FROM_YEAR).alias("test"),
        )
        .unpivot([], ["panel", "train", "test"], "stage", "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("rows").cast("bigint").alias("rows"))
