"""The cell-by-year panel: trailing seismic history and next-year targets per 1-degree cell.

Plan shape: the event-sized input is reduced once, by a partially aggregated group-by on
(cell, year); everything after that works on cell-years, which are bounded by geography and
the calendar rather than by the number of events. Windows run per cell over a dense year axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.functions.expressions import energy, exact_decimal, grid_index

EMPTY_MAG = 4.0


def add_cell(df: DataFrame, lat: str = "latitude", lon: str = "longitude", size: float = 1.0) -> DataFrame:
    """Attach ``grid_lat``/``grid_lon``: coordinates rounded to the grid, halves to even.

    A null coordinate cannot be placed on the grid and fails the job.
    """
    def cell(c: str):
        return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null {c} cannot be assigned a grid cell"))).otherwise(
            grid_index(c, size)
        )

    return df.withColumn("grid_lat", cell(lat)).withColumn("grid_lon", cell(lon))


def cell_year_stats(catalog: DataFrame, size: float = 1.0) -> DataFrame:
    """Per cell and year: event count (null magnitudes included), and mergeable magnitude,
    depth and energy statistics (exact decimal sums with non-null counts, max, energy sum)."""
    cells = add_cell(catalog, size=size)
    return cells.groupBy("grid_lat", "grid_lon", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("mag").alias("n_mag"),
        F.sum(exact_decimal("mag")).alias("sum_mag"),
        F.max("mag").alias("max_mag"),
        F.count("depth").alias("n_depth"),
        F.sum(exact_decimal("depth")).alias("sum_depth"),
        F.coalesce(F.sum(energy("mag")), F.lit(0.0)).alias("energy"),
    )


def active_cells(catalog: DataFrame, size: float = 1.0) -> DataFrame:
    """Distinct grid cells holding any catalog event."""
    return add_cell(catalog, size=size).select("grid_lat", "grid_lon").distinct()


def available_years(catalog: DataFrame) -> DataFrame:
    return catalog.select("year").distinct()


def _mean(total: str, count: str):
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))


def densify(stats: DataFrame, first: int, last: int) -> DataFrame:
    """Every cell with any event x every year first-2 .. last+1, empty years as zero rows.

    Built from the cell-year statistics alone: each cell's years are gathered into a map
    (at most one entry per year) and the year range is exploded against it. The feed is thus
    scanned once, and the rows come out partitioned by cell, as the panel windows need.
    """
    values = [c for c in stats.columns if c not in ("grid_lat", "grid_lon", "year")]
    per_cell = stats.groupBy("grid_lat", "grid_lon").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("year"), F.struct(*values)))).alias("by_year")
    )
    years = F.explode(F.sequence(F.lit(first - 2), F.lit(last + 1))).alias("year")
    dense = per_cell.select("grid_lat", "grid_lon", years, "by_year")
    found = F.try_element_at(F.col("by_year"), F.col("year"))
    dense = dense.select("grid_lat", "grid_lon", "year", *[found[c].alias(c) for c in values])
    return dense.fillna(0, subset=["n", "n_mag", "n_depth"]).fillna(0.0, subset=["energy"])


def panel_from_stats(stats: DataFrame, first: int = 2002, last: int = 2024) -> DataFrame:
    """Panel rows for pivot years first..last from cell-year statistics."""
    dense = densify(stats, first, last)
    w = Window.partitionBy("grid_lat", "grid_lon").orderBy("year")
    w3 = w.rangeBetween(-2, 0)
    wp = w.rangeBetween(-2, -1)
    d = dense.select(
        "grid_lat",
        "grid_lon",
        "year",
        F.col("n").alias("n1"),
        F.col("n_mag").alias("nm1"),
        F.col("sum_mag").alias("sm1"),
        F.col("energy").alias("e1"),
        F.sum("n").over(w3).alias("n3"),
        F.sum("n_mag").over(w3).alias("nm3"),
        F.sum("sum_mag").over(w3).alias("sm3"),
        F.max("max_mag").over(w3).alias("mx3"),
        F.sum("n_depth").over(w3).alias("nd3"),
        F.sum("sum_depth").over(w3).alias("sd3"),
        F.sum("energy").over(w3).alias("e3"),
        F.sum("n").over(wp).alias("np"),
        F.sum("n_mag").over(wp).alias("nmp"),
        F.sum("sum_mag").over(wp).alias("smp"),
        F.lead("n", 1).over(w).alias("tn"),
        F.lead("max_mag", 1).over(w).alias("tmax"),
        F.lead("energy", 1).over(w).alias("te"),
    ).filter(F.col("year").between(first, last))
    n3, n1 = F.col("n3"), F.col("n1")
    mean1 = F.when(n1 == 0, F.lit(EMPTY_MAG)).otherwise(_mean("sm1", "nm1"))
    meanp = F.when(F.coalesce(F.col("np"), F.lit(0)) == 0, F.lit(EMPTY_MAG)).otherwise(_mean("smp", "nmp"))
    return d.select(
        "grid_lat",
        "grid_lon",
        "year",
        n3.cast("bigint").alias("eq_count_3yr"),
        n1.cast("bigint").alias("eq_count_1yr"),
        F.when(n3 == 0, F.lit(EMPTY_MAG)).otherwise(_mean("sm3", "nm3")).alias("mean_mag_3yr"),
        F.when(n3 == 0, F.lit(EMPTY_MAG)).otherwise(F.col("mx3")).alias("max_mag_3yr"),
        F.when(n3 == 0, F.lit(0.0)).otherwise(_mean("sd3", "nd3")).alias("mean_depth_3yr"),
        F.col("e3").alias("seismic_energy_3yr"),
        F.col("e1").alias("seismic_energy_1yr"),
        (n1.cast("double") / ((n3 - n1).cast("double") / 2.0 + 0.1)).alias("freq_trend"),
        (mean1 - meanp).alias("mag_trend"),
        F.col("tn").cast("bigint").alias("target_count"),
        F.when(F.col("tn") == 0, F.lit(0.0)).otherwise(F.col("tmax")).alias("target_max_mag"),
        F.col("te").alias("target_energy"),
    )


def build_panel(catalog: DataFrame, first: int = 2002, last: int = 2024, size: float = 1.0) -> DataFrame:
    """Catalog -> the 15-column panel keyed by (grid_lat, grid_lon, year)."""
    return panel_from_stats(cell_year_stats(catalog, size=size), first, last)
