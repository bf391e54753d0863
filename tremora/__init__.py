"""tremora: regional seismic-risk analytics as composable Spark DataFrame jobs.

Layers:

* ``sources``   -- reading the raw event feed and lookup tables, writing stage tables and models.
* ``functions`` -- column expressions (grid rounding, energy, great-circle distance, hex projection).
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning, the cell-by-year panel,
  labels, models, evaluation, clustering, anomalies, attributions, hex maps and routing.
* ``plans``     -- end-to-end jobs that take a data folder and return result tables.
* ``streaming`` -- Structured Streaming versions of catalog ingest and cell-year statistics.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
