"""Declared schemas of the input and stage tables (no schema inference on read)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw event feed: one row per delivery of an event record.
FEED = _schema(
    ("event_code", StringType()),
    ("time", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("depth", DoubleType()),
    ("mag", DoubleType()),
    ("mag_type", StringType()),
    ("nst", IntegerType()),
    ("gap", DoubleType()),
    ("rms", DoubleType()),
    ("net", StringType()),
    ("updated", TimestampType()),
    ("place", StringType()),
    ("type", StringType()),
    ("status", StringType()),
)

# Columns of the feed a catalog needs, at minimum.
RAW_CATALOG_COLUMNS = ("time", "latitude", "longitude", "depth", "mag", "place", "type")

CATALOG = _schema(
    ("time", TimestampType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("depth", DoubleType()),
    ("mag", DoubleType()),
    ("place", StringType()),
)

# The nine trailing-history columns of the panel, in order.
HISTORY_FEATURES = (
    "eq_count_3yr",
    "eq_count_1yr",
    "mean_mag_3yr",
    "max_mag_3yr",
    "mean_depth_3yr",
    "seismic_energy_3yr",
    "seismic_energy_1yr",
    "freq_trend",
    "mag_trend",
)

PANEL_KEYS = ("grid_lat", "grid_lon", "year")

# The classifier's twelve inputs, in the order the models see them.
CLASSIFIER_FEATURES = PANEL_KEYS + HISTORY_FEATURES

TARGETS = ("target_count", "target_max_mag", "target_energy")

PANEL = _schema(
    ("grid_lat", IntegerType()),
    ("grid_lon", IntegerType()),
    ("year", IntegerType()),
    ("eq_count_3yr", LongType()),
    ("eq_count_1yr", LongType()),
    ("mean_mag_3yr", DoubleType()),
    ("max_mag_3yr", DoubleType()),
    ("mean_depth_3yr", DoubleType()),
    ("seismic_energy_3yr", DoubleType()),
    ("seismic_energy_1yr", DoubleType()),
    ("freq_trend", DoubleType()),
    ("mag_trend", DoubleType()),
    ("target_count", LongType()),
    ("target_max_mag", DoubleType()),
    ("target_energy", DoubleType()),
)

LABELED = StructType(
    PANEL.fields
    + [StructField("target_hrs", DoubleType(), True), StructField("risk_label", StringType(), True)]
)

ANOMALIES = StructType(PANEL.fields + _schema(("anomaly_flag", IntegerType()), ("anomaly_score", DoubleType())).fields)

REGION_CLUSTERS = _schema(
    ("grid_lat", IntegerType()),
    ("grid_lon", IntegerType()),
    ("avg_annual_count", DoubleType()),
    ("max_magnitude", DoubleType()),
    ("avg_magnitude", DoubleType()),
    ("avg_depth", DoubleType()),
    ("avg_energy", DoubleType()),
    ("cluster", IntegerType()),
    ("activity_rank", IntegerType()),
)

RISK_MAP = _schema(
    ("hex_cell", StringType()),
    ("grid_lat", IntegerType()),
    ("grid_lon", IntegerType()),
    ("year", IntegerType()),
    ("actual_hrs", DoubleType()),
    ("actual_risk_label", StringType()),
    ("predicted_risk_label", StringType()),
    ("predicted_prob_High", DoubleType()),
    ("predicted_prob_Low", DoubleType()),
    ("predicted_prob_Medium", DoubleType()),
    ("eq_count_3yr", LongType()),
    ("seismic_energy_3yr", DoubleType()),
    ("mean_depth_3yr", DoubleType()),
)

EVENT_RISK = _schema(
    ("event_code", StringType()),
    ("time", TimestampType()),
    ("mag", DoubleType()),
    ("grid_lat", IntegerType()),
    ("grid_lon", IntegerType()),
    ("zone_name", StringType()),
    ("forecast_label", StringType()),
    ("forecast_prob_high", DoubleType()),
)

GLOBAL_IMPORTANCE = _schema(
    ("feature", StringType()),
    ("mean_abs_shap", DoubleType()),
    ("mean_abs_shap_High", DoubleType()),
    ("mean_abs_shap_Low", DoubleType()),
    ("mean_abs_shap_Medium", DoubleType()),
)

IMPORTANCE_COMPARISON = _schema(
    ("feature", StringType()),
    ("rf_gini_importance", DoubleType()),
    ("mean_abs_shap", DoubleType()),
    ("rf_rank", IntegerType()),
    ("shap_rank", IntegerType()),
)

# The stage tables by name, as they are written for other tools and read back.
STAGES = {
    "catalog": CATALOG,
    "panel": PANEL,
    "labeled": LABELED,
    "anomalies": ANOMALIES,
    "region_clusters": REGION_CLUSTERS,
    "risk_map": RISK_MAP,
    "global_importance": GLOBAL_IMPORTANCE,
    "importance_comparison": IMPORTANCE_COMPARISON,
}

SCENARIOS = StructType(
    [StructField("scenario_id", LongType(), True)]
    + [f for f in PANEL.fields if f.name in CLASSIFIER_FEATURES]
)

ROUTE = _schema(
    ("request_id", LongType()),
    ("mode", StringType()),
    ("path", ArrayType(StringType())),
    ("cost", DoubleType()),
    ("distance_km", DoubleType()),
)

# Risk classes in the order reports show them, and in the order models index them.
REPORT_LABELS = ("Low", "Medium", "High")
MODEL_LABELS = ("High", "Low", "Medium")
