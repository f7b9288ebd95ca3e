"""Named tables stored as Parquet below one base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EVENT_TABLES = (
    "bronze_events", "landing_lines", "customer_profiles", "feature_snapshots",
    "inference_log", "model_candidates", "drift_thresholds", "serving_routes",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))
