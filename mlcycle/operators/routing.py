"""Traffic routing: configuration checks and hash-based canary splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlcycle.functions.columns import md5_bucket


def check_route_configs(routes: DataFrame, config_keys=("endpoint_name", "config_ts")) -> DataFrame:
    """One row per configuration: route count, total percentage and whether it
    is valid (every percentage in 0..100, no repeated route name, total 100)."""
    keys = list(config_keys)
    pct = F.col("traffic_percentage")
    out = routes.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_routes"),
        F.sum(pct).cast("int").alias("total_percentage"),
        F.bool_and(pct.between(0, 100)).alias("_in_range"),
        F.count_distinct("served_model_name").alias("_names"))
    valid = F.col("_in_range") & (F.col("_names") == F.col("n_routes")) & (F.col("total_percentage") == 100)
    return out.select(*keys, "n_routes", "total_percentage", F.coalesce(valid, F.lit(False)).alias("is_valid"))


def route_by_bucket(df: DataFrame, key: str, pct: Column | int, canary: str = "canary",
                    stable: str = "stable", buckets: int = 100) -> DataFrame:
    """Add ``bucket`` (stable MD5 bucket of the key) and ``route``: canary for
    buckets below ``pct``, stable otherwise.  An entity always meets one route,
    and raising ``pct`` only moves entities from stable to canary."""
    pct = pct if isinstance(pct, Column) else F.lit(int(pct))
    return (df.withColumn("bucket", md5_bucket(key, buckets))
            .withColumn("route", F.when(F.col("bucket") < pct, F.lit(canary)).otherwise(F.lit(stable))))
