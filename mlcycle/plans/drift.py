"""Drift jobs on bronze amounts: KS, PSI, histograms, categorical PSI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.functions.columns import as_utc_timestamp_literal
from mlcycle.operators.drift import (
    SIDE, VALUE, histogram, ks_distance, ks_sketch, psi, samples_from,
)
from mlcycle.operators.encoding import encode, frequency_index
from mlcycle.sources.tables import read_table

CUT = "2025-03-01T00:00:00"  # start of the current period (UTC)


def _require_both_sides(df: DataFrame, metric: str) -> DataFrame:
    """Fail the job (lazily, on the executors) when a side is empty."""
    # An aggregate without a key gives a row even where neither side has values.
    df = df.agg(*[F.first(c).alias(c) for c in df.columns])
    empty = F.coalesce((F.col("n_baseline") == 0) | (F.col("n_current") == 0), F.lit(True))
    return df.withColumn(metric, F.when(empty, F.raise_error(F.lit(f"{metric}: a sample is empty")))
                         .otherwise(F.col(metric)))


def amount_samples(spark: SparkSession, base_dir: str, cut: str = CUT) -> DataFrame:
    """Bronze amounts split at ``cut`` on event time (NULL times in neither)."""
    bronze = read_table(spark, base_dir, "bronze_events")
    return samples_from(bronze, F.col("amount"), F.col("event_ts") >= as_utc_timestamp_literal(cut))


def ks_drift(spark: SparkSession, base_dir: str, cut: str = CUT) -> DataFrame:
    """Exact KS distance between bronze amounts before ``cut`` and from it on."""
    out = ks_distance(amount_samples(spark, base_dir, cut), [])
    return _require_both_sides(out, "ks").select("n_baseline", "n_current", "ks")


KS_DRIFT_SQL = """
WITH s AS (
  SELECT amount AS x, CASE WHEN event_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1 ELSE 0 END AS side
  FROM bronze_events WHERE event_ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), c AS (
  SELECT x, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc FROM s GROUP BY x
), r AS (
  SELECT x, sum(nb) OVER (ORDER BY x) AS cb, sum(nc) OVER (ORDER BY x) AS cc,
         sum(nb) OVER () AS tb, sum(nc) OVER () AS tc FROM c
)
SELECT CAST(max(tb) AS BIGINT) AS n_baseline, CAST(max(tc) AS BIGINT) AS n_current,
       max(abs(cb / tb - cc / tc)) AS ks FROM r
"""


def ks_drift_sketch(spark: SparkSession, base_dir: str, cut: str = CUT) -> DataFrame:
    """Approximate KS of bronze amounts before and after ``cut`` from quantile summaries."""
    out = ks_sketch(amount_samples(spark, base_dir, cut), [])
    return _require_both_sides(out, "ks").select("n_baseline", "n_current", "ks")


def amount_histogram(spark: SparkSession, base_dir: str, cut: str = CUT) -> DataFrame:
    """Baseline and current bronze amounts counted in ten baseline bins."""
    return histogram(amount_samples(spark, base_dir, cut), [])


BASELINE_HISTOGRAM_SQL = """
WITH s AS (
  SELECT amount AS x, CASE WHEN event_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1 ELSE 0 END AS side
  FROM bronze_events WHERE event_ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), b AS (SELECT min(x) AS lo, max(x) AS hi FROM s WHERE side = 0),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i)),
z AS (
  SELECT CASE WHEN b.hi > b.lo THEN least(greatest(CAST(floor((x - b.lo) / ((b.hi - b.lo) / 10)) AS BIGINT), 0), 9) ELSE 0 END AS bin, side
  FROM s, b
)
SELECT bins.bin, b.lo + bins.bin * ((b.hi - b.lo) / 10) AS bin_lo, b.lo + (bins.bin + 1) * ((b.hi - b.lo) / 10) AS bin_hi,
       count(z.side) FILTER (WHERE z.side = 0) AS baseline_count, count(z.side) FILTER (WHERE z.side = 1) AS current_count
FROM bins CROSS JOIN b LEFT JOIN z ON z.bin = bins.bin
WHERE b.hi > b.lo OR bins.bin = 0
GROUP BY bins.bin, b.lo, b.hi
"""


def psi_drift(spark: SparkSession, base_dir: str, cut: str = CUT) -> DataFrame:
    """PSI of bronze amounts from ``cut`` on against before it, over ten baseline bins."""
    out = psi(amount_samples(spark, base_dir, cut), [])
    return _require_both_sides(out, "psi").select("n_baseline", "n_current", "psi")


PSI_DRIFT_SQL = """
WITH s AS (
  SELECT amount AS x, CASE WHEN event_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1 ELSE 0 END AS side
  FROM bronze_events WHERE event_ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), b AS (SELECT min(x) AS lo, max(x) AS hi FROM s WHERE side = 0),
n AS (SELECT count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc FROM s),
z AS (
  SELECT CASE WHEN b.hi > b.lo THEN least(greatest(CAST(floor((x - b.lo) / ((b.hi - b.lo) / 10)) AS BIGINT), 0), 9) ELSE 0 END AS bin, side
  FROM s, b
), bins AS (SELECT i AS bin FROM range(10) t(i)),
shares AS (
  SELECT greatest(count(z.side) FILTER (WHERE z.side = 0) / max(n.nb), 1e-8) AS p,
         greatest(count(z.side) FILTER (WHERE z.side = 1) / max(n.nc), 1e-8) AS q
  FROM bins CROSS JOIN n LEFT JOIN z ON z.bin = bins.bin GROUP BY bins.bin
)
SELECT (SELECT nb FROM n) AS n_baseline, (SELECT nc FROM n) AS n_current,
       CASE WHEN (SELECT hi FROM b) = (SELECT lo FROM b) THEN 0.0 ELSE (SELECT sum((q - p) * ln(q / p)) FROM shares) END AS psi
"""


def categorical_psi_region(spark: SparkSession, base_dir: str, cut: str = CUT) -> DataFrame:
    """PSI of index-encoded region, before ``cut`` against from it on, with
    the frequency index fitted on the baseline."""
    bronze = read_table(spark, base_dir, "bronze_events").filter(F.col("event_ts").isNotNull())
    is_current = F.col("event_ts") >= as_utc_timestamp_literal(cut)
    baseline = bronze.filter(~is_current)
    index = frequency_index(baseline, "region")
    coded = encode(bronze.select("region", "event_ts"), index, "region", "_code", one_hot_col=None)
    out = psi(samples_from(coded, F.col("_code"), is_current), [])
    k = index.select(F.count(F.lit(1)).cast("int")).scalar()
    return _require_both_sides(out, "psi").select(k.alias("n_categories"), "n_baseline", "n_current", "psi")
