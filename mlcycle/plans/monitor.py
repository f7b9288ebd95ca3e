"""Monitoring jobs over the inference log: profile, sliced drift, alerts,
quality by slice and the retraining decision."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.functions.columns import as_utc_timestamp_literal, is_finite, utc_day
from mlcycle.operators.asof import asof_join
from mlcycle.operators.auc import binned_auc, exact_auc
from mlcycle.operators.drift import SIDE, VALUE, drift_metrics, psi, sliced_metrics, value_counts
from mlcycle.operators.ranking import null_safe_join
from mlcycle.session import dataset_dir
from mlcycle.sources.bronze import write_table
from mlcycle.sources.tables import read_table

BASELINE_END = "2025-03-01T00:00:00"  # the baseline period ends here (UTC)
SLICES = ("region", "country")
DRIFT_FEATURES = ("avg_amount_30d", "event_count_30d", "score")
AUC_FLOOR = 0.75  # retrain when ROC AUC on labelled traffic falls below this


def _log(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "inference_log")


def _slice_structs(slices: tuple[str, ...], keep_null: bool) -> Column:
    """Per row: the overall slice plus one slice per column."""
    items = [F.struct(F.lit("overall").alias("slice_column"), F.lit(None).cast("string").alias("slice_value"))]
    items += [F.struct(F.lit(s).alias("slice_column"), F.col(s).cast("string").alias("slice_value"))
              for s in slices]
    arr = F.array(*items)
    if not keep_null:
        arr = F.filter(arr, lambda t: (t["slice_column"] == "overall") | t["slice_value"].isNotNull())
    return arr


def profile_log(log: DataFrame, slices: tuple[str, ...] = SLICES) -> DataFrame:
    """Rows, predicted-positive rate and confusion counts, overall and per
    slice value (NULL values form their own slice).  One pass: every row is
    expanded into its slices and aggregated with partial aggregation."""
    pred, label = F.col("prediction"), F.col("label")
    judged = label.isNotNull() & pred.isin(0.0, 1.0)
    rows = log.select(F.explode(_slice_structs(slices, keep_null=True)).alias("_s"), "prediction", "label")
    out = rows.groupBy(F.col("_s.slice_column").alias("slice_column"),
                       F.col("_s.slice_value").alias("slice_value")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pred == 1.0).alias("n_predicted_positive"),
        F.count_if(judged).alias("n_labelled"),
        F.count_if(judged & (pred == 1.0) & (label == 1)).alias("tp"),
        F.count_if(judged & (pred == 1.0) & (label == 0)).alias("fp"),
        F.count_if(judged & (pred == 0.0) & (label == 0)).alias("tn"),
        F.count_if(judged & (pred == 0.0) & (label == 1)).alias("fn"))
    return out.select("slice_column", "slice_value", "n_rows", "n_predicted_positive",
                      (F.col("n_predicted_positive") / F.col("n_rows")).alias("positive_rate"),
                      "n_labelled", "tp", "fp", "tn", "fn")


def inference_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the inference log overall and per region and country."""
    return profile_log(_log(spark, base_dir))


INFERENCE_PROFILE_SQL = """
WITH s AS (
  SELECT 'overall' AS slice_column, NULL::VARCHAR AS slice_value, prediction, label FROM inference_log
  UNION ALL SELECT 'region', region, prediction, label FROM inference_log
  UNION ALL SELECT 'country', country, prediction, label FROM inference_log
)
SELECT slice_column, slice_value, count(*) AS n_rows,
       count(*) FILTER (WHERE prediction = 1.0) AS n_predicted_positive,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS positive_rate,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IN (0.0, 1.0)) AS n_labelled,
       count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE label = 0 AND prediction = 0.0) AS tn,
       count(*) FILTER (WHERE label = 1 AND prediction = 0.0) AS fn
FROM s GROUP BY slice_column, slice_value
"""


SLICED_DRIFT_SQL = """
WITH base AS (
  SELECT CASE WHEN scored_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1 ELSE 0 END AS side, *
  FROM inference_log WHERE scored_ts IS NOT NULL
), feats AS (
  SELECT side, 'avg_amount_30d' AS feature_name, region, country, avg_amount_30d::DOUBLE AS x FROM base
  UNION ALL SELECT side, 'event_count_30d', region, country, event_count_30d::DOUBLE FROM base
  UNION ALL SELECT side, 'score', region, country, score FROM base
), s AS (
  SELECT feature_name, 'overall' AS slice_column, NULL::VARCHAR AS slice_value, side, x FROM feats
  UNION ALL SELECT feature_name, 'region', region, side, x FROM feats WHERE region IS NOT NULL
  UNION ALL SELECT feature_name, 'country', country, side, x FROM feats WHERE country IS NOT NULL
), v AS (SELECT * FROM s WHERE x IS NOT NULL AND NOT isnan(x)),
n AS (
  SELECT feature_name, slice_column, slice_value,
         count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc,
         min(x) FILTER (WHERE side = 0) AS lo, max(x) FILTER (WHERE side = 0) AS hi
  FROM v GROUP BY ALL
), c AS (
  SELECT feature_name, slice_column, slice_value, x,
         count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cc
  FROM v GROUP BY ALL
), r AS (
  SELECT c.*, sum(cb) OVER w AS rb, sum(cc) OVER w AS rc FROM c
  WINDOW w AS (PARTITION BY feature_name, slice_column, slice_value ORDER BY x)
), ks AS (
  SELECT r.feature_name, r.slice_column, r.slice_value,
         CASE WHEN max(n.nb) > 0 AND max(n.nc) > 0 THEN max(abs(rb / n.nb - rc / n.nc)) END AS ks
  FROM r JOIN n ON r.feature_name = n.feature_name AND r.slice_column = n.slice_column
                AND r.slice_value IS NOT DISTINCT FROM n.slice_value GROUP BY ALL
), binned AS (
  SELECT v.feature_name, v.slice_column, v.slice_value, v.side,
         CASE WHEN n.hi > n.lo THEN least(greatest(CAST(floor((v.x - n.lo) / ((n.hi - n.lo) / 10)) AS BIGINT), 0), 9) ELSE 0 END AS bin
  FROM v JOIN n ON v.feature_name = n.feature_name AND v.slice_column = n.slice_column
                AND v.slice_value IS NOT DISTINCT FROM n.slice_value WHERE n.nb > 0
), bins AS (SELECT i AS bin FROM range(10) t(i)),
shares AS (
  SELECT n.feature_name, n.slice_column, n.slice_value, bins.bin,
         greatest((SELECT count(*) FROM binned b WHERE b.feature_name = n.feature_name AND b.slice_column = n.slice_column
                   AND b.slice_value IS NOT DISTINCT FROM n.slice_value AND b.bin = bins.bin AND b.side = 0) / n.nb, 1e-8) AS p,
         greatest((SELECT count(*) FROM binned b WHERE b.feature_name = n.feature_name AND b.slice_column = n.slice_column
                   AND b.slice_value IS NOT DISTINCT FROM n.slice_value AND b.bin = bins.bin AND b.side = 1) / n.nc, 1e-8) AS q
  FROM n, bins WHERE n.nb > 0 AND n.nc > 0
), psi AS (
  SELECT feature_name, slice_column, slice_value, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY ALL
)
SELECT n.feature_name, n.slice_column, n.slice_value, n.nb AS n_baseline, n.nc AS n_current, ks.ks,
       CASE WHEN n.nb = 0 OR n.nc = 0 THEN NULL WHEN n.hi = n.lo THEN 0.0 ELSE psi.psi END AS psi
FROM n LEFT JOIN ks ON ks.feature_name = n.feature_name AND ks.slice_column = n.slice_column
                   AND ks.slice_value IS NOT DISTINCT FROM n.slice_value
       LEFT JOIN psi ON psi.feature_name = n.feature_name AND psi.slice_column = n.slice_column
                   AND psi.slice_value IS NOT DISTINCT FROM n.slice_value
"""


def sliced_drift(spark: SparkSession, base_dir: str, baseline_end: str = BASELINE_END) -> DataFrame:
    """KS and PSI of several log columns, overall and per region and country,
    in one job."""
    found = sliced_metrics(_log(spark, base_dir), list(DRIFT_FEATURES), list(SLICES),
                           F.col("scored_ts") >= as_utc_timestamp_literal(baseline_end))
    return found.filter(F.col("n_baseline") + F.col("n_current") > 0).select(
        "feature_name", F.coalesce("slice_column", F.lit("overall")).alias("slice_column"), "slice_value",
        "n_baseline", "n_current", "ks", "psi")


def read_drift_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct drift checks."""
    return read_table(spark, base_dir, "drift_thresholds").select(
        "feature_name", "metric_name", "slice_column", "threshold").distinct()


def checked_columns(log: DataFrame, checks: DataFrame) -> tuple[list[str], list[str]]:
    """Which of the log's columns the checks name as features and as slices.

    They are read as one row of flags, so later scans read only those columns
    however many checks there are."""
    named = [F.bool_or(F.col(k).eqNullSafe(c)).alias(f"{k}.{c}") for k in ("feature_name", "slice_column") for c in log.columns]
    unknown = ~F.col("feature_name").isin(log.columns) | ~F.coalesce(F.col("slice_column").isin(log.columns), F.lit(True))
    flags = checks.agg(*named, F.max(F.when(unknown, F.struct("feature_name", "slice_column"))).alias("unknown")).first()
    if flags["unknown"]:
        raise ValueError(f"a drift check names a column that the log lacks: {tuple(flags['unknown'])}")
    return tuple([c for c in log.columns if flags[f"{k}.{c}"]] for k in ("feature_name", "slice_column"))


def checked_values(log: DataFrame, checks: DataFrame, baseline_end: Column) -> DataFrame:
    """The log in long form: a row per logged request, checked feature and slice,
    with its day and side.  Missing values stay, as their slices count too."""
    features, slices = checked_columns(log, checks)

    def entries(names: list[str], kind: str) -> Column:
        pairs = [F.struct(F.lit(c).alias("name"), F.col(c).cast(kind).alias("value")) for c in names]
        return F.array(*pairs) if pairs else F.array().cast(f"array<struct<name: string, value: {kind}>>")

    whole = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("value")))
    is_current = F.coalesce(F.col("scored_ts") >= baseline_end, F.lit(False))
    rows = (log.filter(F.col("scored_ts").isNotNull())
            .select(utc_day("scored_ts").alias("day"), is_current.cast("int").alias(SIDE),
                    F.concat(whole, entries(slices, "string")).alias("_slices"),
                    F.explode(entries(features, "double")).alias("_f"))
            .select("day", SIDE, F.col("_f.name").alias("feature_name"), F.col("_f.value").alias(VALUE),
                    F.explode("_slices").alias("_s"))
            .select("day", SIDE, "feature_name", F.col("_s.name").alias("slice_column"),
                    F.col("_s.value").alias("slice_value"), VALUE)
            .filter(F.col("slice_column").isNull() | F.col("slice_value").isNotNull()))
    return null_safe_join(rows, checks.select("feature_name", "slice_column").distinct(), ["feature_name", "slice_column"])


def daily_check_metrics(log: DataFrame, checks: DataFrame, baseline_end: Column) -> DataFrame:
    """KS and PSI of every checked feature and slice for each current day.

    The log is read once, into counts per value.  Slices of a day whose values
    are all missing keep a row, with NULL metrics.
    """
    keys, split = ["feature_name", "slice_column", "slice_value"], ["alert_day"]
    rows = checked_values(log, checks, baseline_end).withColumn("alert_day", F.when(F.col(SIDE) == 1, F.col("day")))
    counts = value_counts(rows, keys + split)
    metrics = drift_metrics(counts.filter(is_finite(VALUE)), keys, split_cols=split)
    present = counts.filter(F.col(SIDE) == 1).select(*keys, *split).distinct()
    return null_safe_join(present, metrics, keys + split, "left")


def evaluate_checks(metrics: DataFrame, checks: DataFrame) -> DataFrame:
    """Attach each check's threshold to its metric and flag strict breaches."""
    joined = null_safe_join(metrics, checks, ["feature_name", "slice_column"])
    value = F.when(F.col("metric_name") == "ks", F.col("ks")).when(F.col("metric_name") == "psi", F.col("psi"))
    return (joined.withColumn("metric_value", value)
            .withColumn("is_alert", F.coalesce(F.col("metric_value") > F.col("threshold"), F.lit(False))))


def drift_checks(spark: SparkSession, base_dir: str, baseline_end: str = BASELINE_END) -> DataFrame:
    """Every configured KS/PSI check per slice against the baseline period,
    flagged where it breaches its threshold."""
    checks = read_drift_checks(spark, base_dir)
    log = _log(spark, base_dir)
    features, slices = checked_columns(log, checks)
    metrics = sliced_metrics(log, features, slices, F.col("scored_ts") >= as_utc_timestamp_literal(baseline_end))
    return evaluate_checks(metrics, checks).select(
        "feature_name", "metric_name", "slice_column", "slice_value", "n_baseline", "n_current", "metric_value", "threshold", "is_alert")


def monitor_inference_log(spark: SparkSession, base_dir: str, baseline_end: str = BASELINE_END) -> DataFrame:
    """Profile the log, compute the configured drift checks and write the
    profile, drift-metric and alert tables; returns the drift metrics."""
    folder = dataset_dir(spark, base_dir)
    write_table(profile_log(_log(spark, base_dir)), os.path.join(folder, "monitor_profile"))
    metrics_path = os.path.join(folder, "monitor_drift_metrics")
    write_table(drift_checks(spark, base_dir, baseline_end), metrics_path)
    metrics = spark.read.parquet(metrics_path)
    write_table(metrics.filter("is_alert"), os.path.join(folder, "monitor_alerts"))
    return metrics


def alerts_daily(spark: SparkSession, base_dir: str, baseline_end: str = BASELINE_END) -> DataFrame:
    """Each configured check evaluated on each day's traffic from the end of
    the baseline period, against the whole baseline."""
    checks = read_drift_checks(spark, base_dir)
    metrics = daily_check_metrics(_log(spark, base_dir), checks, as_utc_timestamp_literal(baseline_end))
    return evaluate_checks(metrics, checks).select(
        "alert_day", "feature_name", "metric_name", "slice_column", "slice_value",
        "metric_value", "threshold", "is_alert")


def score_drift_daily(spark: SparkSession, base_dir: str, baseline_end: str = BASELINE_END) -> DataFrame:
    """Daily PSI of each model version's scores against all baseline scores."""
    log = _log(spark, base_dir)
    end = as_utc_timestamp_literal(baseline_end)
    is_current = F.col("scored_ts") >= end
    samples = (log.filter(F.col("scored_ts").isNotNull() & is_finite("score"))
               .select(F.when(is_current, 1).otherwise(0).alias(SIDE),
                       F.when(is_current, F.col("model_version")).alias("model_version"),
                       F.when(is_current, utc_day("scored_ts")).alias("score_day"),
                       F.col("score").alias(VALUE)))
    out = psi(samples, [], split_cols=["model_version", "score_day"])
    return out.select("model_version", "score_day", "n_current", "psi")


def feature_drift_vs_training(spark: SparkSession, base_dir: str, baseline_end: str = BASELINE_END) -> DataFrame:
    """KS and PSI of served features (log from ``baseline_end``) against the
    feature versions published before it."""
    end = as_utc_timestamp_literal(baseline_end)
    snaps = read_table(spark, base_dir, "feature_snapshots").filter(
        F.col("feature_ts").isNotNull() & (F.col("feature_ts") < end))
    served = _log(spark, base_dir).filter(F.col("scored_ts").isNotNull() & (F.col("scored_ts") >= end))
    feats = ["event_count_30d", "avg_amount_30d"]

    def long(df, side):
        arr = F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f).cast("double").alias(VALUE))
                        for f in feats])
        return df.select(F.lit(side).alias(SIDE), F.explode(arr).alias("_f")).select(SIDE, "_f.*")

    samples = long(snaps, 0).unionByName(long(served, 1)).filter(is_finite(VALUE))
    out = drift_metrics(samples, ["feature_name"])
    return out.select("feature_name", "n_baseline", "n_current", "ks", "psi")


def serving_skew(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Per served feature and day: how many requests had an offline version at
    scoring time, and how far the served value lay from it.

    A version published several times keeps each distinct value; the closest counts.
    """
    names = ("event_count_30d", "avg_amount_30d")
    offline = (versions.filter(F.col("customer_id").isNotNull() & F.col("feature_ts").isNotNull())
               .groupBy("customer_id", "feature_ts")
               .agg(*[F.collect_set(F.when(is_finite(F.col(n).cast("double")), F.col(n).cast("double"))).alias(f"offline_{n}")
                      for n in names]))
    rows = asof_join(log.select("customer_id", "scored_ts", *names), offline, key="customer_id", left_ts="scored_ts",
                     right_ts="feature_ts", values=[f"offline_{n}" for n in names], version_ts_as="version_ts")

    def gap(name: str) -> Column:
        served = F.col(name).cast("double")
        return F.when(is_finite(served), F.array_min(F.transform(f"offline_{name}", lambda v: F.abs(served - v))))

    gaps = F.array(*[F.struct(F.lit(n).alias("feature_name"), gap(n).alias("gap")) for n in names])
    return (rows.select(utc_day("scored_ts").alias("score_day"), "version_ts", F.explode(gaps).alias("_g"))
            .groupBy(F.col("_g.feature_name").alias("feature_name"), "score_day")
            .agg(F.count("*").alias("n_requests"), F.count_if(F.col("version_ts").isNull()).alias("n_no_version"),
                 F.count("_g.gap").alias("n_compared"), F.count_if(F.col("_g.gap") == 0).alias("n_equal"),
                 F.avg("_g.gap").alias("mean_gap")))


def training_serving_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the features served online with the versions published by then, to
    find stale or diverging serving."""
    return serving_skew(_log(spark, base_dir), read_table(spark, base_dir, "feature_snapshots"))


def labelled_scores(log: DataFrame) -> DataFrame:
    return log.filter(F.col("label").isNotNull() & is_finite("score"))


def roc_auc_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of logged scores against late labels per model version and route."""
    return exact_auc(labelled_scores(_log(spark, base_dir)), ["model_version", "route"])


ROC_AUC_BY_MODEL_SQL = """
WITH r AS (SELECT model_version, route, score, label FROM inference_log
           WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT model_version, route, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY ALL),
w AS (SELECT *, sum(neg) OVER (PARTITION BY model_version, route ORDER BY score) - neg AS below FROM c)
SELECT model_version, route, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM w GROUP BY model_version, route
"""


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC from a curve down-sampled to about 1,000 points per model version and route."""
    return binned_auc(labelled_scores(_log(spark, base_dir)), ["model_version", "route"])


def model_quality_by_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC and label balance per model version within each region
    and country slice."""
    rows = labelled_scores(_log(spark, base_dir))
    items = [F.struct(F.lit(s).alias("slice_column"), F.col(s).cast("string").alias("slice_value"))
             for s in SLICES]
    sliced = (rows.select("model_version", "score", "label", F.explode(F.array(*items)).alias("_s"))
              .select("model_version", "score", "label", "_s.*")
              .filter(F.col("slice_value").isNotNull()))
    return exact_auc(sliced, ["model_version", "slice_column", "slice_value"]).select(
        "model_version", "slice_column", "slice_value", "n_pos", "n_neg", "auc")


def canary_vs_stable_report(spark: SparkSession, base_dir: str, start: str = "2025-03-01T00:00:00",
                            end: str = "2025-03-20T00:00:00") -> DataFrame:
    """Per route during the canary period: traffic, customers,
    predicted-positive rate, mean score and exact ROC AUC."""
    log = _log(spark, base_dir).filter((F.col("scored_ts") >= as_utc_timestamp_literal(start))
                                      & (F.col("scored_ts") < as_utc_timestamp_literal(end)))
    traffic = log.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_if(F.col("prediction") == 1.0).alias("_pp"),
        F.avg(F.when(is_finite("score"), F.col("score"))).alias("mean_score"))
    auc = exact_auc(labelled_scores(log), ["route"]).select(
        "route", (F.col("n_pos") + F.col("n_neg")).alias("n_labelled"), "auc")
    return (traffic.join(auc, "route", "left")
            .select("route", "n_rows", "n_customers", (F.col("_pp") / F.col("n_rows")).alias("positive_rate"),
                    "mean_score", F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"), "auc"))


def retrain_decision(spark: SparkSession, base_dir: str, baseline_end: str = BASELINE_END,
                     auc_floor: float = AUC_FLOOR) -> DataFrame:
    """Per model version: PSI of its current scores against the baseline,
    exact ROC AUC on its labelled current traffic, and the decision to retrain."""
    log = _log(spark, base_dir)
    end = as_utc_timestamp_literal(baseline_end)
    drift = score_psi_by_version(log, end)
    threshold = (read_table(spark, base_dir, "drift_thresholds")
                 .filter((F.col("feature_name") == "score") & (F.col("metric_name") == "psi")
                         & F.col("slice_column").isNull())
                 .select(F.max("threshold")).scalar())
    current = log.filter(F.col("scored_ts") >= end)
    auc = exact_auc(labelled_scores(current), ["model_version"]).select(
        "model_version", F.col("auc").alias("current_auc"))
    versions = current.select("model_version").distinct()
    out = versions.join(drift, "model_version", "left").join(auc, "model_version", "left")
    drift_alert = F.coalesce(F.col("psi") > threshold, F.lit(False))
    low_auc = F.coalesce(F.col("current_auc") < F.lit(auc_floor), F.lit(False))
    return out.select("model_version", "psi", drift_alert.alias("drift_alert"), "current_auc",
                      (drift_alert | low_auc).alias("retrain"))


def score_psi_by_version(log: DataFrame, baseline_end: Column) -> DataFrame:
    """PSI of each model version's current scores against all baseline scores."""
    is_current = F.col("scored_ts") >= baseline_end
    samples = (log.filter(F.col("scored_ts").isNotNull() & is_finite("score"))
               .select(F.when(is_current, 1).otherwise(0).alias(SIDE),
                       F.when(is_current, F.col("model_version")).alias("model_version"),
                       F.col("score").alias(VALUE)))
    return psi(samples, [], split_cols=["model_version"]).select("model_version", "psi")
