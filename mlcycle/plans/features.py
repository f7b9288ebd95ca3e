"""Feature jobs: batch features, feature history, point-in-time training sets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlcycle.functions.columns import MICROS_PER_DAY, as_utc_timestamp_literal, parse_duration_us, utc_day
from mlcycle.operators.asof import StoredHistory, asof_join, latest_row_per_key, serving_snapshot, store_history
from mlcycle.operators.features import (
    by_day, customer_features, daily_activity, feature_history_daily, feature_history_per_event,
    sliding_window_history,
)
from mlcycle.plans.events import training_rows
from mlcycle.session import dataset_dir, saved
from mlcycle.sources.bronze import path_exists, write_table
from mlcycle.sources.catalog import catalog_database, ensure_database, publish_named_table
from mlcycle.sources.tables import read_table

FEATURES = ["event_count_30d", "avg_amount_30d"]
LOOKBACK = "30 days"
MONITOR_CUT = "2025-03-01T00:00:00"   # start of the monitored period (UTC)
SNAPSHOT_AS_OF = "2025-04-01T00:00:00"  # instant of the published serving snapshot (UTC)


def _bronze(spark, base_dir):
    return read_table(spark, base_dir, "bronze_events")


def batch_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer over all bronze events: count, mean amount, latest time;
    overwrites the customer feature table and returns its content."""
    path = os.path.join(dataset_dir(spark, base_dir), "customer_features")
    feats = customer_features(_bronze(spark, base_dir).select("customer_id", "event_ts", "amount"))
    write_table(feats, path, "overwrite")
    return spark.read.parquet(path)


BATCH_CUSTOMER_FEATURES_SQL = """
SELECT customer_id, count(*) AS event_count_30d,
       CASE WHEN avg(amount) IS NULL OR isnan(avg(amount)) THEN 0.0 ELSE avg(amount) END AS avg_amount_30d,
       max(event_ts) AS latest_event_ts
FROM bronze_events GROUP BY customer_id
"""


def trailing_window_features(spark: SparkSession, base_dir: str, as_of: str = MONITOR_CUT,
                             lookback: str = LOOKBACK) -> DataFrame:
    """Per customer: count, mean amount and latest time over ``[as_of - lookback, as_of)``."""
    return customer_features(_bronze(spark, base_dir).select("customer_id", "event_ts", "amount"),
                             as_of=as_of, lookback=lookback)


TRAILING_WINDOW_FEATURES_SQL = """
SELECT customer_id, count(*) AS event_count_30d,
       CASE WHEN avg(amount) IS NULL OR isnan(avg(amount)) THEN 0.0 ELSE avg(amount) END AS avg_amount_30d,
       max(event_ts) AS latest_event_ts
FROM bronze_events
WHERE event_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 30 DAY
  AND event_ts < TIMESTAMPTZ '2025-03-01 00:00:00+00'
GROUP BY customer_id
"""


def feature_history_events(spark: SparkSession, base_dir: str, lookback: str = LOOKBACK) -> DataFrame:
    """Per bronze event: the customer's trailing count and mean amount up to and
    including the event, stamped at the event time."""
    return feature_history_per_event(_bronze(spark, base_dir).select("customer_id", "event_ts", "amount"),
                                     lookback=lookback)


FEATURE_HISTORY_PER_EVENT_SQL = """
SELECT a.customer_id, a.event_ts AS feature_ts,
       (SELECT count(*) FROM bronze_events b WHERE b.customer_id = a.customer_id
          AND b.event_ts BETWEEN a.event_ts - INTERVAL 30 DAY AND a.event_ts) AS event_count_30d,
       (SELECT avg(b.amount) FROM bronze_events b WHERE b.customer_id = a.customer_id
          AND b.event_ts BETWEEN a.event_ts - INTERVAL 30 DAY AND a.event_ts
          AND b.amount IS NOT NULL AND NOT isnan(b.amount)) AS avg_amount_30d
FROM bronze_events a WHERE a.customer_id IS NOT NULL AND a.event_ts IS NOT NULL
"""


def feature_history_days(spark: SparkSession, base_dir: str, lookback: str = LOOKBACK) -> DataFrame:
    """Daily feature versions per customer, stamped at the midnight ending each active day."""
    return feature_history_daily(_bronze(spark, base_dir).select("customer_id", "event_ts", "amount"),
                                 lookback=lookback)


FEATURE_HISTORY_DAILY_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d
  FROM bronze_events WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
), stamped AS (
  SELECT customer_id, (CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS feature_ts FROM days
)
SELECT s.customer_id, s.feature_ts,
       count(b.event_ts) AS event_count_30d,
       avg(CASE WHEN NOT isnan(b.amount) THEN b.amount END) AS avg_amount_30d
FROM stamped s LEFT JOIN bronze_events b
  ON b.customer_id = s.customer_id AND b.event_ts >= s.feature_ts - INTERVAL 30 DAY
 AND b.event_ts < s.feature_ts
GROUP BY s.customer_id, s.feature_ts
"""


def merge_versions(spark: SparkSession, versions: DataFrame, path: str) -> None:
    """Merge daily feature versions into a table partitioned by day: replace those it
    has, add the others, and remove those that a column ``is_deleted`` marks.  Only the
    partitions of the given versions' days are rewritten."""
    columns = ["customer_id", "feature_ts", *FEATURES]
    rows = versions.withColumn("feature_day", utc_day("feature_ts"))
    kept = (rows.filter(~F.col("is_deleted")) if "is_deleted" in rows.columns else rows).select(*columns, "feature_day")
    if path_exists(spark, path):
        stored = spark.read.parquet(path).join(rows.select("feature_day").distinct(), "feature_day", "left_semi")
        kept = saved(kept.unionByName(stored.join(rows, ["customer_id", "feature_ts"], "left_anti")), "merged-versions")
    (kept.hint("rebalance", "feature_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feature_day").parquet(path))
    if "is_deleted" in rows.columns:  # a day that lost all versions has no row that would replace its partition
        days = rows.select("feature_day").distinct().join(kept, "feature_day", "left_anti")
        for (day,) in days.collect():
            kept.drop("feature_day").limit(0).write.mode("overwrite").parquet(os.path.join(path, f"feature_day={day}"))


def feature_version_refresh(spark: SparkSession, base_dir: str, since: str = "2025-03-25T00:00:00") -> DataFrame:
    """Recompute the daily feature versions that cover an event loaded from ``since``
    on, and merge them into the feature table.  Returns those versions.

    Only events from the oldest version's window on are read.  A first run builds
    the table from the events loaded before.
    """
    path = os.path.join(dataset_dir(spark, base_dir), "daily_features")
    bronze, is_new = _bronze(spark, base_dir), F.col("ingest_ts") >= as_utc_timestamp_literal(since)
    if not path_exists(spark, path):
        merge_versions(spark, feature_history_daily(bronze.filter(~is_new), lookback=LOOKBACK), path)
    first_new_day = F.floor(F.unix_micros(F.min("event_ts")) / MICROS_PER_DAY) * MICROS_PER_DAY
    oldest = bronze.filter(is_new).select(F.timestamp_micros(first_new_day - parse_duration_us(LOOKBACK))).scalar()
    versions = saved(feature_history_daily(bronze.filter(F.col("event_ts") >= oldest), lookback=LOOKBACK, is_new=is_new),
                     "refreshed-versions")
    merge_versions(spark, versions, path)
    return versions


def _labels(spark, base_dir):
    return training_rows(_bronze(spark, base_dir))


def _snapshots(spark, base_dir):
    return read_table(spark, base_dir, "feature_snapshots")


def stored_snapshots(spark: SparkSession, base_dir: str) -> StoredHistory:
    """The feature snapshots laid out for point-in-time joins.

    The first join stores them and the others read them in place.  The tables are
    named after the source's files, their sizes and times, so new snapshots are stored anew."""
    history, database = _snapshots(spark, base_dir), catalog_database(spark, base_dir)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state, = history.select(file.alias("file")).distinct().agg(F.coalesce(F.bit_xor("file"), F.lit(0))).first()
    ensure_database(spark, database)
    return store_history(history, f"{database}.snapshots_{state & (2**64 - 1):x}", key="customer_id", ts="feature_ts",
                         values=FEATURES)


def point_in_time_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bronze label row with the newest feature snapshot of its customer
    at or before label time."""
    return asof_join(_labels(spark, base_dir), stored_snapshots(spark, base_dir), key="customer_id",
                     left_ts="label_ts", values=FEATURES)


def pit_join_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``point_in_time_join`` but only versions strictly before label time,
    returning the version's time."""
    out = asof_join(_labels(spark, base_dir), stored_snapshots(spark, base_dir), key="customer_id",
                    left_ts="label_ts", values=FEATURES, inclusive=False,
                    version_ts_as="feature_ts")
    return out


def pit_join_max_age(spark: SparkSession, base_dir: str, max_age: str = "7 days") -> DataFrame:
    """As ``point_in_time_join`` but versions older than ``max_age`` at label
    time count as missing; returns the version's age in seconds."""
    out = asof_join(_labels(spark, base_dir), stored_snapshots(spark, base_dir), key="customer_id",
                    left_ts="label_ts", values=FEATURES, max_age=max_age,
                    age_seconds_as="feature_age_s")
    return out


def collapse_labels(labels: DataFrame, key: str = "customer_id", ts: str = "label_ts") -> DataFrame:
    """One label row per distinct (key, time), NULLs forming their own groups."""
    others = [c for c in labels.columns if c not in (key, ts)]
    return (labels.groupBy(key, ts).agg(F.any_value(F.struct(*others)).alias("_r"))
            .select(*[F.col(c) if c in (key, ts) else F.col(f"_r.{c}").alias(c) for c in labels.columns]))


def pit_join_collapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time join where labels sharing customer and label time collapse
    to one row."""
    labels = collapse_labels(_labels(spark, base_dir))
    return asof_join(labels, stored_snapshots(spark, base_dir), key="customer_id", left_ts="label_ts", values=FEATURES)


def latest_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest feature_snapshots row of each customer."""
    return latest_row_per_key(_snapshots(spark, base_dir), "customer_id", "feature_ts")


def publish_serving_snapshot(spark: SparkSession, base_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Publish one current feature row per customer as of ``as_of`` as the named
    table ``serving_snapshot``, which every run replaces in one step."""
    database = catalog_database(spark, base_dir)
    ensure_database(spark, database)
    publish_named_table(serving_snapshot(_snapshots(spark, base_dir), as_utc_timestamp_literal(as_of)),
                        f"{database}.serving_snapshot")
    return spark.table(f"{database}.serving_snapshot")


def training_set(events: DataFrame, lookback: str = LOOKBACK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled events with the customer's daily trailing features as last
    published at or before the event; missing count 0 and mean 0.0.

    Daily versions are stamped at the midnight ending each active day, so the
    version an event sees is the one of the customer's latest active day
    before the event's own day.  That is looked up with an equi-join on
    (customer, day) against the per-day table, which holds one row per
    customer and active day whatever the event volume.  Both sides are sorted
    by a hash of the two first, since customers' names often begin alike and
    are slow to compare.
    """
    hist = feature_history_daily(events.select("customer_id", "event_ts", "amount"),
                                 lookback=lookback, keep_day=True)
    prev = (hist.withColumn("_r", F.struct("event_count_30d", "avg_amount_30d"))
            .withColumn("_prev", F.lag("_r").over(by_day()))
            .select("customer_id", F.col("day").alias("_day"), "_prev"))
    labelled = events.filter(F.col("label").isNotNull())
    rows = labelled.select("customer_id", "event_ts", "amount", "region", "label", *keep).withColumn("_day", utc_day("event_ts"))
    place = F.hash("customer_id", "_day")
    joined = rows.withColumn("_place", place).join(prev.withColumn("_place", place), ["_place", "customer_id", "_day"], "left")
    return joined.select(
        "customer_id", "event_ts", F.col("event_ts").alias("label_ts"), "amount", "region", "label",
        F.coalesce(F.col("_prev.event_count_30d"), F.lit(0)).cast("long").alias("event_count_30d"),
        F.coalesce(F.col("_prev.avg_amount_30d"), F.lit(0.0)).alias("avg_amount_30d"), *keep)


def pit_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the point-in-time training set from bronze and write it as the
    model-input table, in a new folder per run: readers of an earlier one keep theirs."""
    return saved(training_set(_bronze(spark, base_dir)), "model-input")


PIT_TRAINING_SET_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d
  FROM bronze_events WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
), versions AS (
  SELECT s.customer_id, s.d, (CAST(s.d AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS stamp,
         count(b.event_ts) AS c, avg(CASE WHEN NOT isnan(b.amount) THEN b.amount END) AS m
  FROM days s LEFT JOIN bronze_events b
    ON b.customer_id = s.customer_id
   AND b.event_ts >= (CAST(s.d AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' - INTERVAL 30 DAY
   AND b.event_ts < (CAST(s.d AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
  GROUP BY s.customer_id, s.d
), t AS (
  SELECT customer_id, event_ts, event_ts AS label_ts, amount, region, label
  FROM bronze_events WHERE label IS NOT NULL
)
SELECT t.customer_id, t.event_ts, t.label_ts, t.amount, t.region, t.label,
       coalesce(v.c, 0) AS event_count_30d, coalesce(v.m, 0.0) AS avg_amount_30d
FROM t ASOF LEFT JOIN versions v ON t.customer_id = v.customer_id AND v.stamp <= t.event_ts
"""


def training_set_with_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The point-in-time training set plus the customer's country and segment."""
    rows = training_set(_bronze(spark, base_dir))
    profiles = read_table(spark, base_dir, "customer_profiles").select("customer_id", "country", "segment")
    return (rows.join(profiles, "customer_id", "left")
            .select("customer_id", "event_ts", "region", "label", *FEATURES, "country", "segment"))


def sliding_window_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer 15-minute windows sliding by 5 minutes over all bronze
    events, computed in batch with no watermark."""
    return sliding_window_history(_bronze(spark, base_dir).select("customer_id", "event_ts", "amount"))


SLIDING_WINDOW_BACKFILL_SQL = """
WITH w AS (
  SELECT customer_id, amount,
         to_timestamp((floor(epoch_us(event_ts) / 300000000) * 300 + k * 300 + 900)::DOUBLE) AS feature_ts
  FROM bronze_events, (VALUES (0), (-1), (-2)) AS o(k)
  WHERE event_ts IS NOT NULL
)
SELECT customer_id, feature_ts, count(*) AS events_15m, sum(amount) AS sum_amount_15m
FROM w GROUP BY customer_id, feature_ts
"""


def stream_late_data_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load instant of bronze: the watermark in force and the rows the
    30-minute watermark drops from some or all of their sliding windows."""
    from mlcycle.streaming.late_data import late_row_audit
    return late_row_audit(_bronze(spark, base_dir).select("event_ts", "ingest_ts"))


STREAM_LATE_DATA_AUDIT_SQL = """
WITH r AS (SELECT ingest_ts, epoch_us(event_ts) AS t FROM bronze_events WHERE event_ts IS NOT NULL),
b AS (SELECT ingest_ts, max(t) AS mt FROM r GROUP BY ingest_ts),
w AS (SELECT ingest_ts, max(mt) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1800000000 AS wm FROM b)
SELECT r.ingest_ts, make_timestamp(max(w.wm)) AT TIME ZONE 'UTC' AS watermark, count(*) AS n_rows,
       count(*) FILTER (WHERE r.t - (r.t % 300000000) + 300000000 <= w.wm) AS n_partly_late,
       count(*) FILTER (WHERE r.t - (r.t % 300000000) + 900000000 <= w.wm) AS n_dropped
FROM r JOIN w USING (ingest_ts) GROUP BY r.ingest_ts
"""
