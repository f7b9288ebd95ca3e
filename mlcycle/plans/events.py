"""Ingestion sanity jobs over the bronze event table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.functions.columns import label_by_cut, utc_day
from mlcycle.session import dataset_dir
from mlcycle.sources.bronze import write_table
from mlcycle.sources.tables import read_table

LABEL_CUT = 135.0  # amount above which the seed data labels an event positive


def summarize_events(events: DataFrame, label: str = "label") -> DataFrame:
    """One row: number of events and sum of non-NULL labels, both 0 when empty."""
    return events.agg(F.count(F.lit(1)).alias("n_events"),
                      F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("positive_labels"))


def event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global count of bronze events and sum of their labels."""
    return summarize_events(read_table(spark, base_dir, "bronze_events").select("label"))


EVENT_SUMMARY_SQL = """
SELECT count(*) AS n_events, CAST(coalesce(sum(label), 0) AS BIGINT) AS positive_labels
FROM bronze_events
"""


def summarize_by_day(events: DataFrame, group: str = "region") -> DataFrame:
    """Per UTC event day and group: events, labelled events, positive labels and
    total amount."""
    return (events.groupBy(utc_day("event_ts").alias("event_day"), F.col(group))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count("label").alias("n_labelled"),
                 F.sum("label").cast("long").alias("positive_labels"),
                 F.sum("amount").alias("total_amount")))


def daily_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and region of bronze events, for ingestion sanity checks."""
    return summarize_by_day(read_table(spark, base_dir, "bronze_events"))


DAILY_EVENT_SUMMARY_SQL = """
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day, region,
       count(*) AS n_events, count(label) AS n_labelled,
       CAST(sum(label) AS BIGINT) AS positive_labels, sum(amount) AS total_amount
FROM bronze_events GROUP BY ALL
"""


def apply_label_rule(events: DataFrame, cut: float = LABEL_CUT) -> DataFrame:
    """Label each event 1 when its amount is strictly above ``cut``."""
    return events.select("customer_id", "event_ts", "amount",
                         label_by_cut("amount", cut).alias("rule_label"))


def label_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seed data's labelling rule applied to every bronze event."""
    return apply_label_rule(read_table(spark, base_dir, "bronze_events"))


LABEL_RULE_SQL = """
SELECT customer_id, event_ts, amount,
       CASE WHEN amount IS NULL THEN NULL WHEN isnan(amount) THEN 0
            WHEN amount > 135 THEN 1 ELSE 0 END::INTEGER AS rule_label
FROM bronze_events
"""


def training_rows(bronze: DataFrame) -> DataFrame:
    """The label table's shape: canonical columns plus ``label_ts = event_ts``."""
    return bronze.select("customer_id", "event_ts", F.col("event_ts").alias("label_ts"),
                         "amount", "region", "label")


def materialize_training_table(spark: SparkSession, bronze: DataFrame, path: str,
                               mode: str = "create") -> DataFrame:
    """Write the label table from bronze and return its content.

    ``create`` writes only when no table exists at ``path`` and otherwise
    leaves it unchanged, even after bronze has grown; ``refresh`` replaces it.
    """
    if mode not in ("create", "refresh"):
        raise ValueError("mode is create or refresh")
    write_table(training_rows(bronze), path, mode)
    return spark.read.parquet(path)


def build_training_table(spark: SparkSession, base_dir: str, mode: str = "create") -> DataFrame:
    """Materialise the label table from bronze below the work folder."""
    path = os.path.join(dataset_dir(spark, base_dir), "training_events")
    return materialize_training_table(spark, read_table(spark, base_dir, "bronze_events"), path, mode)


BUILD_TRAINING_TABLE_SQL = """
SELECT customer_id, event_ts, event_ts AS label_ts, amount, region, label FROM bronze_events
"""


KNOWN_REGIONS = ("NA", "EMEA", "APAC", "LATAM")


def merge_deliveries(bronze: DataFrame) -> DataFrame:
    """One row per real event: repeated and re-delivered records merged.

    Customer ids and regions lose surrounding white space and case first; an
    empty id and an unknown region become NULL.  Records that then agree in
    customer, time, amount, region and label are one event, NULL equal to NULL.
    """
    def tidy(name: str):
        return F.upper(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))

    region = tidy("region")
    rows = bronze.select(F.nullif(tidy("customer_id"), F.lit("")).alias("customer_id"), "event_ts", "amount",
                         F.when(region.isin(*KNOWN_REGIONS), region).alias("region"), "label", "channel", "ingest_ts")
    return rows.groupBy("customer_id", "event_ts", "amount", "region", "label").agg(
        F.max("channel").alias("channel"), F.min("ingest_ts").alias("first_ingest_ts"), F.count("*").alias("n_deliveries"))


def clean_events_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of real events, so that features and labels count each once."""
    path = os.path.join(dataset_dir(spark, base_dir), "clean_events")
    write_table(merge_deliveries(read_table(spark, base_dir, "bronze_events")), path)
    return spark.read.parquet(path)
