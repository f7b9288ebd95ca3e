"""Ingestion and export jobs: landed CSV into bronze, CSV export, request bodies."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.functions.columns import as_utc_timestamp_literal, is_finite
from mlcycle.plans.events import training_rows
from mlcycle.session import dataset_dir, run_dir, saved
from mlcycle.sources.bronze import append_to_table, read_appended
from mlcycle.sources.catalog import append_to_named_table, catalog_database, ensure_database
from mlcycle.sources.export import export_csv, read_exported_csv, request_bodies
from mlcycle.sources.landing import carried_fields, parse_landed_lines
from mlcycle.sources.tables import read_table

REQUEST_BATCH = 500  # records per scoring request body


def ingest_landed_lines(spark: SparkSession, lines: DataFrame, bronze_path: str,
                        load_time: dt.datetime | None = None) -> DataFrame:
    """Parse landed files, stamp one load instant and append every parsed
    record to the bronze table (created if absent, columns added as needed,
    nothing de-duplicated).  Returns the rows appended by this call."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    stamp = as_utc_timestamp_literal(load_time)
    batch = parse_landed_lines(lines).withColumn("ingest_ts", stamp)
    append_to_table(spark, batch, bronze_path)
    return read_appended(spark, bronze_path).filter(F.col("ingest_ts") == stamp).select(*batch.columns)


def ingest_landed_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every landed file with the declared schema and append it to the
    bronze table below the work folder."""
    path = os.path.join(dataset_dir(spark, base_dir), "bronze_ingested")
    return ingest_landed_lines(spark, read_table(spark, base_dir, "landing_lines"), path)


REQUIRED_FIELDS = ("customer_id", "event_ts", "amount", "label")


def ingest_new_files(spark: SparkSession, lines: DataFrame, database: str,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Load each landed file once into the named tables of ``database``.

    Rows with every required field go to ``bronze``, the others as landed to
    ``quarantine``, and ``training_events`` is created from bronze unless it exists.
    ``loaded_files`` gets one row of counts per file, in the end: a file counts as
    loaded once it is there.  A run that failed before is repeated under the same
    load number and replaces what it wrote.  Returns ``loaded_files``.
    """
    ensure_database(spark, database)
    bronze, quarantine, loaded, labels = (
        f"`{database}`.{name}" for name in ("bronze", "quarantine", "loaded_files", "training_events"))
    load_no = 1
    if spark.catalog.tableExists(loaded):
        lines = lines.join(spark.table(loaded).select("file_name"), "file_name", "left_anti")
        load_no += spark.table(loaded).agg(F.max("load_no")).first()[0] or 0
    if not lines.isEmpty():
        rows = saved(parse_landed_lines(lines, keep=("file_name", "line_no", "line")), "parsed-lines")
        missing = {name: F.col(name).isNull() for name in REQUIRED_FIELDS}
        rejected = reduce(lambda a, b: a | b, missing.values())
        stamp = as_utc_timestamp_literal(load_time or dt.datetime.now(dt.timezone.utc))
        append_to_named_table(rows.filter(~rejected).select(
            *carried_fields(lines), stamp.alias("ingest_ts"), F.col("file_name").alias("source_file")), bronze, load_no)
        append_to_named_table(rows.filter(rejected).select("file_name", "line_no", "line"), quarantine, load_no)
        if not spark.catalog.tableExists(labels):
            append_to_named_table(training_rows(spark.table(bronze)), labels)
        counts = rows.groupBy("file_name").agg(
            F.count("*").alias("n_rows"), F.count_if(~rejected).alias("n_loaded"), F.count_if(rejected).alias("n_rejected"),
            *[F.count_if(is_missing).alias(f"null_{name}") for name, is_missing in missing.items()])
        report = lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
        append_to_named_table(saved(report, "load-report"), loaded, load_no)
    return spark.table(loaded).drop("load_no")


def catalog_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed files that are new into named tables and report on every file loaded so far."""
    return ingest_new_files(spark, read_table(spark, base_dir, "landing_lines"), catalog_database(spark, base_dir))


BRONZE_COLUMNS = ["customer_id", "event_ts", "amount", "region", "label", "channel", "ingest_ts", "source_file"]


def bronze_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export bronze as headed UTF-8 CSV with microsecond ISO times and return
    the rows read back from the files with the declared schema."""
    path = os.path.join(run_dir(spark, "bronze-csv"), "csv")
    bronze = read_table(spark, base_dir, "bronze_events").select(*BRONZE_COLUMNS)
    export_csv(bronze, path)
    return read_exported_csv(spark, path, bronze.schema)


def scoring_request_export(spark: SparkSession, base_dir: str, batch_size: int = REQUEST_BATCH) -> DataFrame:
    """Pack logged inference inputs into JSON request bodies of at most
    ``batch_size`` records, write them as text (one body per line) and return
    them."""
    log = read_table(spark, base_dir, "inference_log")
    records = log.select(
        "customer_id", "region", "country", "event_count_30d",
        F.when(is_finite("avg_amount_30d"), F.col("avg_amount_30d")).alias("avg_amount_30d"))
    folder = run_dir(spark, "requests")
    request_bodies(records, batch_size).write.parquet(os.path.join(folder, "bodies.parquet"))
    bodies = spark.read.parquet(os.path.join(folder, "bodies.parquet"))
    bodies.select("body").write.text(os.path.join(folder, "bodies.txt"))
    return bodies
