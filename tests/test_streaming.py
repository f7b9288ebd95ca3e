"""Streams between named tables: restarts, Spark's watermark and scoring."""

import os
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from mlcycle.models.rule import ThresholdModel
from mlcycle.plans.features import sliding_window_backfill
from mlcycle.sources.catalog import append_to_named_table, ensure_database
from mlcycle.streaming.jobs import (read_table_stream, run_to_end, start_scoring, start_table_copy,
                                    start_window_features)


@pytest.fixture
def database(spark):
    name = f"streams_{uuid4().hex[:8]}"
    ensure_database(spark, name)
    return name


def deliver(spark, database, parts, start):
    """Append each part to a source table and run the job to its end, stopping it in between."""
    for part in parts:
        append_to_named_table(part, f"{database}.source")
        run_to_end(start(read_table_stream(spark, f"{database}.source"), f"{database}.target"))
    run_to_end(start(read_table_stream(spark, f"{database}.source"), f"{database}.target"))
    return spark.table(f"{database}.target")


def loads(df, column, cuts=4):
    """The rows in ``cuts`` parts by load time, whole loads together."""
    bounds = df.select(F.percentile_approx(column, [k / cuts for k in range(1, cuts)])).first()[0]
    edges = [None, *bounds, None]
    for low, high in zip(edges, edges[1:]):
        yield df.filter((F.lit(low is None) | (F.col(column) > F.lit(low))) & (F.lit(high is None) | (F.col(column) <= F.lit(high))))


def test_a_stopped_copy_goes_on_without_loss_or_repeats(spark, tiny_dir, database):
    bronze = spark.read.parquet(os.path.join(tiny_dir, "bronze_events.parquet"))
    copied = deliver(spark, database, loads(bronze, "ingest_ts"), lambda stream, target: start_table_copy(
        stream, target, available_now=True))
    assert copied.columns == bronze.columns and copied.count() == bronze.count()
    assert copied.exceptAll(bronze).isEmpty() and bronze.exceptAll(copied).isEmpty()


def test_a_copy_can_be_read_as_a_stream_again(spark, database):
    rows = [spark.createDataFrame([(k,)], "n int") for k in range(3)]  # made-up numbers
    deliver(spark, database, rows, lambda stream, target: start_table_copy(stream, target, available_now=True))
    run_to_end(start_table_copy(read_table_stream(spark, f"{database}.target"), f"{database}.second", available_now=True))
    assert sorted(r.n for r in spark.table(f"{database}.second").collect()) == [0, 1, 2]


def test_rows_behind_the_watermark_are_dropped(spark, database):
    # Made-up event times of each run, and the windows it closes: their ends and counts.
    steps = [(["00:01", "00:41"], {"00:05": 1, "00:10": 1}), (["00:02"], {}),
             (["02:00"], {"00:15": 2, "00:45": 1, "00:50": 1, "00:55": 1}), (["00:03"], {})]
    closed = {}
    for times, windows in steps:
        rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr(
            "'C1' customer_id", "cast(concat('2025-01-01 ', t) as timestamp) event_ts", "2.0D amount")
        found = deliver(spark, database, [rows], lambda stream, target: start_window_features(stream, target, available_now=True))
        closed |= windows
        found = found.selectExpr("date_format(feature_ts, 'HH:mm')", "events_15m", "sum_amount_15m")
        assert sorted(map(tuple, found.collect())) == sorted((end, n, 2.0 * n) for end, n in closed.items())


@pytest.mark.parametrize("slide", ["5 minutes", "15 minutes"])
def test_windows_are_written_once_and_equal_the_batch(spark, tiny_dir, database, slide):
    bronze = spark.read.parquet(os.path.join(tiny_dir, "bronze_events.parquet"))
    found = deliver(spark, database, loads(bronze, "ingest_ts"), lambda stream, target: start_window_features(
        stream, target, slide=slide, available_now=True)).cache()
    assert found.groupBy("customer_id", "feature_ts").count().filter("count > 1").isEmpty()
    last = bronze.agg(F.max("event_ts") - F.expr("interval 30 minutes")).first()[0]
    assert found.filter(F.col("feature_ts") > F.lit(last)).isEmpty()
    if slide == "5 minutes":
        batch = sliding_window_backfill(spark, tiny_dir).filter(F.col("feature_ts") <= F.lit(last))
        both = batch.alias("b").join(found.alias("s"), F.expr(
            "b.customer_id <=> s.customer_id and b.feature_ts = s.feature_ts"), "full")
        # Only rows that were late can be missing: a window is never ahead of the batch, and most agree.
        assert both.filter("b.events_15m is null or s.events_15m > b.events_15m").isEmpty()
        same = both.filter("s.events_15m = b.events_15m and (abs(s.sum_amount_15m - b.sum_amount_15m) < 1e-6 "
                           "or s.sum_amount_15m <=> b.sum_amount_15m)").count()
        assert same > 0.8 * batch.count()


def test_scoring_a_stream_equals_scoring_the_table(spark, tiny_dir, database):
    log = spark.read.parquet(os.path.join(tiny_dir, "inference_log.parquet"))
    model = ThresholdModel(inputCol="score", outputCol="rule_prediction", threshold=0.7)
    columns = ["request_id", "score", "rule_prediction"]
    found = deliver(spark, database, loads(log, "scored_ts", 2), lambda stream, target: start_scoring(
        stream, model, columns, target, available_now=True))
    want = model.transform(log).select(*columns)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
