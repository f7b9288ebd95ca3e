"""Scheduled jobs that chain the lifecycle's tasks."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.models.gbt import model_input
from mlcycle.operators.features import customer_features
from mlcycle.plans import features, ingest, monitor, rollout, training
from mlcycle.session import saved
from mlcycle.sources.tables import read_table


def retraining_decision_job(spark: SparkSession, base_dir: str, canary_pct: int = 10, just_trained: bool = False) -> DataFrame:
    """Monitor the log, decide per model version whether to retrain, retrain
    when any version asks for it, and promote the best rule candidate through a
    canary next to the current model.  A model that was ``just_trained`` on the
    newest events needs no second fit.

    Returns one row per model version: the decision inputs, whether a
    retrain ran, and the traffic configuration that was added.
    """
    monitor.monitor_inference_log(spark, base_dir)
    decisions = saved(monitor.retrain_decision(spark, base_dir), "retrain-decisions")
    must_retrain = not decisions.filter("retrain").isEmpty()
    if must_retrain and not just_trained:
        training.train_tuned_classifier(spark, base_dir)
    routes = {r.served_model_name: r for r in rollout.canary_promotion(spark, base_dir, challenger_pct=canary_pct).collect()}
    canary = routes.get("canary")
    return decisions.select("*", F.lit(must_retrain).alias("retrained"),
                            F.lit(routes["stable"].model_uri).alias("stable_model"),
                            F.lit(canary and canary.model_uri).cast("string").alias("canary_model"),
                            F.lit(canary.traffic_percentage if canary else 0).alias("canary_pct"))


def lifecycle_daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ingest, features, training, monitoring and the retraining decision in
    order, each on what the one before left, and report rows and seconds.

    Newly landed files are loaded once; features and training read the bronze
    events together with everything loaded so far.
    """
    report = []

    def task(name: str, run) -> DataFrame:
        start = time.time()
        out = run()
        report.append((len(report) + 1, name, out.count(), round(time.time() - start, 3)))
        return out

    task("ingest", lambda: ingest.catalog_ingest_job(spark, base_dir))
    events = read_table(spark, base_dir, "bronze_events").unionByName(
        spark.table(f"`{ingest.catalog_database(spark, base_dir)}`.bronze"), allowMissingColumns=True).drop("load_no")
    rows = task("features", lambda: saved(features.training_set(events), "model-input"))
    task("customer_features", lambda: saved(customer_features(events), "customer-features"))
    task("train", lambda: training.tune_and_save(spark, base_dir, model_input(rows)))
    task("monitor_and_retrain", lambda: retraining_decision_job(spark, base_dir, just_trained=True))
    return spark.createDataFrame(report, "task_order int, task string, output_rows long, seconds double")
