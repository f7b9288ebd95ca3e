"""Training, evaluation and model-scoring jobs on the point-in-time training set."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.functions.columns import as_utc_timestamp_literal, is_finite
from mlcycle.models import gbt
from mlcycle.operators.auc import exact_auc
from mlcycle.operators.encoding import encode, frequency_index
from mlcycle.operators.routing import route_by_bucket
from mlcycle.plans.features import pit_training_set, training_set
from mlcycle.session import dataset_dir, saved
from mlcycle.sources.bronze import append_to_table, path_exists, write_table
from mlcycle.sources.catalog import catalog_database, ensure_database
from mlcycle.sources.tables import read_table

HOLDOUT_CUT = "2025-03-01T00:00:00"  # rows from here on are held out (UTC)


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written model-input table (point-in-time training set), as model input."""
    return gbt.model_input(pit_training_set(spark, base_dir))


def _auc_of(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = gbt.positive_probability(model.transform(gbt.alike(model, rows))).select("probability_1", "label", "weight")
    return exact_auc(scored, [], score="probability_1", label="label", weight="weight")


def tuned_model_path(spark: SparkSession, base_dir: str) -> str:
    return os.path.join(dataset_dir(spark, base_dir), "models", "tuned_gbt")


def train_tuned_classifier(spark: SparkSession, base_dir: str, seed: int = gbt.SEED) -> DataFrame:
    """Tune the classifier on the point-in-time training set of bronze."""
    return tune_and_save(spark, base_dir, model_rows(spark, base_dir), seed)


def tune_and_save(spark: SparkSession, base_dir: str, rows: DataFrame, seed: int = gbt.SEED) -> DataFrame:
    """Grid-search the boosted trees with 3-fold cross-validation, refit the
    best setting on all rows, save the refit pipeline and record one row per
    setting with its mean cross-validated AUC and the refit model's AUC."""
    best, metrics, settings = gbt.tune(rows, seed)
    best.write().overwrite().save(tuned_model_path(spark, base_dir))
    train_auc = _auc_of(best, rows).select("auc").first()["auc"]
    best_i = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    table = [(depth, step, float(m), i == best_i, train_auc) for i, ((depth, step), m) in enumerate(zip(settings, metrics))]
    out = spark.createDataFrame(table, "max_depth int, step_size double, mean_cv_auc double, "
                                       "is_best boolean, train_auc double")
    path = os.path.join(dataset_dir(spark, base_dir), "tuning_metrics")
    write_table(out, path)
    return spark.read.parquet(path)


def load_tuned_model(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """The saved tuned pipeline, trained first when none is saved yet: on ``rows``,
    the model input, if the caller has it already."""
    path = tuned_model_path(spark, base_dir)
    if not path_exists(spark, os.path.join(path, "metadata")):
        tune_and_save(spark, base_dir, model_rows(spark, base_dir) if rows is None else rows)
    return PipelineModel.load(path)


def gbt_holdout_eval(spark: SparkSession, base_dir: str, cut: str = HOLDOUT_CUT) -> DataFrame:
    """Train on rows before ``cut``, report exact training and held-out ROC AUC."""
    rows = model_rows(spark, base_dir)
    at = as_utc_timestamp_literal(cut)
    train, test = rows.filter(F.col("event_ts") < at), rows.filter(F.col("event_ts") >= at)
    model = gbt.model_pipeline(max_depth=5, step_size=0.1).fit(train)
    tr = _auc_of(model, train).select(F.col("auc").alias("train_auc"))
    te = _auc_of(model, test).select(F.col("auc").alias("test_auc"))
    return train.select(F.count(F.lit(1)).alias("n_train")).select(
        "n_train", test.select(F.count(F.lit(1))).scalar().alias("n_test"),
        tr.select("train_auc").scalar().alias("train_auc"), te.select("test_auc").scalar().alias("test_auc"))


RETRAINING_CUTS = ("2025-02-01T00:00:00", "2025-02-15T00:00:00", "2025-03-01T00:00:00", "2025-03-15T00:00:00")  # UTC


def walk_forward(events: DataFrame, cuts: tuple[str, ...] = RETRAINING_CUTS, seed: int = gbt.SEED) -> DataFrame:
    """Replay history: train a model at each cut on the events loaded by then, and
    test it until the next cut against the first cut's model.

    One row per cut, in ascending order: the training and test rows and the exact AUC of
    both models.  An AUC is NULL where the test rows lack a class or nothing was loaded to train on.
    """
    spark, times = events.sparkSession, [as_utc_timestamp_literal(c) for c in cuts]
    turn = sum((F.col("event_ts") >= at).cast("int") for at in times) - 1
    tests = saved(gbt.model_input(training_set(events)).withColumn("turn", turn).filter("turn >= 0"), "walk-forward-tests")
    sizes, scored, first = [], [], None
    for i, at in enumerate(times):
        train = saved(gbt.model_input(training_set(events.filter(F.col("ingest_ts") < at))), "walk-forward-training")
        sizes.append((i, train.count()))
        if not sizes[-1][1]:
            continue
        encoding, (vectors,) = gbt.encoded(train)
        model = PipelineModel(stages=[*encoding.stages, gbt.classifier(seed, max_depth=5, step_size=0.1).fit(vectors)])
        first = model if i == 0 else first
        for name, scorer in (("retrained", model), ("first", first)):
            if scorer:
                alike = gbt.alike(scorer, tests.filter(F.col("turn") == i), keep=("turn",))
                scored.append(gbt.positive_probability(scorer.transform(alike))
                              .select("turn", F.lit(name).alias("model"), "probability_1", "label", "weight"))
    result = spark.createDataFrame(sizes, "turn int, n_train long").join(
        tests.groupBy("turn").agg(F.count("*").alias("n_test")), "turn", "left")
    schema = "turn int, model string, probability_1 double, label double, weight double"
    rows = saved(reduce(DataFrame.unionByName, scored, spark.createDataFrame([], schema)), "walk-forward-scores")
    aucs = exact_auc(rows, ["turn", "model"], score="probability_1", weight="weight").groupBy("turn").agg(
        *[F.max(F.when(F.col("model") == name, F.col("auc"))).alias(f"{name}_auc") for name in ("retrained", "first")])
    return result.join(aucs, "turn", "left").select(
        F.get(F.array(*times), F.col("turn")).alias("cut"), "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "retrained_auc", "first_auc")


def walk_forward_retraining(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether regular retraining pays on the bronze events' history."""
    return walk_forward(read_table(spark, base_dir, "bronze_events"))


def score_and_log_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the training set with the saved model, add the customer's country
    and append key, probabilities, prediction and slice columns to the
    inference log table."""
    rows = model_rows(spark, base_dir)
    model = load_tuned_model(spark, base_dir, rows)
    profiles = read_table(spark, base_dir, "customer_profiles").select("customer_id", "country")
    scored = saved(gbt.score(model, rows.join(profiles, "customer_id", "left"),
                             ["customer_id", "event_ts", "region", "country"]), "scored-batch")
    append_to_table(spark, scored, os.path.join(dataset_dir(spark, base_dir), "inference_log_scored"))
    return scored


def blue_green_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-score every logged request with the tuned model on the single route green."""
    model = load_tuned_model(spark, base_dir)
    log = _serving_inputs(spark, base_dir)
    scored = gbt.positive_probability(model.transform(log))
    return scored.select("request_id", "customer_id", F.lit("green").alias("route"), "probability_1",
                         F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def _serving_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logged requests' keys and the features the model reads."""
    return read_table(spark, base_dir, "inference_log").select(
        "request_id", "customer_id", "region", *gbt.NUMERIC)


def challenger_model(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """A second saved model: the runner-up of the current model's grid search,
    fitted on all rows.  A new current setting brings a new challenger."""
    load_tuned_model(spark, base_dir, rows)
    trials = spark.read.parquet(os.path.join(dataset_dir(spark, base_dir), "tuning_metrics"))
    rank = [F.desc("is_best"), F.desc("mean_cv_auc"), "max_depth", "step_size"]
    best, runner_up = trials.orderBy(*rank).limit(2).collect()
    name = "_".join(f"{r.max_depth}-{r.step_size}" for r in (best, runner_up))
    path = os.path.join(dataset_dir(spark, base_dir), "models", f"challenger_gbt_{name}")
    if not path_exists(spark, os.path.join(path, "metadata")):
        gbt.model_pipeline(max_depth=runner_up.max_depth, step_size=runner_up.step_size).fit(
            model_rows(spark, base_dir) if rows is None else rows).write().overwrite().save(path)
    return PipelineModel.load(path)


def canary_scoring_models(spark: SparkSession, base_dir: str, pct: int = 10) -> DataFrame:
    """Score about ``pct``% of customers with the challenger and the rest with
    the current model, split by a stable hash of the customer."""
    if not 0 <= pct <= 100:
        raise ValueError("pct must lie in 0..100")
    trained = path_exists(spark, os.path.join(tuned_model_path(spark, base_dir), "metadata"))
    rows = None if trained else model_rows(spark, base_dir)  # both models are fitted on it
    current = load_tuned_model(spark, base_dir, rows)
    challenger = challenger_model(spark, base_dir, rows)
    log = route_by_bucket(_serving_inputs(spark, base_dir), "customer_id", pct)
    keep = ["request_id", "customer_id", "bucket", "route"]
    parts = [gbt.positive_probability(m.transform(log.filter(F.col("route") == r))).select(*keep, "probability_1")
             for m, r in ((challenger, "canary"), (current, "stable"))]
    both = parts[0].unionByName(parts[1])
    return both.withColumn("prediction", F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0))


def assemble_model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each training row's feature array: count, mean, then one indicator per
    region known to the training rows."""
    rows = pit_training_set(spark, base_dir)
    coded = encode(rows, frequency_index(rows, "region"), "region")
    return coded.select("customer_id", "event_ts", "label", F.concat(
        F.array(F.col("event_count_30d").cast("double"), F.col("avg_amount_30d")), F.col("one_hot")).alias("features"))


def region_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency index and one-hot encoding of region fitted on bronze and
    applied to the inference log's distinct regions."""
    index = frequency_index(read_table(spark, base_dir, "bronze_events"), "region")
    regions = read_table(spark, base_dir, "inference_log").select("region").distinct()
    return encode(regions, index, "region").select("region", "region_index", "one_hot")


def sampled_search(spark: SparkSession, base_dir: str, n_trials: int = 20, seed: int = gbt.SEED) -> DataFrame:
    """Seeded random search of the boosted trees: every trial and the best,
    recorded as a trials table and a best-parameters table."""
    from mlcycle.models.search import random_search, split_by_key
    rows = model_rows(spark, base_dir)
    train, valid = split_by_key(rows, "customer_id", seed)
    trials = random_search(train, valid, n_trials, seed)
    out = spark.createDataFrame(
        [(t["trial_number"], t["learning_rate"], t["max_depth"], t["min_child_weight"], t["objective_score"],
          t["is_best"]) for t in trials],
        "trial_number int, learning_rate double, max_depth int, min_child_weight int, "
        "objective_score double, is_best boolean")
    folder = dataset_dir(spark, base_dir)
    write_table(out, os.path.join(folder, "search_trials"))
    best = out.filter("is_best").select(*[F.col(c).alias(f"best_{c}") for c in
                                          ("learning_rate", "max_depth", "min_child_weight")],
                                        F.col("objective_score").alias("best_value"))
    write_table(best, os.path.join(folder, "search_best"))
    return spark.read.parquet(os.path.join(folder, "search_trials"))


def parallel_trials(spark: SparkSession, base_dir: str, n_samples: int = 8, seed: int = gbt.SEED) -> DataFrame:
    """Spread the example training function over executors for each of
    ``n_samples`` sampled configurations and keep the highest score."""
    from mlcycle.models.search import logistic_trainable, sample_configs, spread_trials
    rows = model_rows(spark, base_dir).select("event_count_30d", "avg_amount_30d", "label")
    return spread_trials(rows, logistic_trainable, sample_configs(n_samples, seed))


def custom_model_scoring(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Save a packaged Python rule model, load it and score the inference log
    with it in Arrow batches."""
    from mlcycle.models.custom import JsonThresholdModel, score_with_python_model
    from mlcycle.session import run_dir
    folder = run_dir(spark, "python-model")
    JsonThresholdModel(threshold).save(spark, folder)
    model = JsonThresholdModel.load(spark, folder)
    log = read_table(spark, base_dir, "inference_log").select("request_id", "score")
    return score_with_python_model(log, model, ["request_id", "score"])


def candidate_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package and register every candidate rule as a Python model, and count which
    logged decisions each would have changed."""
    from mlcycle.models.custom import JsonThresholdModel, load_packages, register_packages, replay_decisions
    database = catalog_database(spark, base_dir)
    ensure_database(spark, database)
    rules = read_table(spark, base_dir, "model_candidates").filter(is_finite("threshold")).select("model_uri", "threshold")
    register_packages(spark, {uri: JsonThresholdModel(threshold) for uri, threshold in rules.collect()}, f"{database}.python_models")
    log = read_table(spark, base_dir, "inference_log").select("score", "prediction", "label")
    counts = replay_decisions(log, load_packages(spark, f"{database}.python_models", JsonThresholdModel))
    return rules.join(counts.withColumnRenamed("model_name", "model_uri"), "model_uri")
