"""Training, evaluation and scoring with the boosted trees, over whole tables."""

import os
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from mlcycle.plans import training
from mlcycle.plans.features import training_set


@pytest.fixture(scope="module")
def trials(spark, tiny_dir):
    """The grid search's settings; the refit model is then saved for the other tests."""
    return training.train_tuned_classifier(spark, tiny_dir).collect()


@pytest.fixture(scope="module")
def rows(spark, tiny_dir):
    return training.model_rows(spark, tiny_dir)


def auc(scored):
    """Share of (positive, negative) pairs in order, ties counting half."""
    pairs = [(r.probability_1, r.label) for r in scored.select("probability_1", "label").collect() if r.label is not None]
    positive = np.array([p for p, label in pairs if label == 1])
    negative = np.sort([p for p, label in pairs if label == 0])
    below, upto = np.searchsorted(negative, positive, "left"), np.searchsorted(negative, positive, "right")
    return (below + upto).sum() / (2 * len(positive) * len(negative))


def test_every_training_row_is_scored_and_logged(spark, tiny_dir, trials, rows):
    scored = training.score_and_log_batch(spark, tiny_dir)
    found = scored.collect()
    keys = ["customer_id", "event_ts", "region"]
    assert Counter(tuple(r[k] for k in keys) for r in found) == Counter(map(tuple, rows.select(*keys).collect()))
    country = dict(spark.read.parquet(os.path.join(tiny_dir, "customer_profiles.parquet")).select("customer_id", "country").collect())
    for r in found:
        assert r.country == country.get(r.customer_id)
        assert r.probability_0 + r.probability_1 == pytest.approx(1)
        assert r.prediction == float(r.probability_1 > r.probability_0)


def test_the_canary_takes_whole_customers_and_the_rest_keeps_its_scores(spark, tiny_dir, trials):
    green = training.blue_green_model_scoring(spark, tiny_dir).collect()
    split = training.canary_scoring_models(spark, tiny_dir, pct=30).collect()
    assert {r.route for r in green} == {"green"}
    assert Counter(r.request_id for r in green) == Counter(r.request_id for r in split)
    routes = dict(sorted({(r.customer_id, r.route) for r in split}))
    assert all(routes[r.customer_id] == r.route for r in split)
    assert 0.1 < sum(route == "canary" for route in routes.values()) / len(routes) < 0.5
    current = {(r.request_id, round(r.probability_1, 9)) for r in green}
    assert all((r.request_id, round(r.probability_1, 9)) in current for r in split if r.route == "stable")
    assert all(r.prediction == float(r.probability_1 > 0.5) for r in [*green, *split])


def test_sampled_trials_name_their_best(spark, tiny_dir):
    found = training.sampled_search(spark, tiny_dir, n_trials=2).collect()
    best, = [t for t in found if t.is_best]
    assert len(found) == 2 and best.objective_score == max(t.objective_score for t in found)


def test_scoring_builds_the_model_input_once(spark, tmp_path, monkeypatch):
    # Made-up events: ten customers whose large amounts are labelled 1.
    start = datetime(2025, 1, 1)
    events = [(f"c{k % 10}", start + timedelta(hours=5 * k), float(k * 37 % 200), "EU" if k % 3 else "US",
               int(k * 37 % 200 > 135)) for k in range(200)]
    spark.createDataFrame(events, "customer_id string, event_ts timestamp, amount double, region string, label int") \
        .write.parquet(str(tmp_path / "bronze_events.parquet"))
    spark.createDataFrame([("c1", "DE")], "customer_id string, country string") \
        .write.parquet(str(tmp_path / "customer_profiles.parquet"))
    built, build = [], training.pit_training_set
    monkeypatch.setattr(training, "pit_training_set", lambda *where: built.append(where) or build(*where))
    assert training.score_and_log_batch(spark, str(tmp_path)).count() == 200
    assert len(built) == 1


def test_the_training_set_compares_hashes_before_names(spark, tiny_dir):
    events = spark.read.parquet(os.path.join(tiny_dir, "bronze_events.parquet"))
    plan = training_set(events)._jdf.queryExecution().executedPlan().toString()
    first_keys = re.findall(r"Sort \[(\w+)#", plan)
    assert first_keys and "customer_id" not in first_keys
