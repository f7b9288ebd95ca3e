"""Stored feature histories, withdrawn loads, replayed decisions and repeated training."""

import math

import pytest

from compare import rows_of_spark
from mlcycle.models.custom import JsonThresholdModel, load_packages, register_packages, replay_decisions
from mlcycle.operators.asof import asof_join, store_history
from mlcycle.operators.features import feature_history_daily
from mlcycle.plans import features, repair, training


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_stored_history_stays_in_place(spark, tiny_dir):
    labels = spark.read.parquet(f"{tiny_dir}/bronze_events.parquet").select("customer_id", "event_ts")
    history = spark.read.parquet(f"{tiny_dir}/feature_snapshots.parquet").dropDuplicates(["customer_id", "feature_ts"])
    stored = store_history(history, "default.test_history", key="customer_id", ts="feature_ts", values=["event_count_30d"], parts=5)
    again = store_history(history.limit(0), "default.test_history", key="customer_id", ts="feature_ts",
                          values=["event_count_30d"], parts=5)
    assert again == stored
    for options in ({}, {"inclusive": False, "version_ts_as": "at"}, {"max_age": "7 days", "age_seconds_as": "age"}):
        found = asof_join(labels, stored, key="customer_id", left_ts="event_ts", values=["event_count_30d"], **options)
        assert rows_of_spark(found) == rows_of_spark(asof_join(
            labels, history, key="customer_id", left_ts="event_ts", right_ts="feature_ts", values=["event_count_30d"], **options))
    plan = asof_join(labels, stored, key="customer_id", left_ts="event_ts", values=["event_count_30d"])
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "test_history" in line]
    assert len(scans) == 2
    for i in scans:  # no exchange lies between a stored table and the window that reads it
        assert "Bucketed: true" in lines[i]
        above = operators_above(lines, i)
        assert "Exchange" not in "".join(above[:next(k for k, line in enumerate(above) if "Window" in line)])


def operators_above(lines, i):
    """The lines of a printed plan from the parent of line ``i`` up to the root."""
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    above = []
    for k in reversed(range(i)):
        if depth[k] < depth[i]:
            above.append(lines[k])
            i = k
    return above


def versions_of(df):
    """Count and mean by customer and time.  Sums may differ in the last digits with the order of rows."""
    return {(r.customer_id, r.feature_ts): (r.event_count_30d, pytest.approx(r.avg_amount_30d, nan_ok=True)) for r in df.collect()}


def stored_versions(spark, tables):
    return versions_of(spark.read.parquet(tables.features))


def plain(versions):
    return {key: (n, mean.expected) for key, (n, mean) in versions.items()}


def test_withdrawn_loads_leave_no_trace(spark, folder):
    bronze = spark.read.parquet(f"{folder}/bronze_events.parquet")
    days = [str(d) for (d,) in bronze.selectExpr("date(ingest_ts) d").distinct().orderBy("d").collect()]
    day = repair.FAULTY_DAY if repair.FAULTY_DAY in days else days[len(days) // 2]
    remaining = bronze.filter(f"date(ingest_ts) != '{day}'")
    old, new = (versions_of(feature_history_daily(df)) for df in (bronze, remaining))
    gone = bronze.filter(f"date(ingest_ts) = '{day}'").selectExpr("customer_id", "date(event_ts) d").collect()

    tables = repair.load_tables(spark, folder)
    for _ in range(2):
        result = repair.bad_load_rollback(spark, folder, day).collect()
        assert plain(stored_versions(spark, tables)) == new
        assert spark.table(tables.training).count() == spark.table(tables.loads).count() == remaining.count()
        assert spark.table(tables.withdrawn).count() == len(gone)
        applied = plain(old)
        for customer, at, n, is_deleted, *values in result:
            covered = [1 for g in gone if g.customer_id == customer and g.d and 0 < (at.date() - g.d).days <= 30]
            assert n == len(covered) > 0
            assert is_deleted == ((customer, at) not in new)
            applied[customer, at] = tuple(values)
            if is_deleted:
                assert values == [None, None]
                del applied[customer, at]
        assert applied == new
    tables.restore(spark, day)
    assert plain(stored_versions(spark, tables)) == old
    assert spark.table(tables.loads).count() == bronze.count() and spark.table(tables.withdrawn).isEmpty()


def test_day_that_loses_all_versions(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2025-01-01 10:00:00", 1.0, "2025-01-02 00:00:00"),
                                  ("a", "2025-01-05 10:00:00", 3.0, "2025-01-06 00:00:00")],
                                 "customer_id string, event_ts string, amount double, ingest_ts string").selectExpr(
        "customer_id", "timestamp(event_ts) event_ts", "amount", "'NA' region", "1 label", "timestamp(ingest_ts) ingest_ts")
    tables = repair.LoadTables("default.one_loads", "default.one_withdrawn", "default.one_training", str(tmp_path / "features"))
    tables.create(rows)
    assert [r.is_deleted for r in tables.withdraw(spark, "2025-01-06").collect()] == [True]
    assert list(plain(stored_versions(spark, tables)).values()) == [(1, 1.0)]
    assert tables.withdraw(spark, "2025-01-09").isEmpty()  # nothing was loaded on that day


def test_candidate_replay(spark, folder):
    log = spark.read.parquet(f"{folder}/inference_log.parquet").select("score", "prediction", "label").collect()
    rules = {r.model_uri: r.threshold for r in spark.read.parquet(f"{folder}/model_candidates.parquet").collect()
             if r.threshold is not None and not math.isnan(r.threshold)}
    expected = []
    for uri, threshold in rules.items():
        pairs = [(float(r.score is not None and r.score >= threshold), r.prediction, r.label) for r in log]
        changed = [p for p in pairs if p[1] in (0.0, 1.0) and p[0] != p[1]]
        expected.append((uri, threshold, len(log), sum(p[0] == 1 for p in pairs), len(changed),
                         sum(p[2] == p[0] for p in changed), sum(p[2] == p[1] for p in changed)))
    assert rows_of_spark(training.candidate_replay(spark, folder)) == sorted(expected, key=repr)


def test_replay_of_a_users_model_and_an_empty_log(spark):
    register_packages(spark, {"low": JsonThresholdModel(0.2), "high": JsonThresholdModel(0.9)}, "default.test_models")
    models = load_packages(spark, "default.test_models", JsonThresholdModel)
    log = spark.createDataFrame([(0.5, 0.0, 1), (0.95, None, 1), (None, 1.0, 0)], "score double, prediction double, label int")
    assert rows_of_spark(replay_decisions(log, models)) == [("high", 3, 1, 1, 1, 0), ("low", 3, 2, 2, 2, 0)]
    assert rows_of_spark(replay_decisions(log.limit(0), models)) == [("high", 0, 0, 0, 0, 0), ("low", 0, 0, 0, 0, 0)]


def test_walk_forward_retraining(spark, tiny_dir):
    bronze = spark.read.parquet(f"{tiny_dir}/bronze_events.parquet")
    cuts = ("2025-02-15T00:00:00", "2025-03-15T00:00:00")
    rows = training.walk_forward(bronze, cuts).orderBy("cut").collect()
    labelled = bronze.filter("label is not null")
    assert [r.n_train for r in rows] == [labelled.filter(f"ingest_ts < '{c}'").count() for c in cuts]
    assert [r.n_test for r in rows] == [labelled.filter(f"event_ts >= '{cuts[0]}' and event_ts < '{cuts[1]}'").count(),
                                        labelled.filter(f"event_ts >= '{cuts[1]}'").count()]
    assert rows[0].retrained_auc == rows[0].first_auc
    assert all(0 <= a <= 1 for r in rows for a in (r.retrained_auc, r.first_auc))
    # Rows loaded later have no part in a cut's model: without them its scores of the same test rows are equal.
    early = training.walk_forward(bronze.filter(f"ingest_ts < '{cuts[1]}'"), cuts[:1]).first()
    assert early.n_train == rows[0].n_train
    nothing = training.walk_forward(bronze.limit(0), cuts).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0, 0, None, None)] * 2
