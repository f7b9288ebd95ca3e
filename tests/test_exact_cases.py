"""Small inputs built here, with exact expected results."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mlcycle.functions.columns import label_by_cut, md5_bucket, rule_prediction
from mlcycle.operators.asof import asof_join, latest_row_per_key
from mlcycle.operators.auc import binned_auc, exact_auc
from mlcycle.operators.drift import SIDE, VALUE, histogram, ks_distance, ks_sketch, psi
from mlcycle.operators.encoding import encode, frequency_index
from mlcycle.operators.features import customer_features
from mlcycle.plans.events import summarize_events


def samples(spark, base, cur):
    rows = [(0, float(v)) for v in base] + [(1, float(v)) for v in cur]
    return spark.createDataFrame(rows, f"{SIDE} int, {VALUE} double")


def test_ks_disjoint_samples(spark):
    assert ks_distance(samples(spark, [1, 1, 1], [2, 2, 2]), []).first()["ks"] == 1.0


def test_ks_symmetric_and_zero_on_identical(spark):
    a, b = [1, 2, 2, 3, 7, 9], [2, 3, 3, 4, 10]
    one = ks_distance(samples(spark, a, b), []).first()["ks"]
    two = ks_distance(samples(spark, b, a), []).first()["ks"]
    assert math.isclose(one, two)
    assert ks_distance(samples(spark, a, a), []).first()["ks"] == 0.0


def test_ks_split_matches_direct(spark):
    rows = [(0, None, float(v)) for v in [1, 2, 3, 4, 5, 6]]
    rows += [(1, "a", float(v)) for v in [2, 2, 9]] + [(1, "b", float(v)) for v in [0, 6, 6.5]]
    df = spark.createDataFrame(rows, f"{SIDE} int, day string, {VALUE} double")
    split = {r["day"]: r["ks"] for r in ks_distance(df, [], split_cols=["day"]).collect()}
    for day in ("a", "b"):
        direct = ks_distance(df.filter((F.col(SIDE) == 0) | (F.col("day") == day)).drop("day"), []).first()["ks"]
        assert math.isclose(split[day], direct)


def test_ks_sketch_close_to_exact(spark):
    base = [i * 0.37 % 50 for i in range(3000)]
    cur = [i * 0.53 % 60 for i in range(2000)]
    df = samples(spark, base, cur)
    exact = ks_distance(df, []).first()["ks"]
    approx = ks_sketch(df, []).first()["ks"]
    assert abs(exact - approx) <= 0.01


def test_psi_known_value(spark):
    got = psi(samples(spark, [1, 2, 3, 4, 5], [1, 2, 2, 4, 6]), []).first()["psi"]
    assert math.isclose(got, 3.500877834, rel_tol=1e-8)


def test_psi_constant_baseline_and_identical(spark):
    assert psi(samples(spark, [1, 1, 1], [2, 2, 2]), []).first()["psi"] == 0.0
    assert psi(samples(spark, [1, 2, 3], [1, 2, 3]), []).first()["psi"] == 0.0


def test_histogram_bins_clamp(spark):
    hist = histogram(samples(spark, [0, 10], [0, -0.5, 10, 12, -1.5, -11]), []).orderBy("bin").collect()
    assert len(hist) == 10
    assert hist[0]["current_count"] == 4 and hist[9]["current_count"] == 2
    assert sum(r["baseline_count"] for r in hist) == 2


def test_exact_auc_with_ties(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.1, 0), (None, 1), (float("nan"), 0), (0.5, None)]
    df = spark.createDataFrame(rows, "score double, label int")
    r = exact_auc(df, []).first()
    assert (r["n_pos"], r["n_neg"]) == (2, 2)
    assert math.isclose(r["auc"], (2 + 1.5) / 4)
    assert binned_auc(df, []).first()["auc"] == pytest.approx(r["auc"], abs=0.01)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label int")
    assert exact_auc(df, []).first()["auc"] is None


def test_label_rule_boundaries(spark):
    df = spark.createDataFrame([(135.0,), (135.01,), (None,), (float("nan"),)], "amount double")
    got = [r[0] for r in df.select(label_by_cut("amount")).collect()]
    assert got == [0, 1, None, 0]


def test_rule_prediction_inclusive(spark):
    df = spark.createDataFrame([(0.2,), (0.7,), (0.8,), (None,), (float("nan"),)], "score double")
    assert [r[0] for r in df.select(rule_prediction("score", 0.7)).collect()] == [0, 1, 1, 0, 0]


def test_md5_bucket_matches_python(spark):
    import hashlib
    keys = ["C000000007", "C000000123", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(md5_bucket("k")).collect()]
    want = [int(hashlib.md5(k.encode("utf-8")).hexdigest()[:8], 16) % 100 for k in keys]
    assert got == want


def test_event_summary(spark):
    r = summarize_events(spark.createDataFrame([(0,), (1,), (1,)], "label int")).first()
    assert (r["n_events"], r["positive_labels"]) == (3, 2)
    r = summarize_events(spark.createDataFrame([], "label int")).first()
    assert (r["n_events"], r["positive_labels"]) == (0, 0)


def test_customer_features_null_amounts(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("A", t, None), ("A", t, None)], "customer_id string, event_ts timestamp, amount double")
    r = customer_features(df).first()
    assert (r["event_count_30d"], r["avg_amount_30d"]) == (2, 0.0)


def test_asof_join_edge_cases(spark):
    def ts(m):
        return dt.datetime(2025, 1, 1, 0, m)
    hist = spark.createDataFrame([("A", ts(10), 1, 100.0), ("A", ts(20), 2, None), ("A", ts(30), 3, 300.0)],
                                 "k string, fts timestamp, c long, m double")
    labels = spark.createDataFrame([(1, "A", ts(5)), (2, "A", ts(10)), (3, "A", ts(15)), (4, "A", ts(15)),
                                    (5, "A", ts(25)), (6, "B", ts(15)), (7, "A", None)],
                                   "id int, k string, lts timestamp")
    got = {r["id"]: (r["c"], r["m"]) for r in asof_join(labels, hist, key="k", left_ts="lts", right_ts="fts",
                                                          values=["c", "m"], time_bucket="7 minutes").collect()}
    assert got == {1: (None, None), 2: (1, 100.0), 3: (1, 100.0), 4: (1, 100.0), 5: (2, None),
                   6: (None, None), 7: (None, None)}
    strict = {r["id"]: r["c"] for r in asof_join(labels, hist, key="k", left_ts="lts", right_ts="fts",
                                                   values=["c", "m"], inclusive=False).collect()}
    assert strict[2] is None and strict[5] == 2
    aged = {r["id"]: r["c"] for r in asof_join(labels, hist, key="k", left_ts="lts", right_ts="fts",
                                                 values=["c", "m"], max_age="4 minutes").collect()}
    assert aged[3] is None and aged[2] == 1


def test_latest_row_prefers_known_time(spark):
    df = spark.createDataFrame([("A", None, 1), ("A", dt.datetime(2025, 1, 1), 2), ("B", None, 3), (None, None, 4)],
                               "k string, t timestamp, v int")
    got = {r["k"]: r["v"] for r in latest_row_per_key(df, "k", "t").collect()}
    assert got == {"A": 2, "B": 3, None: 4}


def test_region_encoding_fixture(spark):
    fit = spark.createDataFrame([("NA",), ("NA",), ("EMEA",), ("APAC",), (None,)], "region string")
    apply = spark.createDataFrame([("NA",), ("APAC",), ("EMEA",), ("LATAM",), (None,)], "region string")
    got = {r["region"]: (r["region_index"], r["one_hot"]) for r in encode(apply, frequency_index(fit, "region"),
                                                                            "region").collect()}
    assert got == {"NA": (0, [1.0, 0.0, 0.0]), "APAC": (1, [0.0, 1.0, 0.0]), "EMEA": (2, [0.0, 0.0, 1.0]),
                   "LATAM": (3, [0.0, 0.0, 0.0]), None: (3, [0.0, 0.0, 0.0])}


def test_event_history_of_busy_customers_and_infinite_amounts(spark, monkeypatch):
    """Made-up events of one busy and some quiet customers, against a plain version."""
    import random
    from mlcycle.operators.features import feature_history_per_event
    draw, start = random.Random(1), dt.datetime(2025, 1, 1)
    rows = [("busy" if k % 3 else f"C{k % 7}", start + dt.timedelta(minutes=draw.randrange(90 * 1440) // 30 * 30),
             draw.choice([1.5, 20.0, -3.0, 1e15, None, float("nan")])) for k in range(400)]
    rows += [("busy", start + dt.timedelta(days=20), float("inf")), ("busy", start + dt.timedelta(days=50), 7.0), rows[0]]
    events = spark.createDataFrame(rows, "customer_id string, event_ts timestamp, amount double")
    want = []
    for who, at, _ in rows:
        inside = [x for c, t, x in rows if c == who and at - dt.timedelta(days=30) <= t <= at]
        known = [x for x in inside if x is not None and x == x]
        want.append((who, at, len(inside), sum(known) / len(known) if known else None))
    for limit in (1_000_000, 1):
        found = feature_history_per_event(events, bucket_rows=limit).collect()
        for a, b in zip(sorted(map(tuple, found), key=repr), sorted(want, key=repr), strict=True):
            assert a[:3] == b[:3] and (a[3] == b[3] or a[3] == pytest.approx(b[3]))


def test_publishing_keeps_the_earlier_content_until_all_is_written(spark, tmp_path):
    from mlcycle.sources.catalog import ensure_database, publish_named_table
    ensure_database(spark, "published_test")
    publish_named_table(spark.range(3), "published_test.numbers")
    reader = spark.table("published_test.numbers")
    with pytest.raises(Exception, match="made to fail"):
        publish_named_table(spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) id"), "published_test.numbers")
    assert spark.table("published_test.numbers").count() == 3
    publish_named_table(spark.range(9), "published_test.numbers")
    assert spark.table("published_test.numbers").count() == 9 and reader.count() == 3


def test_packaged_model_is_read_through_spark(spark, tmp_path):
    from mlcycle.models.custom import JsonThresholdModel, score_with_python_model
    folder = (tmp_path / "model").as_uri()
    JsonThresholdModel(0.4).save(spark, folder)
    log = spark.createDataFrame([(1, 0.4), (2, 0.3), (3, None)], "request_id int, score double")
    found = score_with_python_model(log, JsonThresholdModel.load(spark, folder), ["request_id"])
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 0), (3, 0)]
