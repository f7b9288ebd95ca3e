"""Jobs over whole tables against the same results worked out row by row in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pandas as pd
import pytest

from mlcycle.plans import features, monitor

CUT = pd.Timestamp("2025-03-01", tz="UTC")
FEATURES = ["event_count_30d", "avg_amount_30d"]


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name):
    """A table's rows as dictionaries, with None for missing values and NaN kept in doubles."""
    import pyarrow.parquet as pq
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def same(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def finite(x):
    return x is not None and x == x


def distances(base, current):
    """KS and PSI of two samples."""
    if not base or not current:
        return None, None
    base, current = sorted(base), sorted(current)
    ks = max(abs(bisect_right(base, x) / len(base) - bisect_right(current, x) / len(current)) for x in {*base, *current})
    low, width = base[0], (base[-1] - base[0]) / 10
    if width == 0:
        return ks, 0.0
    psi = 0.0
    bins = [[min(max(math.floor((x - low) / width), 0), 9) for x in side] for side in (base, current)]
    for k in range(10):
        p, q = (max(side.count(k) / len(side), 1e-8) for side in bins)
        psi += (q - p) * math.log(q / p)
    return ks, psi


def expected_checks(folder, daily):
    log = table(folder, "inference_log")
    checks = {tuple(c[k] for k in ("feature_name", "metric_name", "slice_column", "threshold"))
              for c in table(folder, "drift_thresholds")}
    expected = {}
    for feature, metric, column, threshold in checks:
        samples = defaultdict(lambda: ([], defaultdict(list)))
        for r in log:
            value = r[column] if column else None
            if column and value is None:
                continue
            base, current = samples[value]
            is_current = r["scored_ts"] >= CUT
            side = current[r["scored_ts"].date() if daily else None] if is_current else base
            if finite(r[feature]):
                side.append(float(r[feature]))
        for value, (base, current) in samples.items():
            for day in current if daily else [None]:
                now = current[day]
                found = distances(base, now)[metric == "psi"]
                key = (day, feature, metric, column, value)
                expected[key] = (len(base), len(now), found, found is not None and found > threshold)
    return expected


def test_monitoring_metrics(spark, folder):
    expected = expected_checks(folder, daily=False)
    rows = monitor.monitor_inference_log(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        n_base, n_now, value, alert = expected[None, r.feature_name, r.metric_name, r.slice_column, r.slice_value]
        assert (r.n_baseline, r.n_current, r.is_alert) == (n_base, n_now, alert) and same(r.metric_value, value), r


def test_daily_alerts(spark, folder):
    expected = expected_checks(folder, daily=True)
    rows = monitor.alerts_daily(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        _, _, value, alert = expected[r.alert_day, r.feature_name, r.metric_name, r.slice_column, r.slice_value]
        assert r.is_alert == alert and same(r.metric_value, value), r


def histories(folder):
    """Per customer: the sorted times of the feature versions, and the rows published at each."""
    at = defaultdict(lambda: defaultdict(list))
    for r in table(folder, "feature_snapshots"):
        if r["customer_id"] is not None and r["feature_ts"] is not None:
            at[r["customer_id"]][r["feature_ts"]].append((r["event_count_30d"], r["avg_amount_30d"]))
    return {customer: (sorted(versions), versions) for customer, versions in at.items()}


def newest(history, customer, ts, strict=False):
    """The time and rows of the newest version at (or strictly before) an instant."""
    times, versions = history.get(customer, ([], {}))
    k = (bisect_left if strict else bisect_right)(times, ts) if ts is not None else 0
    return (times[k - 1], versions[times[k - 1]]) if k else (None, [(None, None)])


@pytest.mark.parametrize("job", [features.point_in_time_join, features.pit_join_strict, features.pit_join_max_age,
                                 features.pit_join_collapsed])
def test_point_in_time_joins(spark, folder, job):
    history = histories(folder)
    labels = table(folder, "bronze_events")
    result = job(spark, folder).toArrow().to_pylist()
    keys = [(r["customer_id"], r["event_ts"]) for r in labels]
    found = [(r["customer_id"], r["label_ts"]) for r in result]
    if job is features.pit_join_collapsed:
        keys = set(keys)
    assert sorted(map(repr, found)) == sorted(map(repr, keys))
    for r in result:
        at, rows = newest(history, r["customer_id"], r["label_ts"], strict=job is features.pit_join_strict)
        if job is features.pit_join_max_age and at and r["label_ts"] - at > pd.Timedelta(days=7):
            at, rows = None, [(None, None)]
        assert repr(tuple(r[f] for f in FEATURES)) in map(repr, rows), r
        if job is features.pit_join_strict:
            assert r["feature_ts"] == at


def test_serving_skew(spark, folder):
    history = histories(folder)
    expected = defaultdict(lambda: [0, 0, []])
    for r in table(folder, "inference_log"):
        at, rows = newest(history, r["customer_id"], r["scored_ts"])
        for k, feature in enumerate(FEATURES):
            entry = expected[feature, r["scored_ts"].date()]
            entry[0] += 1
            entry[1] += at is None
            gaps = [abs(r[feature] - row[k]) for row in rows if finite(row[k]) and finite(r[feature])]
            entry[2] += [min(gaps)] if gaps else []
    rows = monitor.training_serving_skew(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        n, no_version, gaps = expected[r.feature_name, r.score_day]
        assert (r.n_requests, r.n_no_version, r.n_compared, r.n_equal) == (n, no_version, len(gaps), gaps.count(0)), r
        assert same(r.mean_gap, sum(gaps) / len(gaps) if gaps else None), r


def rounded(rows):
    return sorted(((r.customer_id, r.feature_ts, r.event_count_30d, r.avg_amount_30d and round(r.avg_amount_30d, 6))
                   for r in rows.collect()), key=repr)


def test_refreshed_versions_complete_the_feature_table(spark, folder):
    import os

    from mlcycle.session import dataset_dir
    bronze = spark.read.parquet(f"{folder}/bronze_events.parquet")
    versions = features.feature_history_days(spark, folder)
    for _ in range(2):
        refreshed = features.feature_version_refresh(spark, folder)
        stored = spark.read.parquet(os.path.join(dataset_dir(spark, folder), "daily_features"))
        assert rounded(stored) == rounded(versions)
    seen, new = defaultdict(set), defaultdict(set)
    for r in bronze.selectExpr("customer_id", "cast(event_ts as date) day", "ingest_ts < '2025-03-25' old").distinct().collect():
        if r.customer_id is not None and r.day is not None:
            (seen if r.old else new)[r.customer_id].add(r.day)
    expected = {}
    for r in versions.selectExpr("customer_id", "cast(feature_ts as date) midnight").collect():
        day = r.midnight - pd.Timedelta(days=1).to_pytimedelta()
        if any(0 <= (day - d).days < 30 for d in new[r.customer_id]):
            expected[r.customer_id, r.midnight] = day not in seen[r.customer_id]
    assert {(r.customer_id, r.midnight): r.is_new for r in refreshed.selectExpr(
        "customer_id", "cast(feature_ts as date) midnight", "is_new").collect()} == expected
