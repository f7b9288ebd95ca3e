"""Edge cases of drift, ROC AUC, the region encoding and spread trials.  All rows are made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Row
from mlcycle.operators import drift as drift_operators
from mlcycle.operators.auc import binned_auc, exact_auc
from mlcycle.plans import drift, monitor


def test_binned_auc_separates_close_frequent_scores(spark):
    scores = [(0.5, 0)] * 900 + [(0.5, 1)] * 90 + [(0.5001, 1)] * 900 + [(0.5001, 0)] * 90
    scores += [(k / 5000, k % 2) for k in range(3000)]
    rows = spark.createDataFrame(scores, "score double, label int")
    exact, binned = exact_auc(rows, []).first().auc, binned_auc(rows, []).first().auc
    assert abs(exact - binned) < 0.01


def test_pair_counts_beyond_a_long(spark):
    from mlcycle.operators.auc import _auc_from_running
    run = spark.createDataFrame([(4_000_000_000, 0, 4_000_000_000), (0, 4_000_000_000, 4_000_000_000)],
                                "pos long, neg long, cum_neg long")
    assert _auc_from_running(run, []).first().auc == 1.0


@pytest.mark.parametrize("query", [drift.ks_drift, drift.ks_drift_sketch, drift.psi_drift])
def test_two_empty_sides_are_an_error(spark, tmp_path, query):
    spark.createDataFrame([], "event_ts timestamp, amount double").write.parquet(str(tmp_path / "bronze_events.parquet"))
    with pytest.raises(Exception, match="a sample is empty"):
        query(spark, str(tmp_path)).collect()


def test_a_day_without_values_keeps_its_alert_row(spark, tmp_path):
    day = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    rows = [Row(scored_ts=dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc), region="NA", avg_amount_30d=5.0),
            Row(scored_ts=day, region="NA", avg_amount_30d=None)]
    spark.createDataFrame(rows, "scored_ts timestamp, region string, avg_amount_30d double").selectExpr(
        "*", "'FR' country", "1L event_count_30d", "0.5D score").write.parquet(str(tmp_path / "inference_log.parquet"))
    spark.createDataFrame([("avg_amount_30d", "ks", None, 0.1), ("avg_amount_30d", "psi", "region", 0.1)],
                          "feature_name string, metric_name string, slice_column string, threshold double").write.parquet(
        str(tmp_path / "drift_thresholds.parquet"))
    found = monitor.alerts_daily(spark, str(tmp_path)).collect()
    assert sorted((r.alert_day, r.metric_name, r.slice_value, r.metric_value, r.is_alert) for r in found) == [
        (day.date(), "ks", None, None, False), (day.date(), "psi", "NA", None, False)]


def test_monitoring_counts_few_single_values(spark, tmp_path, monkeypatch):
    draw, n = np.random.default_rng(8), 20_000
    score, current = draw.random(n), np.arange(n) % 2 == 1
    spark.createDataFrame([(float(s), 40 * int(c)) for s, c in zip(score, current)], "score double, day int").selectExpr(
        "timestamp'2025-02-01 00:00:00' + make_interval(0, 0, 0, day) scored_ts", "'NA' region", "'FR' country", "score",
        "if(score > 0.5, 1.0D, 0.0D) prediction", "1 label").write.parquet(str(tmp_path / "inference_log.parquet"))
    checks = [(f, m, s, 0.5) for f in ("score", "prediction") for m in ("ks", "psi") for s in (None, "region")]
    spark.createDataFrame(checks, "feature_name string, metric_name string, slice_column string, threshold double").write.parquet(
        str(tmp_path / "drift_thresholds.parquet"))
    single, totals = [], drift_operators.running_totals
    monkeypatch.setattr(drift_operators, "running_totals", lambda counts, *rest: single.append(counts.count()) or totals(counts, *rest))
    found = monitor.monitor_inference_log(spark, str(tmp_path)).collect()
    assert len(found) == len(checks) and not any(r.is_alert for r in found)
    for name, values in (("score", score), ("prediction", (score > 0.5).astype(float))):
        right = dict(zip(("ks", "psi"), brute_force_drift(values[~current], values[current])))
        for r in found:
            assert r.feature_name != name or r.metric_value == pytest.approx(right[r.metric_name], abs=1e-9)
    assert len(single) == 1 and single[0] < 0.2 * 2 * n  # each score stands in two slices


def test_deliveries_merge_to_events(spark, tiny_dir):
    from mlcycle.plans.events import merge_deliveries
    noon, later = dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 2)
    nan = float("nan")
    rows = [("C1", noon, 5.0, "EMEA", 1, None, later), (" c1\u00a0", noon, 5.0, "emea ", 1, "web", noon),
            ("C1", noon, 5.0, "N/A", 1, "web", noon), ("  ", None, nan, None, None, None, later),
            (None, None, nan, "mars", None, None, noon)]
    found = merge_deliveries(spark.createDataFrame(
        rows, "customer_id string, event_ts timestamp, amount double, region string, label int, channel string, "
              "ingest_ts timestamp")).collect()
    assert sorted((r.customer_id or "", r.region or "", r.channel or "", r.n_deliveries) for r in found) == [
        ("", "", "", 2), ("C1", "", "web", 1), ("C1", "EMEA", "web", 2)]
    assert all(r.first_ingest_ts == noon for r in found)
    bronze = spark.read.parquet(f"{tiny_dir}/bronze_events.parquet")
    merged = merge_deliveries(bronze)
    assert merged.agg({"n_deliveries": "sum"}).first()[0] == bronze.count()
    assert merged.count() == merge_deliveries(bronze.unionByName(bronze)).count()


def test_windows_across_midnight_are_whole_and_tasks_stay_small(spark):
    from mlcycle.operators.features import sliding_window_counts, sliding_window_history
    events = spark.range(2_000).selectExpr(
        "if(id % 5 = 0, NULL, concat('c', id % 3)) AS customer_id", "double(id) AS amount",
        "if(id % 97 = 0, NULL, timestamp_seconds(1740787200 + (id - 1000) * 61)) AS event_ts")
    found = sliding_window_history(events, rows_per_task=50)
    assert found.rdd.getNumPartitions() == 40
    order = lambda df: sorted(map(str, df.collect()))
    assert order(found) == order(sliding_window_counts(events))


def brute_force_drift(before, after):
    """KS and PSI of two samples from their definitions."""
    at = np.unique(np.concatenate([before, after]))
    share = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (before, after)]
    low, high = before.min(), before.max()
    if low == high:
        return np.abs(share[0] - share[1]).max(), 0.0
    p, q = (np.maximum(np.bincount(np.clip(np.floor((x - low) / ((high - low) / 10)), 0, 9).astype(int), minlength=10) / len(x), 1e-8)
            for x in (before, after))
    return np.abs(share[0] - share[1]).max(), ((q - p) * np.log(q / p)).sum()


def test_sliced_metrics_count_few_single_values(spark, monkeypatch):
    draw, n = np.random.default_rng(6), 20_000
    side = draw.random(n) < 0.4
    columns = {"even": draw.normal(size=n) + 0.2 * side, "outliers": np.where(draw.random(n) < 0.005, 1e12, draw.normal(size=n)),
               "huddled": np.where(draw.random(n) < 0.9, 5 + 1e-9 * draw.random(n), 1e6 * draw.random(n)),
               "few": draw.integers(0, 3, n).astype(float), "constant": np.full(n, 7.0)}
    place = draw.choice(["a", "b", "late"], n, p=[0.7, 0.2, 0.1])
    side |= place == "late"
    rows = [(bool(s), None if k % 50 == 0 else str(p), *(None if k % 31 == 0 else float("nan") if k % 37 == 0 else float(x) for x in v))
            for k, (s, p, *v) in enumerate(zip(side, place, *columns.values()))]
    rows += [(True, "missing", *[None] * len(columns)), (None, "a", *[1e15] * len(columns))]
    log = spark.createDataFrame(rows, f"current boolean, place string, {', '.join(f'{c} double' for c in columns)}")
    single, totals = [], drift_operators.running_totals
    monkeypatch.setattr(drift_operators, "running_totals", lambda counts, *rest: single.append(counts.count()) or totals(counts, *rest))
    found = {(r.feature_name, r.slice_value): r for r in
             drift_operators.sliced_metrics(log, list(columns), ["place"], log.current).collect()}
    assert len(found) == 5 * len(columns)
    index = np.arange(n)
    there, named = (index % 31 != 0) & (index % 37 != 0), index % 50 != 0
    for (name, value), r in found.items():
        rows_of = there & ((named & (place == value)) if value else True)
        before, after = columns[name][rows_of & ~side], columns[name][rows_of & side]
        assert (r.n_baseline, r.n_current) == (len(before), len(after))
        if len(before) and len(after):
            ks, psi = brute_force_drift(before, after)
            assert r.ks == pytest.approx(ks, abs=1e-12) and r.psi == pytest.approx(psi, abs=1e-9)
        else:
            assert r.ks is None and r.psi is None
    # Each value stands in two slices.  Those huddled in one step are counted singly, of the others a few.
    assert len(single) == 1 and single[0] < 1.2 * 2 * n
