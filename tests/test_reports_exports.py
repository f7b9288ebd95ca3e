"""Quality reports, exports and model inputs against the same results worked out row by row in plain Python."""

import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from mlcycle.plans import drift, features, ingest, monitor, training
from mlcycle.sources.export import export_csv, read_exported_csv
from test_table_results import CUT, FEATURES, distances, finite, histories, newest, same, table


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def auc(rows):
    """Positives, negatives and the share of their pairs that the positive wins, ties counted half."""
    pos, neg = ([r["score"] for r in rows if r["label"] == k and finite(r["score"])] for k in (1, 0))
    wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
    return len(pos), len(neg), wins / (len(pos) * len(neg)) if pos and neg else None


def test_retrain_decision(spark, folder):
    log = table(folder, "inference_log")
    threshold, = {c["threshold"] for c in table(folder, "drift_thresholds")
                  if (c["feature_name"], c["metric_name"], c["slice_column"]) == ("score", "psi", None)}
    base = [r["score"] for r in log if r["scored_ts"] < CUT and finite(r["score"])]
    current = defaultdict(list)
    for r in log:
        if r["scored_ts"] >= CUT:
            current[r["model_version"]].append(r)
    rows = monitor.retrain_decision(spark, folder).collect()
    assert len(rows) == len(current)
    for r in rows:
        mine = current[r.model_version]
        psi, quality = distances(base, [x["score"] for x in mine if finite(x["score"])])[1], auc(mine)[2]
        assert same(r.psi, psi) and same(r.current_auc, quality)
        assert r.drift_alert == (psi is not None and psi > threshold)
        assert r.retrain == (r.drift_alert or (quality is not None and quality < 0.75))


def test_routes_compared_during_the_canary_period(spark, folder):
    routes = defaultdict(list)
    for r in table(folder, "inference_log"):
        if CUT <= r["scored_ts"] < pd.Timestamp("2025-03-20", tz="UTC"):
            routes[r["route"]].append(r)
    rows = monitor.canary_vs_stable_report(spark, folder).collect()
    assert len(rows) == len(routes)
    for r in rows:
        mine = routes[r.route]
        scores = [x["score"] for x in mine if finite(x["score"])]
        pos, neg, quality = auc(mine)
        assert (r.n_rows, r.n_customers, r.n_labelled) == (len(mine), len({x["customer_id"] for x in mine}), pos + neg)
        assert same(r.positive_rate, sum(x["prediction"] == 1.0 for x in mine) / len(mine)) and same(r.auc, quality)
        assert same(r.mean_score, sum(scores) / len(scores) if scores else None)


def test_quality_by_slice(spark, folder):
    slices = defaultdict(list)
    for r in table(folder, "inference_log"):
        for column in ("region", "country"):
            if r[column] is not None and r["label"] is not None and finite(r["score"]):
                slices[r["model_version"], column, r[column]].append(r)
    rows = monitor.model_quality_by_slice(spark, folder).collect()
    assert len(rows) == len(slices)
    for r in rows:
        pos, neg, quality = auc(slices[r.model_version, r.slice_column, r.slice_value])
        assert (r.n_pos, r.n_neg) == (pos, neg) and same(r.auc, quality)


def test_region_shift(spark, folder):
    rows = [r for r in table(folder, "bronze_events") if r["event_ts"] is not None]
    counts = Counter(r["region"] for r in rows if r["event_ts"] < CUT and r["region"] is not None)
    index = {region: k for k, region in enumerate(sorted(counts, key=lambda x: (-counts[x], x.encode())))}
    base, current = ([index.get(r["region"], len(index)) for r in rows if (r["event_ts"] >= CUT) == late] for late in (False, True))
    found, = drift.categorical_psi_region(spark, folder).collect()
    assert tuple(found)[:3] == (len(index), len(base), len(current)) and same(found.psi, distances(base, current)[1])


def test_request_bodies_hold_every_record_once(spark, folder):
    keys = ["customer_id", "region", "country", "event_count_30d", "avg_amount_30d"]
    bodies = ingest.scoring_request_export(spark, folder).collect()
    records = []
    for b in bodies:
        held = json.loads(b.body)["dataframe_records"]
        assert 1 <= b.n_records == len(held) <= ingest.REQUEST_BATCH and all(list(r) == keys for r in held)
        records += held
    assert len({b.batch_id for b in bodies}) == len(bodies)
    want = [[r[k] if k != "avg_amount_30d" or finite(r[k]) else None for k in keys] for r in table(folder, "inference_log")]
    assert Counter(map(repr, want)) == Counter(repr([r[k] for k in keys]) for r in records)


def test_exported_csv_reads_back_as_it_was(spark, folder):
    back = ingest.bronze_csv_export(spark, folder).toArrow().to_pylist()
    bronze = [{k: r[k] for k in ingest.BRONZE_COLUMNS} for r in table(folder, "bronze_events")]
    assert Counter(map(repr, ([*r.values()] for r in back))) == Counter(map(repr, ([*r.values()] for r in bronze)))


def test_published_snapshot(spark, folder):
    at, history = pd.Timestamp("2025-04-01", tz="UTC"), histories(folder)
    for _ in range(2):
        rows = features.publish_serving_snapshot(spark, folder).toArrow().to_pylist()
        current = {c: newest(history, c, at) for c in history}
        assert sorted(r["customer_id"] for r in rows) == sorted(c for c, (ts, _) in current.items() if ts)
        for r in rows:
            ts, versions = current[r["customer_id"]]
            assert (r["feature_ts"], r["snapshot_ts"]) == (ts, at)
            assert repr(tuple(r[f] for f in FEATURES)) in map(repr, versions)


def test_model_inputs(spark, folder):
    """Profiles and feature vectors are added to exactly the rows of the training set."""
    rows = features.pit_training_set(spark, folder).toArrow().to_pylist()
    profiles = {p["customer_id"]: (p["country"], p["segment"]) for p in table(folder, "customer_profiles")}

    def rounded(values):
        return repr([round(v, 6) if isinstance(v, float) and math.isfinite(v) else v for v in values])

    known = [[r["customer_id"], r["event_ts"], r["region"], r["label"], *[r[f] for f in FEATURES],
              *profiles.get(r["customer_id"], (None, None))] for r in rows]
    found = features.training_set_with_profile(spark, folder).toArrow().to_pylist()
    assert Counter(map(rounded, known)) == Counter(rounded(r.values()) for r in found)

    counts = Counter(r["region"] for r in rows if r["region"] is not None)
    regions = sorted(counts, key=lambda x: (-counts[x], x.encode()))
    vectors = [[r["customer_id"], r["event_ts"], r["label"], float(r["event_count_30d"]), r["avg_amount_30d"],
                *[float(r["region"] == region) for region in regions]] for r in rows]
    found = training.assemble_model_features(spark, folder).toArrow().to_pylist()
    assert Counter(map(rounded, vectors)) == Counter(rounded([*list(r.values())[:3], *r["features"]]) for r in found)


def test_no_exported_file_holds_more_rows_than_allowed(spark, tmp_path):
    rows = spark.range(25, numPartitions=1).selectExpr("id", "concat('line\\n', id) AS text")
    export_csv(rows, str(tmp_path / "csv"), rows_per_file=10)
    back = read_exported_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert sorted(map(tuple, back.collect())) == [(k, f"line\n{k}") for k in range(25)]
    sizes = back.groupBy("_metadata.file_path").count().select("count").collect()
    assert sorted(n for n, in sizes) == [5, 10, 10]
