"""Models, splits and ranking metrics against brute-force references on
small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from trialguard.operators import metrics as me
from trialguard.operators import models as mo
from trialguard.operators import sampling as sa


def _labelled(spark, n=400, pos_rate=0.1, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < pos_rate else 0
        x = [rng.gauss(0.5 * y, 1.0), rng.gauss(-0.3 * y, 1.0), float(rng.randint(0, 3))]
        rows.append((f"NCT{i:08d}", y, *x))
    return spark.createDataFrame(rows, "nct_id string, label int, a double, b double, c double")


def test_stratified_split_quotas_and_layout_independence(spark):
    df = _labelled(spark, n=503)
    split = sa.stratified_split(df, 0.2, 42)
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n_pos = sum(v for (lab, _), v in counts.items() if lab == 1)
    n_neg = sum(v for (lab, _), v in counts.items() if lab == 0)
    test_total = counts.get((0, "test"), 0) + counts.get((1, "test"), 0)
    assert test_total == math.ceil(0.2 * (n_pos + n_neg))
    assert counts.get((1, "test"), 0) in (math.floor(0.2 * n_pos), math.floor(0.2 * n_pos) + 1)
    again = sa.stratified_split(df.repartition(7).orderBy(F.rand(3)), 0.2, 42)
    a = {r.nct_id: r.split for r in split.collect()}
    b = {r.nct_id: r.split for r in again.collect()}
    assert a == b


def test_folds_are_balanced_per_label(spark):
    df = _labelled(spark, n=211)
    folds = sa.stratified_folds(df, 5, 42)
    sizes = {}
    for r in folds.groupBy("label", "fold").count().collect():
        sizes.setdefault(r.label, []).append(r["count"])
    for label_sizes in sizes.values():
        assert max(label_sizes) - min(label_sizes) <= 1


def _newton_logistic(x, y, w, iters=100):
    """The minimiser of sum w_i logloss_i + 0.5 |b|^2 (intercept unpenalised)."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen @ beta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_regression_matches_the_penalised_objective(spark):
    df = _labelled(spark, n=300)
    feats = ["a", "b", "c"]
    weighted = sa.balanced_weights(df)
    model = mo.fit("logistic_regression", weighted, features=feats)
    pdf = weighted.toPandas()
    beta = _newton_logistic(pdf[feats].to_numpy(), pdf["label"].to_numpy(), pdf["weight"].to_numpy())
    got = np.array([c for _, c in mo.coefficients(model, feats)])
    assert np.allclose(got, beta, atol=1e-5)


def _scored(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = [(f"NCT{i:08d}", rng.randint(0, 1) if i % 7 else 1, round(rng.random(), 2))
            for i in range(n)]
    return spark.createDataFrame(rows, "nct_id string, label int, score double"), rows


def test_roc_auc_and_average_precision_match_brute_force(spark):
    df, rows = _scored(spark)
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    u = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    r = me.roc_auc(df).first()
    assert abs(r.auc - u / (len(pos) * len(neg))) < 1e-12
    thresholds = sorted({s for _, _, s in rows}, reverse=True)
    ap, prev = 0.0, 0.0
    for t in thresholds:
        tp = sum(1 for _, y, s in rows if s >= t and y == 1)
        fp = sum(1 for _, y, s in rows if s >= t and y == 0)
        rec = tp / len(pos)
        ap += (rec - prev) * tp / (tp + fp)
        prev = rec
    assert abs(me.pr_auc(df).first().average_precision - ap) < 1e-12
    curve = me.roc_curve(df).orderBy(F.desc("threshold")).collect()
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(curve, curve[1:]))


def test_auc_interval_brackets_the_auc(spark):
    df, _ = _scored(spark, n=500, seed=11)
    r = me.auc_interval(df, replicates=100).first()
    assert 0.0 <= r.auc_low <= r.auc <= r.auc_high <= 1.0


def test_nearest_neighbours_are_exact(spark):
    rng = random.Random(5)
    pts = [(f"P{i:04d}", rng.gauss(0, 1), rng.gauss(0, 1), float(rng.randint(0, 1))) for i in range(120)]
    pts += [("P9998", 0.0, 0.0, 0.0), ("P9999", 0.0, 0.0, 0.0)]  # a repeated point
    df = spark.createDataFrame(pts, "nct_id string, a double, b double, c double")
    got = {}
    for r in sa.nearest_neighbours(df, 5, ["a", "b", "c"]).collect():
        got.setdefault(r.nct_id, []).append((r.rank, r.neighbour_id))
    arr = {p[0]: np.array(p[1:]) for p in pts}
    for pid, x in arr.items():
        want = sorted((float(np.linalg.norm(x - y)), q) for q, y in arr.items() if q != pid)[:5]
        assert [q for _, q in sorted(got[pid])] == [q for _, q in want]


def test_smote_rows_lie_between_two_positives(spark):
    df = _labelled(spark, n=300, pos_rate=0.15)
    feats = ["a", "b", "c"]
    synth = sa.smote(df, k=5, ratio=1.0, seed=42, features=feats).toPandas()
    n_pos = df.filter("label = 1").count()
    n_neg = df.count() - n_pos
    assert len(synth) == n_neg - n_pos
    pos = df.filter("label = 1").toPandas().set_index("nct_id")
    for row in synth.itertuples(index=False):
        s = pos.loc[row.source_id, feats].to_numpy(dtype=float)
        n = pos.loc[row.neighbour_id, feats].to_numpy(dtype=float)
        x = np.array([getattr(row, f) for f in feats])
        d = n - s
        u = float(np.dot(x - s, d) / np.dot(d, d)) if np.dot(d, d) > 0 else 0.0
        assert -1e-9 <= u <= 1 + 1e-9
        assert np.allclose(s + u * d, x, atol=1e-9)


def test_refit_gives_the_same_scores(spark):
    df = sa.balanced_weights(_labelled(spark, n=300))
    feats = ["a", "b", "c"]
    for name in ("random_forest", "subsampled_boosting"):
        first = mo.score_rows(mo.fit(name, df, feats), df, feats).orderBy("nct_id").collect()
        second = mo.score_rows(mo.fit(name, df.repartition(3), feats), df, feats) \
            .orderBy("nct_id").collect()
        assert [r.score for r in first] == [r.score for r in second]


def test_fits_do_not_depend_on_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(mo, "ROWS_PER_PARTITION", 50)
    df, feats, scores = sa.balanced_weights(_labelled(spark, n=300)), ["a", "b", "c"], []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores.append([r.score for name in ("random_forest", "gradient_boosting", "subsampled_boosting")
                           for r in mo.score_rows(mo.fit(name, df, feats), df, feats).orderBy("nct_id").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == scores[1]


def test_neighbours_at_equal_distance_go_by_id(spark):
    points = [("Z", 0.0, 0.0), ("A0", 1.0, 0.0), ("A1", -1.0, 0.0), ("A2", 0.0, 1.0), ("A3", 0.0, -1.0)]
    df = spark.createDataFrame(points, "nct_id string, a double, b double")
    near = sa.nearest_neighbours(df, 2, ["a", "b"]).filter("nct_id = 'Z'").orderBy("rank").collect()
    assert [r.neighbour_id for r in near] == ["A0", "A1"]


def test_nearest_neighbours_with_many_identical_rows(spark):
    rng = random.Random(9)
    pts = [(f"Q{i:04d}", rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(60)]
    pts += [(f"D{i:04d}", 0.5, 0.5) for i in range(40)]  # forty identical rows
    pts += [("E0001", 0.5, 0.5000001)]
    df = spark.createDataFrame(pts, "nct_id string, a double, b double")
    got = {}
    for r in sa.nearest_neighbours(df, 5, ["a", "b"]).collect():
        got.setdefault(r.nct_id, []).append((r.rank, r.neighbour_id))
    arr = {p[0]: np.array(p[1:]) for p in pts}
    for pid, x in arr.items():
        want = sorted((float(np.linalg.norm(x - y)), q) for q, y in arr.items() if q != pid)[:5]
        assert [q for _, q in sorted(got[pid])] == [q for _, q in want]
