"""Hard negatives against all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialguard.llm import negatives

KINDS = "vec_id long, embedding array<float>, label int"


def _expected(rows, every, positives=5, wanted=10):
    good = [(i, np.floor(256 * np.array(x, float)).astype(int), y) for i, x, y in rows
            if y is not None and x and all(v is not None and math.isfinite(v) for v in x)]
    out = set()
    for i, x, y in good:
        if i % every:
            continue
        scored = sorted((-int(x @ v), j, z) for j, v, z in good if j != i and len(v) == len(x))
        for score, positive, _ in [s for s in scored if s[2] == y][:positives]:
            fits = [s for s in scored if s[2] != y and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out |= {(i, positive, k, s[1], -score, -s[0]) for k, s in enumerate(fits[:wanted], 1)}
    return out


@pytest.mark.parametrize("rows_per_shard", [negatives.ROWS, 300])
def test_negatives_equal_all_pairs(spark, monkeypatch, rows_per_shard):
    monkeypatch.setattr(negatives, "ROWS", rows_per_shard)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng, rows = np.random.default_rng(5), []
    centres = rng.standard_normal((12, 24))
    for i in range(1200):
        hot = i % 3 == 0  # a third of all rows are near copies, with two labels
        x = centres[0] + 0.02 * rng.standard_normal(24) if hot else centres[i % 12] + rng.standard_normal(24)
        rows.append((i, (x / np.linalg.norm(x)).astype("f4").tolist(), i % 2 if hot else int(rng.integers(4))))
    rows += [(1200 + i, rows[7][1], i % 3) for i in range(60)]
    rows += [(2000, None, 1), (2010, [], 1), (2020, [math.nan] * 24, 1), (2030, [None] + [0.1] * 23, 1),
             (2040, [0.0] * 24, 1), (2050, rows[1][1], None), (2060, [0.5, -0.25, 0.1], 1), (2070, [0.4, -0.2, 0.1], 1),
             (2080, [0.2, -0.1, 0.1], 2)]
    table = spark.createDataFrame(rows, KINDS).withColumn("code", F.lit("clash"))
    found = [tuple(r) for r in negatives.hard_negatives(table, "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows, 10)


def test_intervals_hold_and_rule_out_most_rows():
    rng = np.random.default_rng(6)
    x = np.floor(256 * rng.standard_normal((4000, 100)))
    x[:40] = np.floor(x[40] + 20 * rng.standard_normal((40, 100)))
    x[50] = 0
    middle, slack = negatives.intervals(*negatives.codes(x), x[40])
    true = x @ x[40]
    assert (np.abs(true - middle) <= slack).all()
    assert (middle + slack >= np.sort(true)[-20]).mean() < 0.05


def test_no_rows_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], KINDS), "true").count() == 0
    assert negatives.hard_negatives(spark.createDataFrame([(1, [1.0], 1)], KINDS), "true").count() == 0
