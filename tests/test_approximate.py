"""The approximate jobs keep the error bounds that they promise."""

from __future__ import annotations

from collections import Counter

import pytest

from trialguard.operators.labels import reason_heavy_hitters, reason_words
from trialguard.operators.trials import distinct_conditions_approx
from trialguard.plans import common


def test_heavy_hitters_never_overcount_and_find_every_frequent_word(spark, small_dir):
    studies = common.stopped_studies(spark, small_dir)
    exact = Counter(r["word"] for r in reason_words(studies).collect())
    error, k = 0.5, 20  # summaries of 20 words, far fewer than there are
    got = {r["word"]: r["count"] for r in reason_heavy_hitters(studies, k, error).collect()}
    total = sum(exact.values())
    assert len(exact) > 2 * k
    assert all(exact[w] - error / 10 * total <= n <= exact[w] for w, n in got.items())
    assert {w for w, n in exact.items() if n > total / 10} <= set(got)


def test_distinct_names_are_close_for_each_phase_and_overall(spark):
    ids = spark.range(60_000)
    studies = ids.selectExpr("cast(id as string) nct_id", "if(id % 3 = 0, 'PHASE1', 'PHASE2') phase")
    names = ids.selectExpr("cast(id as string) nct_id", "concat(' Name ', id div 2) name")
    got = sorted(r["distinct_names"] for r in distinct_conditions_approx(studies, names).collect())
    assert got == [pytest.approx(n, rel=0.04) for n in (20_000, 30_000, 30_000)]
