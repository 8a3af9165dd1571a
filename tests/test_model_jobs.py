"""Jobs on fitted models: explanations of ensembles, the dashboard and batch scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from trialguard.operators import models as mo
from trialguard.operators import sampling as sa
from trialguard.plans import models as pm
from trialguard.vocab import FEATURES


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return pm._random_rows(spark, small_dir).cache()


@pytest.fixture(scope="module")
def prepared(split):
    return pm._prepared(split)


@pytest.fixture(scope="module")
def trained(prepared):
    train, test, _ = prepared
    return pm.weighted_ensemble_scores(train, test), pm.stacking_scores(train, test)


@pytest.fixture(scope="module")
def ensembles(prepared, trained):
    (_, models, weights, own), (_, full, meta) = trained
    scaler = prepared[2]
    return {"weighted_ensemble": ({"models": models, "weights": weights, "meta": None}, sa.chained_scaler(scaler, own)),
            "stacking": ({"models": full, "weights": None, "meta": meta}, scaler)}


def _means(rows):
    return rows.agg(*[F.avg(f).alias(f"__m_{f}") for f in FEATURES])


def test_weighted_score_is_the_weighted_mean_of_its_members(split, ensembles):
    bundle, scaler = ensembles["weighted_ensemble"]
    assert sum(bundle["weights"].values()) == pytest.approx(1)
    rows = sa.apply_scaler(split.where("split = 'test'"), scaler).cache()
    want = dict.fromkeys((r.nct_id for r in rows.collect()), 0.0)
    for name, model in bundle["models"].items():
        for r in mo.score_rows(model, rows).collect():
            want[r.nct_id] += bundle["weights"][name] * r.score
    assert {r.nct_id: r.score for r in mo.ensemble_score(rows, **bundle).collect()} == pytest.approx(want)


def test_chained_scaler_equals_both_in_turn(split):
    train = split.where("split = 'train'")
    first = sa.fit_scaler(train)
    second = sa.fit_scaler(sa.apply_scaler(train.where("nct_id like '%1'"), first))
    twice = sa.apply_scaler(sa.apply_scaler(split, first), second).orderBy("nct_id").toPandas()
    once = sa.apply_scaler(split, sa.chained_scaler(first, second)).orderBy("nct_id").toPandas()
    assert abs(once[list(FEATURES)] - twice[list(FEATURES)]).max().max() < 1e-9


def test_ensemble_importance_ranks_every_feature_twice(spark, small_dir, monkeypatch, trained):
    monkeypatch.setattr(pm, "weighted_ensemble_scores", lambda *_: trained[0])
    monkeypatch.setattr(pm, "stacking_scores", lambda *_: trained[1])
    found = pm.ensemble_importance(spark, small_dir).toPandas()
    assert list(found.columns) == ["model", "feature", "importance", "rank"] and len(found) == 36
    for _, part in found.groupby("model"):
        ordered = part.sort_values(["importance", "feature"], ascending=[False, True])
        assert list(ordered["rank"]) == list(range(1, 19)) and set(part["feature"]) == set(FEATURES)
        assert (part["importance"] >= 0).all() and part["importance"].max() > 0
