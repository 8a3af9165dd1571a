"""Scaling, class weights and feature importances against pandas."""

from __future__ import annotations

import numpy as np
import pytest

from trialguard.plans import common, models
from trialguard.vocab import FEATURES


@pytest.fixture(scope="module")
def training(spark, small_dir):
    rows = common.labelled(spark, small_dir).toPandas().set_index("nct_id").sort_index()
    return rows, rows[rows["start_year"] < 2021]


def test_scaling_uses_training_rows_only(spark, small_dir, training):
    rows, train = training
    features = list(FEATURES)
    got = models.standardize(spark, small_dir).toPandas().set_index("nct_id").sort_index()
    spread = train[features].astype(float).std(ddof=0).replace(0, 1)
    want = (rows[features].astype(float) - train[features].mean()) / spread
    np.testing.assert_allclose(got[features], want.loc[got.index], atol=1e-9)
    assert set(got.index[got["split"] == "train"]) == set(train.index)


def test_each_class_weighs_half_of_the_training_rows(spark, small_dir, training):
    _, train = training
    got = models.balanced_weights(spark, small_dir).toPandas()
    assert set(got["nct_id"]) == set(train.index)
    assert got.groupby("label")["weight"].nunique().eq(1).all()
    assert got.groupby("label")["weight"].sum().tolist() == pytest.approx([len(train) / 2] * 2)


def test_importance_is_the_mean_absolute_contribution(spark, small_dir):
    parts = models.shap_values(spark, small_dir).toPandas()
    want = parts["contribution"].abs().groupby(parts["feature"]).mean()
    got = models.shap_importance(spark, small_dir).toPandas().set_index("feature")["importance"]
    assert set(got.index) == set(FEATURES)
    np.testing.assert_allclose(got, want.loc[got.index], atol=1e-6)
