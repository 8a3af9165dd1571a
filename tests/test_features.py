"""The labelled features are the feature table plus one label column."""

from __future__ import annotations

from conftest import rows_of
from trialguard.plans import common


def test_labelled_features_are_the_features_with_a_label(spark, odd_dir):
    features = common.features(spark, odd_dir)
    labelled = common.labelled(spark, odd_dir)
    assert labelled.columns == features.columns + ["label"]
    assert rows_of(labelled.drop("label").toPandas()) == rows_of(features.toPandas())
