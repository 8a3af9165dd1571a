"""The machine with curved boundaries on rows that no line can divide."""

import numpy as np
from pyspark.sql import functions as F

from trialguard.operators import kernel_svm, metrics
from trialguard.operators.kernel_svm import kernel_svm_scores
from trialguard.operators.models import estimator, fit, score_rows


def _rings(spark):
    """Made up: class 1 lies around class 0."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        label, angle = i % 2, rng.uniform(0, 2 * np.pi)
        far = 0.5 + 1.5 * label + rng.normal(scale=0.1)
        rows.append((f"T{i:04d}", label, 1.0, float(far * np.cos(angle)), float(far * np.sin(angle))))
    df = spark.createDataFrame(rows, "nct_id string, label int, weight double, a double, b double")
    return df.where("nct_id < 'T0400'"), df.where("nct_id >= 'T0400'")


def test_divides_two_rings_and_refits_alike(spark):
    train, test = _rings(spark)
    scored = kernel_svm_scores(train, test, ["a", "b"])
    assert metrics.roc_auc(scored).first()["auc"] > 0.99
    assert scored.where((F.col("score") > 0) == (F.col("label") == 1)).count() > 190
    linear = score_rows(fit("linear_svm", train, ["a", "b"]), test, ["a", "b"])
    assert metrics.roc_auc(linear).first()["auc"] < 0.7
    again = kernel_svm_scores(train.repartition(5), test, ["a", "b"])
    assert scored.select("nct_id", "score").exceptAll(again.select("nct_id", "score")).count() == 0


def test_cosines_are_not_stored_beside_the_copy_that_the_fit_makes(spark, monkeypatch):
    train, test = _rings(spark)
    stored = []

    class Machine:
        def fit(self, data):
            stored.append(data.storageLevel)
            return estimator("linear_svm").fit(data)

    monkeypatch.setattr(kernel_svm, "estimator", lambda name: Machine())
    kernel_svm_scores(train, test, ["a", "b"])
    assert [(level.useMemory, level.useDisk) for level in stored] == [(False, False)]
