"""Models fitted together on one table."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialguard.operators import models as mo
from trialguard.operators import sampling as sa
from trialguard.plans import models as plans
from trialguard.vocab import FEATURES


def test_models_of_the_same_rows_share_one_layout(spark, monkeypatch):
    rows = spark.range(200).select(F.format_string("NCT%08d", "id").alias("nct_id"), F.randn(1).alias("a"),
                                   F.randn(2).alias("b"), (F.randn(3) > 0).cast("int").alias("label"))
    rows = sa.balanced_weights(rows.cache())
    alone = mo.coefficients(mo.fit("logistic_regression", rows, ["a", "b"]), ["a", "b"])
    layouts, lay_out = [], mo.stable_layout
    monkeypatch.setattr(mo, "stable_layout", lambda df: layouts.append(df) or lay_out(df))
    fitted = mo.fit_all(("logistic_regression", "linear_svm"), rows, ["a", "b"])
    assert len(layouts) == 1 and list(fitted) == ["logistic_regression", "linear_svm"]
    assert mo.coefficients(fitted["logistic_regression"], ["a", "b"]) == alone


def test_validation_rows_of_an_ensemble_are_split_off_once(spark, monkeypatch):
    rows = spark.range(300).select(
        F.format_string("NCT%08d", "id").alias("nct_id"), (F.randn(3) > 0).cast("int").alias("label"),
        F.lit(1.0).alias("weight"), *[F.randn(10 + i).alias(f) for i, f in enumerate(FEATURES)]).cache()
    validated, auc = [], plans._auc
    monkeypatch.setattr(plans, "_auc", lambda scored: validated.append(scored) or auc(scored))
    _, models, weights, _ = plans.weighted_ensemble_scores(rows, rows)
    assert len(validated) == len(models) == 4 and abs(sum(weights.values()) - 1) < 1e-9
    # the split ranks rows in windows; models are validated on its stored result
    assert not any("Window" in scored._jdf.queryExecution().optimizedPlan().toString() for scored in validated)
