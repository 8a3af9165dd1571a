"""Ranking ongoing trials, yearly retraining and training with synthetic rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trialguard.operators import models as mo
from trialguard.operators import nested_fits
from trialguard.operators import sampling as sa
from trialguard.plans import common


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return common.labelled(spark, small_dir).toPandas()


def test_models_of_growing_training_sets_equal_single_fits(spark):
    rows = spark.range(3000).select(
        F.format_string("NCT%08d", "id").alias("nct_id"), (F.col("id") % 6 + 2018).cast("int").alias("year"),
        (F.randn(1) * 3 + 500).alias("a"), (F.randn(2) * 0.01).alias("b"), F.lit(4.7).alias("same"), F.rand(3).alias("u"))
    # d is constant until 2021
    rows = rows.withColumn("d", F.when(F.col("year") > 2021, F.col("u")).otherwise(0.3)).withColumn(
        "label", (F.col("a") - 505 + 100 * F.col("b") + 4 * F.col("u") > 0).cast("int")).drop("u").cache()
    features = ["a", "b", "same", "d"]
    together = nested_fits.fit_before(rows, "year", [2021, 2023], features)
    for year, score in together.items():
        train = rows.where(F.col("year") < year)
        scaler = sa.fit_scaler(train, features)
        model = mo.fit("logistic_regression", sa.balanced_weights(sa.apply_scaler(train, scaler, features)), features)
        alone = mo.score_rows(model, sa.apply_scaler(train, scaler, features), features).withColumnRenamed("score", "alone")
        apart = train.withColumn("score", score).join(alone, "nct_id").agg(F.max(F.abs(F.col("score") - F.col("alone"))))
        assert apart.first()[0] < 1e-5
