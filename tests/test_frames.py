"""One-row tables attached to every row as scalar subqueries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trialguard.functions.frames import with_scalars


def test_one_row_values_reach_every_row_without_a_join(spark):
    df = spark.range(50).withColumn("x", F.col("id") * 2.0)
    stats = df.agg(F.avg("x").alias("mean_x"), F.max("x").alias("max_x"))
    out = with_scalars(df, stats)
    assert out.columns == ["id", "x", "mean_x", "max_x"]
    rows = out.collect()
    assert len(rows) == 50
    assert {(r.mean_x, r.max_x) for r in rows} == {(49.0, 98.0)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_a_second_row_is_an_error(spark):
    df = spark.range(3)
    two = spark.range(2).select(F.col("id").alias("v"))
    with pytest.raises(Exception):
        with_scalars(df, two).collect()
