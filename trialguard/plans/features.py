"""Feature jobs: criteria features, the model features, labels and the time split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import features as fe
from trialguard.plans import common
from trialguard.session import run_dir
from trialguard.sources.registry import read_clean
from trialguard.vocab import FEATURES


def criteria_features(spark: SparkSession, root: str) -> DataFrame:
    """Exclusion bullets, length, mentions and risk terms of each trial's criteria."""
    return fe.criteria_features(common.trials(spark, root))


def feature_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the eighteen features per trial in model order and return them as written."""
    out = out or run_dir(spark, root, "features")
    common.features(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """The features of every trial with its safety label."""
    return common.labelled(spark, root).select("nct_id", *FEATURES, "label")


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled trial's side of the 2021 time split."""
    return fe.time_split(common.labelled(spark, root))


def feature_conform(spark: SparkSession, root: str) -> DataFrame:
    """The features selected, ordered and cast to the catalog's feature list."""
    return fe.conform_features(common.features(spark, root),
                               read_clean(spark, root, "feature_catalog"))
