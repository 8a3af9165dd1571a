"""Shared loaders for the jobs: cleaned tables, trials, features and labels.

Every loader returns a lazy plan over the registry tables in ``root``, so a
job that needs only the studies table never scans the others, and Catalyst
prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import features as fe
from trialguard.operators import labels as lab
from trialguard.operators import trials as tr
from trialguard.sources.registry import read_clean
from trialguard.vocab import STOPPED


def studies(spark: SparkSession, root: str) -> DataFrame:
    return read_clean(spark, root, "studies")


def stopped_studies(spark: SparkSession, root: str) -> DataFrame:
    """Only the studies with a stopped status, selected in the scan."""
    return read_clean(spark, root, "studies", keep={"overall_status": STOPPED})


def trials(spark: SparkSession, root: str) -> DataFrame:
    """The trials table: one row per trial with conditions text and criteria."""
    return tr.assemble_trials(read_clean(spark, root, "studies"),
                              read_clean(spark, root, "conditions"),
                              read_clean(spark, root, "eligibilities"))


def features(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen model features per trial."""
    return fe.build_features(trials(spark, root))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """The features with the safety label (trials present in both).

    Every trial carries its own status and reason, so the label is one more
    column of the same projection instead of a join back to studies.
    """
    t = trials(spark, root).withColumn("label", lab.label_column())
    return fe.build_features(t, keep=("label",))
