"""Metric jobs over the stand-in scores of the labelled trials.

The stand-in model is a fixed linear score, so these jobs measure the metric
code itself on real rows, independent of any fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import metrics as me
from trialguard.plans import common
from trialguard.session import cut_lineage


def _scored(spark: SparkSession, root: str) -> DataFrame:
    # several passes (bounds, totals, running sums) read the scored rows
    return cut_lineage(me.stand_in_scores(common.labelled(spark, root)))


def score_trials(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in scores and predictions of every labelled trial."""
    return me.stand_in_scores(common.labelled(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at 0.5."""
    return me.classification_metrics(_scored(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC."""
    return me.roc_auc(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual versus predicted counts at 0.5."""
    return me.confusion_matrix(_scored(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Average precision."""
    return me.pr_auc(_scored(spark, root))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The grid threshold with the best F1."""
    return me.best_threshold(_scored(spark, root))


def auc_interval(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC with a 95% bootstrap interval."""
    return me.auc_interval(_scored(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve points."""
    return me.roc_curve(_scored(spark, root))
