"""Profiling jobs over the feature table and the labelled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import features as fe
from trialguard.operators import profile as pr
from trialguard.plans import common
from trialguard.session import cut_lineage, run_dir


def feature_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of each feature."""
    return pr.feature_statistics(cut_lineage(common.features(spark, root)))


def feature_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores and grade of each feature-table column."""
    return pr.feature_quality(cut_lineage(common.features(spark, root)))


def feature_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of every feature in one pass."""
    return pr.feature_quantiles_approx(common.features(spark, root))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the labelled features."""
    return pr.label_balance(common.labelled(spark, root))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of features. One aggregate
    reads the features once, so they are not materialised first."""
    return pr.feature_correlation(common.features(spark, root))


def feature_distributions(spark: SparkSession, root: str) -> DataFrame:
    """A 20-bin histogram of every feature."""
    return pr.feature_distributions(cut_lineage(common.features(spark, root)))


def year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Start-year summary of the labelled features."""
    return pr.year_summary(common.labelled(spark, root))


def trials_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Labelled trials per start year."""
    return pr.trials_per_year(common.labelled(spark, root))


def year_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30-bin histogram of start years."""
    return pr.year_histogram(common.labelled(spark, root), 30)


def positive_year_histogram(spark: SparkSession, root: str) -> DataFrame:
    """20-bin histogram of start years of the positive trials."""
    return pr.year_histogram(common.labelled(spark, root), 20, positives_only=True)


def split_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Size and label counts overall and on each side of the time split."""
    rows = common.labelled(spark, root).withColumn("split", fe.split_column())
    return pr.split_label_distribution(rows)


def feature_drift_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each feature and the positive rate per start year."""
    return pr.feature_drift_by_year(common.labelled(spark, root))


def feature_profile_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Statistics and quality of every feature-table column; writes the statistics,
    quality and label-balance tables."""
    out = out or run_dir(spark, root, "feature_profile_report")
    # the labelled table is the feature table plus one label column (same rows),
    # so one materialised copy serves every part
    labelled = cut_lineage(common.labelled(spark, root))
    features = labelled.drop("label")
    pr.feature_statistics(features).coalesce(1).write.mode("overwrite").parquet(f"{out}/feature_statistics")
    pr.feature_quality(features).coalesce(1).write.mode("overwrite").parquet(f"{out}/feature_quality")
    pr.label_balance(labelled).coalesce(1).write.mode("overwrite").parquet(f"{out}/label_balance")
    return pr.profile_report(features)
