"""Status and stop-reason jobs over the registry's studies table.

Each job takes a session and the folder holding the registry tables, and
returns a lazy DataFrame; report jobs also write their detail tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import labels as lab
from trialguard.operators import status as st
from trialguard.operators import survival
from trialguard.plans import common
from trialguard.session import run_dir
from trialguard.sources.registry import read_clean


def _studies(spark: SparkSession, root: str) -> DataFrame:
    return read_clean(spark, root, "studies")


def stopped_trials(spark: SparkSession, root: str) -> DataFrame:
    """Trials whose status is one of the stopped codes."""
    return st.stopped_trials(common.stopped_studies(spark, root))


def stopped_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Stopped trials, flagged by whether a stop reason is given."""
    return st.stopped_by_reason(common.stopped_studies(spark, root))


def safety_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stopped trials whose reason names one of the core safety keywords."""
    return st.safety_stops(common.stopped_studies(spark, root))


def risk_tier(spark: SparkSession, root: str) -> DataFrame:
    """Every trial's risk tier from its status."""
    return st.risk_tier(_studies(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Trials per status with shares and rank."""
    return st.status_distribution(_studies(spark, root))


def fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate of every studies column."""
    return st.fill_rates(_studies(spark, root))


def risk_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of trials per risk tier."""
    return st.risk_tier_distribution(_studies(spark, root))


def stopped_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Status mix among stopped trials."""
    return st.stopped_status_distribution(common.stopped_studies(spark, root))


def reason_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How many stopped trials give a reason."""
    return st.reason_completeness(common.stopped_studies(spark, root))


def missing_reason_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Status mix among stopped trials without a reason."""
    return st.missing_reason_by_status(common.stopped_studies(spark, root))


def stop_reason_categories(spark: SparkSession, root: str) -> DataFrame:
    """Share of stopped trials with a reason in each stop-reason category."""
    return st.stop_reason_categories(common.stopped_studies(spark, root))


def stop_reason_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per start year, the share of stopped trials with a reason in each stop-reason category."""
    return st.stop_reason_categories_by_year(common.stopped_studies(spark, root))


def stop_reason_examples(spark: SparkSession, root: str) -> DataFrame:
    """The first ten stopped trials with a reason, by registry number."""
    return st.stop_reason_examples(common.stopped_studies(spark, root))


def safety_stop_examples(spark: SparkSession, root: str) -> DataFrame:
    """The first five safety stops, by registry number."""
    return st.safety_stop_examples(common.stopped_studies(spark, root))


def stop_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of trials stopped, and stopped for safety, per start year."""
    return st.stop_rate_by_year(lab.with_safety_label(_studies(spark, root)))


def stop_rate_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Share of trials stopped, and stopped for safety, per phase."""
    return st.stop_rate_by_phase(lab.with_safety_label(_studies(spark, root)))


def stop_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long the trials of each phase run before they are stopped."""
    return survival.stop_survival(_studies(spark, root))


def status_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The status report row; writes its detail tables as Parquet under ``out``."""
    out = out or run_dir(spark, root, "status_report")
    studies = _studies(spark, root)
    stopped = common.stopped_studies(spark, root)
    details = {
        "status_distribution": st.status_distribution(studies),
        "risk_tier_distribution": st.risk_tier_distribution(studies),
        "stop_reason_categories": st.stop_reason_categories(stopped),
        "stop_reason_examples": st.stop_reason_examples(stopped),
        "safety_stop_examples": st.safety_stop_examples(stopped),
    }
    for name, df in details.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    return st.status_summary(studies)
