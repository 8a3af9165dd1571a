"""Condition analysis jobs over the trials table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import trials as tr
from trialguard.plans import common
from trialguard.session import cut_lineage, run_dir
from trialguard.sources.csv import write_csv
from trialguard.sources.registry import read_clean


def drug_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Trials of the GLP-1 drug class."""
    return tr.drug_cohort(common.trials(spark, root))


def indication_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trials whose conditions match the obesity pattern."""
    return tr.indication_filter(common.trials(spark, root))


def cohort_share(spark: SparkSession, root: str) -> DataFrame:
    """Size and share of the drug cohort."""
    return tr.cohort_share(common.trials(spark, root))


def indication_share(spark: SparkSession, root: str) -> DataFrame:
    """Trials and share per indication pattern."""
    return tr.indication_share(common.trials(spark, root))


def condition_categories(spark: SparkSession, root: str) -> DataFrame:
    """Trials per disease category."""
    return tr.condition_categories(common.trials(spark, root))


def condition_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every condition token."""
    return tr.condition_word_counts(common.trials(spark, root))


def top_condition_words(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent condition tokens."""
    return tr.top_condition_words(common.trials(spark, root))


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview counts of the trials table."""
    return tr.table_overview(common.trials(spark, root))


def condition_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Trials per pair of disease categories."""
    return tr.condition_cooccurrence(common.trials(spark, root))


def cohort_stop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Stop-reason categories inside and outside the drug cohort."""
    return tr.cohort_stop_reasons(common.trials(spark, root))


def distinct_conditions_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct condition names per phase and overall."""
    return tr.distinct_conditions_approx(read_clean(spark, root, "studies"),
                                         read_clean(spark, root, "conditions"))


def condition_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The condition report row; writes the category and top-word tables as CSV
    with a byte order mark. The three parts read the trials' titles and
    condition text, materialised once instead of assembling the trials three
    times."""
    out = out or run_dir(spark, root, "condition_report")
    trials = cut_lineage(common.trials(spark, root).select(
        "nct_id", "brief_title", "official_title", "conditions_text"))
    write_csv(tr.condition_categories(trials), f"{out}/condition_categories", single_file=True)
    write_csv(tr.top_condition_words(trials), f"{out}/top_condition_words", single_file=True)
    return tr.condition_summary(trials)
