"""Label jobs: the safety label, its keyword analyses and its rule record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import labels as lab
from trialguard.operators import status as st
from trialguard.operators.label_review import label_review as review
from trialguard.operators.rules import parse_rules, rule_document
from trialguard.plans import common
from trialguard.session import run_dir


def safety_label(spark: SparkSession, root: str) -> DataFrame:
    """Every trial's 0/1 safety-stop label."""
    return lab.safety_label(common.studies(spark, root))


def reason_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of plain lowercase words in stop reasons."""
    return lab.reason_word_counts(common.stopped_studies(spark, root))


def label_review(spark: SparkSession, root: str) -> DataFrame:
    """Stop reasons whose safety label a person should check."""
    return review(common.studies(spark, root))


def keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of stop reasons by the 20- and 37-keyword sets."""
    return lab.keyword_coverage(common.stopped_studies(spark, root))


def safety_word_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Frequent safety seed words among stop reasons."""
    return lab.safety_word_discovery(common.stopped_studies(spark, root))


def reason_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate most frequent stop-reason words, bounded error."""
    return lab.reason_heavy_hitters(common.stopped_studies(spark, root))


def label_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Label counts before and after merging with the features."""
    return lab.label_statistics(common.studies(spark, root), common.features(spark, root))


def label_feasibility_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the 20- and 37-keyword schemes; writes the discovered safety words
    (top 20) and the missing-reason status mix."""
    out = out or run_dir(spark, root, "label_feasibility_report")
    studies = common.stopped_studies(spark, root)
    lab.safety_word_discovery(studies, k=20).coalesce(1).write.mode("overwrite") \
        .parquet(f"{out}/safety_word_discovery")
    st.missing_reason_by_status(studies).coalesce(1).write.mode("overwrite") \
        .parquet(f"{out}/missing_reason_by_status")
    return lab.label_scheme_comparison(studies)


def label_definition(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label every trial, write the label table and the rule record (JSON), and
    return the record."""
    out = out or run_dir(spark, root, "label_definition")
    studies = common.studies(spark, root)
    lab.safety_label(studies).write.mode("overwrite").parquet(f"{out}/labels")
    record = lab.label_definition(studies, common.features(spark, root))
    record.select(rule_document()).coalesce(1).write.mode("overwrite").text(f"{out}/label_definition")
    written = spark.read.text(f"{out}/label_definition").withColumnRenamed("value", "document")
    return parse_rules(written).select("rule.*").select(record.columns)
