"""Jobs on stored label rules: checking the records, and labelling by the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialguard.operators import labels as lab
from trialguard.operators import rules as ru
from trialguard.plans import common
from trialguard.session import cut_lineage, run_dir
from trialguard.sources.registry import table_path


def stored_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The members of every stored rule record that keeps the layout. The others
    are written, as they came, to the run's ``quarantine`` folder."""
    out = out or run_dir(spark, root, "stored_rules")
    records = spark.read.parquet(table_path(root, "rule_records")).select("record_id", "written_at", "document")
    parsed = cut_lineage(ru.parse_rules(records))
    parsed.where("rule is null").drop("rule").write.parquet(f"{out}/quarantine")
    return parsed.where("rule is not null").select("record_id", "written_at", "rule.*")


def stored_rule_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label every trial by the latest usable stored rule; without one, labels are
    null. Writes the labels, and the rule as JSON with this table's label counts."""
    out = out or run_dir(spark, root, "stored_rule_labels")
    studies = common.studies(spark, root)
    latest = (stored_rules(spark, root, f"{out}/rules")
              .orderBy(F.desc("written_at"), F.desc("record_id")).first())
    label = lab.label_column(keywords=latest["safety_keywords"]) if latest else F.lit(None).cast("int")
    rule_id = F.lit(latest["record_id"] if latest else None).cast("bigint")
    studies.select("nct_id", label.alias("label"), rule_id.alias("rule_id")).write.parquet(f"{out}/labels")
    if latest:
        record = lab.label_definition(studies, common.features(spark, root), latest["safety_keywords"],
                                      latest["label_definition_method"], latest["high_risk_criteria"])
        record.select(ru.rule_document()).coalesce(1).write.text(f"{out}/label_definition")
    return spark.read.parquet(f"{out}/labels")
