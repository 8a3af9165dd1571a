"""Stored label rules: which documents keep the layout, and labelling by the latest."""

from __future__ import annotations

import copy
import glob
import json

import pytest

from trialguard.operators.rules import MEMBERS, read_rule
from trialguard.plans import common, rules

# An invented record, made up for these tests.
RULE = {
    "label_definition_method": "by reason", "high_risk_criteria": [], "safety_keywords": ["Grade 3+", "safety"],
    "data_statistics": {
        "total_studies": 10, "high_risk_studies": 1, "low_risk_studies": 9, "terminated_studies_count": 2,
        "merged_total": 9, "merged_high_risk": 1, "merged_low_risk": 8,
        "high_risk_percentage": 10, "why_stopped_fill_rate": None}}


def changed(path: str, value) -> str:
    rule = copy.deepcopy(RULE)
    *above, last = path.split(".")
    target = rule[above[0]] if above else rule
    if value is KeyError:
        del target[last]
    else:
        target[last] = value
    return json.dumps(rule)


def test_a_record_reads_back_whatever_its_spacing_and_further_members():
    got = dict(zip(MEMBERS, read_rule(json.dumps({"tool": {"v": 1}} | RULE, indent=3))))
    assert got == {k: v for k, v in RULE.items() if k != "data_statistics"} | RULE["data_statistics"]
    assert type(got["high_risk_percentage"]) is float


@pytest.mark.parametrize("document", [
    None, "", "null", "[]", "3", json.dumps(RULE)[:-1], json.dumps(RULE) + " x", str(RULE),
    *[changed(m, KeyError) for m in RULE],
    *[changed("data_statistics." + m, KeyError) for m in RULE["data_statistics"]],
    changed("safety_keywords", []), changed("safety_keywords", [""]), changed("safety_keywords", "safety"),
    changed("high_risk_criteria", [None]), changed("label_definition_method", None),
    changed("data_statistics", []), changed("data_statistics.merged_total", "9"),
    changed("data_statistics.merged_total", 9.0), changed("data_statistics.merged_total", True),
    changed("data_statistics.merged_total", -9), changed("data_statistics.merged_total", 1 << 63),
    changed("data_statistics.high_risk_percentage", "10"),
    changed("data_statistics.high_risk_percentage", float("nan")),
    changed("label_definition_method", "\ud800"), "[" * 100_000,
])
def test_broken_records_are_refused(document):
    assert read_rule(document) is None


def test_latest_usable_rule_labels_the_trials(spark, small_dir, tmp_path):
    for name in ("studies", "conditions", "eligibilities"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    records = spark.createDataFrame(
        [(1, "2024-01-01", changed("safety_keywords", ["funding"])), (2, "2024-02-01", json.dumps(RULE)),
         (3, "2024-02-01", changed("safety_keywords", ["BENEFIT", "a.c"])), (4, "2025-01-01", "{"), (5, None, None)],
        "record_id long, written_at string, document string")
    records.selectExpr("record_id", "cast(written_at as timestamp) written_at", "document").write.parquet(
        f"{tmp_path}/rule_records.parquet")
    got = {r["nct_id"]: r["label"] for r in rules.stored_rule_labels(
        spark, str(tmp_path), f"{tmp_path}/out").where("rule_id = 3").collect()}
    want = {r["nct_id"]: int(r["overall_status"] in ("TERMINATED", "WITHDRAWN", "SUSPENDED") and any(
        k in (r["why_stopped"] or "").lower() for k in ("benefit", "a.c"))) for r in common.studies(spark, small_dir).collect()}
    assert got == want and 0 < sum(got.values())
    assert {r["record_id"] for r in spark.read.parquet(f"{tmp_path}/out/rules/quarantine").collect()} == {4, 5}
    written = [open(f, encoding="utf-8").read() for f in glob.glob(f"{tmp_path}/out/label_definition/part-*")]
    record = dict(zip(MEMBERS, read_rule("".join(written))))
    assert record["safety_keywords"] == ["BENEFIT", "a.c"]
    assert (record["total_studies"], record["high_risk_studies"]) == (len(got), sum(got.values()))


def test_without_a_usable_rule_labels_are_null(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/studies.parquet").write.parquet(f"{tmp_path}/studies.parquet")
    spark.createDataFrame([(1, None, "{}")], "record_id long, written_at timestamp, document string").write.parquet(
        f"{tmp_path}/rule_records.parquet")
    got = rules.stored_rule_labels(spark, str(tmp_path), f"{tmp_path}/out")
    assert got.where("label is null and rule_id is null").count() == common.studies(spark, small_dir).count()
