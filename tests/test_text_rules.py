"""Hand-built rows for the text rules: null spellings, tokens, words, bullets
and keyword labels. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialguard.functions.text import plain_words, whitespace_tokens
from trialguard.operators import features as fe
from trialguard.operators import labels as lab
from trialguard.operators import status as st
from trialguard.sources.registry import clean_strings


def test_null_spellings_are_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["", "NA", "N/A", "None", "nan", " ", "Null", "na ", "x"]],
                               "v string")
    got = [r.v for r in clean_strings(df).collect()]
    assert got == [None, None, None, None, None, " ", "Null", "na ", "x"]


def test_whitespace_tokens_split_on_unicode_spaces(spark):
    df = spark.createDataFrame([("Type 2 Diabetes  Obesity,\tobesity",), (None,)], "t string")
    got = [r.w for r in df.select(whitespace_tokens(F.col("t")).alias("w")).collect()]
    assert got == [["Type", "2", "Diabetes", "Obesity,", "obesity"], []]


def test_plain_words(spark):
    df = spark.createDataFrame([("Naïve covid19 a_b COVID-19 Harm, harm",)], "t string")
    got = df.select(plain_words(F.col("t")).alias("w")).first().w
    assert got == ["covid", "harm", "harm"]


def test_exclusion_bullets_by_layout(spark):
    rows = [
        ("Inclusion Criteria:\n* a\n* b\nExclusion Criteria:\n* c\n  * d\n- e\n", 3),
        ("Inclusion Criteria:~* a~Exclusion Criteria:~- c~- d~* e", 3),
        ("INCLUSION CRITERIA:\r\n1. a\r\nEXCLUSION CRITERIA:\r\n1. b\r\n2. c\r\n", 0),
        ("Adults only. Exclusion criteria are prior surgery - or * stroke.", 0),
        ("* a\n* b\n", 0),
        (None, 0),
    ]
    df = spark.createDataFrame(rows, "criteria string, want int")
    got = df.select(fe.exclusion_count(F.lower(F.coalesce("criteria", F.lit("")))).alias("n"),
                    "want").collect()
    assert [r.n for r in got] == [r.want for r in got]


def test_safety_label_rules(spark):
    rows = [
        ("NCT00000001", "TERMINATED", "Pharmacy closed", 1),
        ("NCT00000002", "Terminated", "safety concerns", 0),
        ("NCT00000003", "WITHDRAWN", None, 0),
        ("NCT00000004", "SUSPENDED", "No SAFETY concerns", 1),
        ("NCT00000005", "COMPLETED", "adverse events", 0),
        ("NCT00000006", None, "toxicity", 0),
        ("NCT00000007", "TERMINATED", "Patient died", 1),
    ]
    df = spark.createDataFrame(rows, "nct_id string, overall_status string, why_stopped string, want int")
    got = {r.nct_id: r.label for r in lab.safety_label(df).collect()}
    assert got == {r[0]: r[3] for r in rows}


def test_patient_died_is_enrollment_not_safety(spark):
    rows = [("NCT1", "TERMINATED", "Patient died"), ("NCT2", "TERMINATED", "Lack of funding"),
            ("NCT3", "TERMINATED", None)]
    df = spark.createDataFrame(rows, "nct_id string, overall_status string, why_stopped string")
    got = {r.category: (r.trials, r.pct) for r in st.stop_reason_categories(df).collect()}
    assert got["safety"] == (0, 0.0)
    assert got["enrollment"] == (1, 50.0)
    assert got["funding"] == (1, 50.0)


def test_empty_input_gives_null_percentages(spark):
    df = spark.createDataFrame([], "nct_id string, overall_status string, why_stopped string")
    r = st.reason_completeness(df).first()
    assert (r.stopped, r.fill_pct, r.loss_pct) == (0, None, None)
    tiers = {r.tier: (r.trials, r.pct) for r in st.risk_tier_distribution(df).collect()}
    assert tiers == {"high": (0, None), "low": (0, None), "other": (0, None)}


def test_pipe_delimited_export_round_trip(spark, small_dir, tmp_path):
    from conftest import rows_of
    from trialguard.sources.registry import read_clean, read_text, table_path
    raw = spark.read.parquet(table_path(small_dir, "studies"))
    out = str(tmp_path / "studies_export")
    raw.write.option("header", "true").option("sep", "|").option("quote", '"') \
        .option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").option("emptyValue", '""') \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(out)
    got = read_text(spark, out, "studies")
    want = read_clean(spark, small_dir, "studies")
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_stored_rule_relabels_the_same(spark, small_dir):
    from trialguard.plans import common
    record = lab.label_definition(common.studies(spark, small_dir), common.features(spark, small_dir))
    studies = common.studies(spark, small_dir)
    got = lab.apply_label_definition(studies, record).orderBy("nct_id").collect()
    want = lab.safety_label(studies).orderBy("nct_id").collect()
    assert got == want


def test_csv_export_reads_back_every_value(spark, odd_dir):
    from trialguard.plans import common, registry
    got = registry.csv_export(spark, odd_dir)
    want = common.trials(spark, odd_dir).select("nct_id", "why_stopped", "conditions_text", "criteria")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
