"""Reading the registry tables: rows selected in the scan equal rows selected
after the null-spelling cleanup."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from trialguard.sources.registry import read_clean
from trialguard.vocab import STOPPED


def test_kept_statuses_are_selected_in_the_scan(spark, odd_dir):
    kept = read_clean(spark, odd_dir, "studies", keep={"overall_status": STOPPED})
    after = read_clean(spark, odd_dir, "studies").filter(F.col("overall_status").isin(list(STOPPED)))
    assert rows_of(kept.toPandas()) == rows_of(after.toPandas())
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(overall_status" in plan


def test_null_spellings_cannot_be_kept(spark, small_dir):
    with pytest.raises(ValueError):
        read_clean(spark, small_dir, "studies", keep={"overall_status": ("TERMINATED", "NA")})


def test_csv_export_round_trips_awkward_values(spark, tmp_path):
    import glob

    from trialguard.sources.csv import BOM, read_csv, write_csv
    values = ["plain", "  spaced  ", "comma, inside", 'quote "inside"', "line\nbreak",
              "crlf\r\nbreak", "ünïcode ✓", None, ""]
    df = spark.createDataFrame([(f"NCT{i:08d}", v) for i, v in enumerate(values)],
                               "nct_id string, text string")
    path = write_csv(df, str(tmp_path / "export"), single_file=True)
    (part,) = glob.glob(path + "/part-*.csv")
    with open(part, "rb") as fh:
        assert fh.read(len(BOM.encode("utf-8"))) == BOM.encode("utf-8")
    back = read_csv(spark, path)
    assert back.columns == ["nct_id", "text"]
    got = {r.nct_id: r.text for r in back.collect()}
    assert got == {f"NCT{i:08d}": v for i, v in enumerate(values)}


def test_csv_export_reads_back_every_trial_value(spark, odd_dir, tmp_path):
    from trialguard.plans import common, registry
    got = registry.csv_export(spark, odd_dir, str(tmp_path / "csv"))
    want = common.trials(spark, odd_dir).select("nct_id", "why_stopped", "conditions_text",
                                                "criteria")
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())
