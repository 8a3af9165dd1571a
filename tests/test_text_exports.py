"""Text exports read in ranges give the rows that one task gives. Values are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from trialguard.plans.registry import registry_ingest
from trialguard.sources import exports
from trialguard.sources.exports import read_export, write_export
from trialguard.sources.registry import SchemaError

ODD = ["plain", "  spaced  ", "pi|pe", 'q"uote', "line\nbreak", "crlf\r\nx", "cr\rx", "\n\n", '"', '\\"', "a\\b",
       "Ünïcode ≥\n|", '"\n"', "#c"]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = [(i, rng.choice(ODD), "".join(rng.choices(ODD, k=rng.randint(1, 30)))) for i in range(300)]
    table = spark.createDataFrame(rows, "id int, a string, b string")
    return rows, write_export(table.coalesce(1), str(tmp_path_factory.mktemp("export") / "table.txt"))


@pytest.mark.parametrize("size", ["128m", "5000", "700", "37"])
def test_quoted_line_breaks_at_any_split_point(spark, awkward, size):
    rows, path = awkward
    settings = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        tasks = spark.read.text(path).rdd.getNumPartitions()
        found = read_export(spark, path)
        assert {(int(r.id), r.a, r.b) for r in found.collect()} == set(rows) and found.count() == len(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert tasks > 1 or size == "128m"


def test_the_text_is_stored_only_once(spark, awkward, monkeypatch):
    rows, path = awkward
    stored, store = [], exports.cut_lineage
    monkeypatch.setattr(exports, "cut_lineage", lambda table: stored.append(table) or store(table))
    assert read_export(spark, path).count() == len(rows) and len(stored) == 1


def test_headers_blank_lines_and_carriage_returns(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes('﻿b|a\r\n1|"x\r\ny"\r\n\r\n||\r\n2|z'.encode())
    found = read_export(spark, str(tmp_path / "one.txt"))
    assert {(r.a, r.b) for r in found.collect()} == {("x\r\ny", "1"), (None, None), ("z", "2")}
    (tmp_path / "two.txt").write_text("a|b\n1|2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_export(spark, str(tmp_path))
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "none.txt").write_text("")
    with pytest.raises(ValueError, match="no header"):
        read_export(spark, str(tmp_path / "empty"))


def _exported(spark, folder, out, change=lambda name, table: table):
    for name in ("studies", "conditions", "eligibilities"):
        table = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        write_export(change(name, table).repartition(3), f"{out}/{name}.txt")
    return str(out)


def test_text_and_parquet_give_the_same_tables(spark, odd_dir, tmp_path):
    root = _exported(spark, odd_dir, tmp_path / "text", lambda _, t: t.select(*reversed(t.columns)))
    text = registry_ingest(spark, root, str(tmp_path / "a"), text=True)
    parquet = registry_ingest(spark, odd_dir, str(tmp_path / "b"))
    assert text.dtypes == parquet.dtypes
    for name in ("studies", "conditions", "eligibilities"):
        got, want = (spark.read.parquet(f"{tmp_path}/{side}/{name}").toPandas() for side in "ab")
        assert rows_of(got) == rows_of(want)


def test_empty_tables_and_missing_columns(spark, small_dir, tmp_path):
    root = _exported(spark, small_dir, tmp_path / "a", lambda n, t: t.limit(0) if n == "conditions" else t)
    assert registry_ingest(spark, root, str(tmp_path / "out"), text=True).count() == 500
    assert spark.read.parquet(f"{tmp_path}/out/conditions").count() == 0
    root = _exported(spark, small_dir, tmp_path / "b", lambda n, t: t.drop("why_stopped"))
    with pytest.raises(SchemaError, match="why_stopped"):
        registry_ingest(spark, root, str(tmp_path / "out2"), text=True)
