"""Tables merged bucket by bucket, and the features kept up to date in one."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from trialguard.plans import changes, common
from trialguard.sources.buckets import BucketTable
from trialguard.vocab import FEATURES


@pytest.fixture
def table(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "table"), "id", rows_per_bucket=20)
    table.create(_rows(spark, [(f"k{i}", i, None) for i in range(500)]))
    return table


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, a int, b int")


def _content(table):
    return {r.id: (r.a, r.b) for r in table.read().collect()}


def test_one_changed_row_rewrites_one_bucket(spark, table):
    before, old = table.manifest()["folders"], table.read()
    assert len(before) == 25
    assert len(table.bring_up_to(table.read().withColumn("a", F.expr("if(id = 'k7', -1, a)")))) == 1
    after = table.manifest()["folders"]
    assert sum(after[b] != before[b] for b in before) == 1
    assert _content(table) == {f"k{i}": (-1 if i == 7 else i, None) for i in range(500)}
    assert {r.a for r in old.collect()} == set(range(500))
    assert table.bring_up_to(table.read()) == [] and table.version() == 2


def test_rows_are_replaced_inserted_and_removed(spark, table):
    gone = _rows(spark, [("k1", 0, 0), ("absent", 0, 0)])
    table.merge(_rows(spark, [("k2", None, 2), ("new", 5, 5)]), gone)
    assert _content(table) == {f"k{i}": (i, None) for i in range(500) if i not in (1, 2)} | {
        "k2": (None, 2), "new": (5, 5)}
    # a value that moves to another column is a change, although a hash skips nulls
    assert table.bring_up_to(table.read().withColumn("a", F.expr("if(id = 'k2', 2, a)"))
                             .withColumn("b", F.expr("if(id = 'k2', null, b)")))
    assert _content(table)["k2"] == (2, None)
    table.bring_up_to(_rows(spark, []))
    assert _content(table) == {}


def test_a_run_that_dies_before_its_manifest_changes_nothing(spark, table, monkeypatch):
    before = _content(table)
    monkeypatch.setattr(table, "_publish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        table.merge(_rows(spark, [("k2", None, 2)]))
    assert _content(table) == before


def test_two_runs_cannot_publish_the_same_version(table):
    with pytest.raises(RuntimeError):
        table._publish(1, {})


def _copy(source, root):
    os.makedirs(root)
    for name in ("studies", "conditions", "eligibilities", "study_versions"):
        path = os.path.join(source, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(path) else shutil.copy)(path, os.path.join(root, f"{name}.parquet"))


def _rebuilt(spark, root, upserted, tmp):
    """The labelled features built from scratch on the merged studies."""
    if not os.path.exists(tmp):
        _copy(root, tmp)
    upserted.write.parquet(f"{tmp}/merged.parquet")
    os.rename(f"{tmp}/studies.parquet", f"{tmp}/replaced")
    os.rename(f"{tmp}/merged.parquet", f"{tmp}/studies.parquet")
    return common.labelled(spark, tmp).select("nct_id", *FEATURES, "label").toPandas()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_features_equal_a_full_rebuild(spark, data_root, folder, tmp_path):
    root, out = str(tmp_path / "registry"), str(tmp_path / "out")
    _copy(os.path.join(data_root, folder), root)
    stored = BucketTable(spark, f"{out}/labelled_features", "nct_id")
    found = changes.feature_refresh(spark, root, out).toPandas()
    old = common.labelled(spark, root).toPandas().set_index("nct_id")
    new = _rebuilt(spark, root, changes.registry_upsert(spark, root, str(tmp_path / "up")), str(tmp_path / "a"))
    assert rows_of(stored.read().select("nct_id", *FEATURES, "label").toPandas()) == rows_of(new)
    new = new.set_index("nct_id")
    want = set()
    for trial in old.index:
        names = tuple(f for f in FEATURES if old.at[trial, f] != new.at[trial, f])
        if names or old.at[trial, "label"] != new.at[trial, "label"]:
            want.add((trial, old.at[trial, "label"], new.at[trial, "label"], names))
    assert len(want) > 10
    assert {(r.nct_id, r.old_label, r.new_label, tuple(r.changed_features)) for r in found.itertuples()} == want

    version = stored.version()
    assert rows_of(changes.feature_refresh(spark, root, out).toPandas()) == rows_of(found)
    assert stored.version() == version

    # one trial's criteria change: only its bucket is written, and all still equals a rebuild
    path, trial = f"{root}/eligibilities.parquet", new.index[0]
    rows = spark.read.parquet(path).withColumn("criteria", F.expr(f"if(nct_id = '{trial}', 'BMI over 30', criteria)"))
    rows.write.parquet(f"{tmp_path}/changed.parquet")
    os.rename(path, f"{tmp_path}/before")
    os.rename(f"{tmp_path}/changed.parquet", path)
    before = stored.manifest()["folders"]
    changes.feature_refresh(spark, root, out)
    assert sum(before[b] != f for b, f in stored.manifest()["folders"].items()) == 1
    new = _rebuilt(spark, root, changes.registry_upsert(spark, root, str(tmp_path / "up2")), str(tmp_path / "b"))
    assert rows_of(stored.read().select("nct_id", *FEATURES, "label").toPandas()) == rows_of(new)
