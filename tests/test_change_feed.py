"""The change feed: upserts converge whatever the order, and the streams give
the same result after a restart as in one run."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from trialguard.operators import changes as ch
from trialguard.plans.changes import APPLIED_TYPE
from trialguard.sources.registry import read_clean
from trialguard.streaming import feed


def test_upsert_pieces_in_any_order(spark, small_dir):
    studies = read_clean(spark, small_dir, "studies").withColumn(
        "applied", F.lit(None).cast(APPLIED_TYPE))
    versions = read_clean(spark, small_dir, "study_versions")
    early = versions.filter(F.col("received_at") < "2025-06-01")
    late = versions.filter(F.col("received_at") >= "2025-06-01")
    whole = ch.upsert_studies(studies, versions)
    a_then_b = ch.upsert_studies(ch.upsert_studies(studies, early), late)
    b_then_a = ch.upsert_studies(ch.upsert_studies(studies, late), early)
    twice = ch.upsert_studies(whole, versions)
    want = rows_of(whole.toPandas())
    for other in (a_then_b, b_then_a, twice):
        assert rows_of(other.toPandas()) == want


def test_streams_restart_from_checkpoint(spark, small_dir):
    versions = spark.read.parquet(os.path.join(small_dir, "study_versions.parquet"))
    cut = "2025-06-01"
    feed_dir = tempfile.mkdtemp(prefix="feed-") + "/versions"
    restart_out = tempfile.mkdtemp(prefix="stream-restart-")
    once_out = tempfile.mkdtemp(prefix="stream-once-")
    versions.filter(F.col("received_at") < cut).write.parquet(feed_dir)
    feed.run_status_stream(spark, feed_dir, f"{restart_out}/status")
    feed.run_safety_alert_stream(spark, feed_dir, f"{restart_out}/alerts")
    # new messages arrive as a new file; the rerun resumes from the checkpoint
    versions.filter(F.col("received_at") >= cut).write.mode("append").parquet(feed_dir)
    status_restarted = feed.run_status_stream(spark, feed_dir, f"{restart_out}/status")
    alerts_restarted = feed.run_safety_alert_stream(spark, feed_dir, f"{restart_out}/alerts")
    whole = os.path.join(small_dir, "study_versions.parquet")
    status_once = feed.run_status_stream(spark, whole, f"{once_out}/status")
    alerts_once = feed.run_safety_alert_stream(spark, whole, f"{once_out}/alerts")
    assert rows_of(status_restarted.toPandas()) == rows_of(status_once.toPandas())
    assert rows_of(alerts_restarted.toPandas()) == rows_of(alerts_once.toPandas())


def test_upsert_rerun_adds_new_studies_and_changes_nothing_else(spark, small_dir):
    from trialguard.plans.changes import registry_upsert
    root, out = tempfile.mkdtemp(prefix="registry-"), tempfile.mkdtemp(prefix="upsert-")
    studies = spark.read.parquet(os.path.join(small_dir, "studies.parquet"))
    late = studies.agg(F.max("nct_id")).first()[0]
    spark.read.parquet(os.path.join(small_dir, "study_versions.parquet")).write.parquet(
        f"{root}/study_versions.parquet")
    studies.filter(F.col("nct_id") != late).write.parquet(f"{root}/studies.parquet")
    first = registry_upsert(spark, root, out)
    before = rows_of(first.toPandas())
    assert rows_of(registry_upsert(spark, root, out).toPandas()) == before
    studies.filter(F.col("nct_id") == late).write.mode("append").parquet(f"{root}/studies.parquet")
    after = registry_upsert(spark, root, out)
    assert late in [r.nct_id for r in after.collect()]
    assert rows_of(after.filter(F.col("nct_id") != late).toPandas()) == [r for r in before if r[0] != late]
    assert rows_of(first.toPandas()) == before


def test_quarantine_holds_every_repeat(spark, odd_dir):
    from trialguard.plans.changes import change_dedup
    out = tempfile.mkdtemp(prefix="dedup-")
    kept = change_dedup(spark, odd_dir, out)
    raw = read_clean(spark, odd_dir, "study_versions")
    quarantine = spark.read.parquet(out + "/quarantine")
    assert kept.count() == raw.select("change_id").distinct().count()
    assert quarantine.count() == raw.count() - kept.count()
    together = rows_of(kept.unionByName(quarantine).toPandas())
    assert together == rows_of(raw.select(*kept.columns).toPandas())


def test_heavily_repeated_change_is_split_into_chunks(spark):
    rows = [(1, 5), (2, 1), (3, 12)]
    counted = spark.createDataFrame(rows, "change_id long, copies long").withColumn("v", F.lit("x"))
    extra = ch.repeated_deliveries(counted.select("change_id", "v", "copies"), chunk=4)
    got = {r.change_id: r["count"] for r in extra.groupBy("change_id").count().collect()}
    assert got == {1: 4, 3: 11}


def test_streams_over_many_batches_match_the_batch_result(spark, odd_dir):
    from trialguard.operators.labels import label_column
    from trialguard.sources.registry import clean_strings
    raw = spark.read.parquet(os.path.join(odd_dir, "study_versions.parquet"))
    feed_dir = tempfile.mkdtemp(prefix="feed-many-") + "/versions"
    out = tempfile.mkdtemp(prefix="stream-many-")
    # four files in arrival order; each micro-batch takes one, so later files
    # carry repeats of earlier changes and versions older than those kept
    ranked = raw.withColumn("__q", F.ntile(4).over(Window.orderBy("received_at", "change_id")))
    for q in range(1, 5):
        ranked.filter(F.col("__q") == q).drop("__q").write.mode("append").parquet(feed_dir)
    counts = feed.run_status_stream(spark, feed_dir, f"{out}/status", max_files_per_trigger=1)
    alerts = feed.run_safety_alert_stream(spark, feed_dir, f"{out}/alerts",
                                          max_files_per_trigger=1)
    versions = clean_strings(raw)
    want_counts = ch.status_counts(ch.latest_versions(ch.dedup_changes(versions)))
    want_alerts = ch.safety_stop_alerts(versions, label_column())
    assert rows_of(counts.toPandas()) == rows_of(want_counts.toPandas())
    assert rows_of(alerts.toPandas()) == rows_of(want_alerts.toPandas())
    batches = [p for p in os.listdir(f"{out}/status/status_counts") if p.startswith("snapshot=")]
    assert len(batches) == 4


def test_trials_split_into_chunks_give_the_same_history(spark, odd_dir):
    versions = ch.dedup_changes(read_clean(spark, odd_dir, "study_versions"))
    whole_moves = rows_of(ch.status_transitions(versions).toPandas())
    whole_history = rows_of(ch.status_history(versions).toPandas())
    # few sample points per range partition, as on large tables
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        for chunk_rows in (3,):
            chunked, split = ch.version_chunks(versions, chunk_rows)
            assert split
            per_trial = chunked.groupBy("nct_id").agg(F.countDistinct("__c").alias("k"))
            assert per_trial.filter(F.col("k") > 1).count() > 0
            assert rows_of(ch.status_transitions(versions, chunk_rows).toPandas()) == whole_moves
            assert rows_of(ch.status_history(versions, chunk_rows).toPandas()) == whole_history
    finally:
        spark.conf.set(key, before)


def test_partition_combine_keeps_each_trials_latest_version():
    import random

    import pandas as pd
    rng = random.Random(5)
    rows = [("HOT", rng.randint(0, 50), i, rng.choice(["A", "B", None])) for i in range(3000)]
    rows += [(f"T{i % 40}", rng.randint(0, 50), 10_000 + i, rng.choice(["A", None]))
             for i in range(400)]
    frame = pd.DataFrame(rows, columns=["nct_id", "updated_us", "change_id", "overall_status"])
    batches = [frame.iloc[i:i + 97] for i in range(0, len(frame), 97)]
    got = pd.concat(list(feed.latest_in_partition(iter(batches), flush_rows=50)))
    want = {}
    for r in rows:
        if r[0] not in want or (r[1], r[2]) > (want[r[0]][1], want[r[0]][2]):
            want[r[0]] = r
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        w = want[r.nct_id]
        assert (r.updated_us, r.change_id) == (w[1], w[2])
        assert (r.overall_status if isinstance(r.overall_status, str) else None) == w[3]


def test_one_call_folds_the_versions_of_many_trials():
    import pandas as pd

    class Kept:
        """Holds a group's state as the stream does."""
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def fold(*rows):
        frame = pd.DataFrame(rows, columns=["nct_id", "updated_us", "change_id", "overall_status"])
        moves = list(feed.latest_status_deltas((3,), iter([frame[:2], frame[2:]]), kept))
        return {r.overall_status: r.delta for m in moves for r in m.itertuples()}

    kept = Kept()
    assert fold(("T1", 5, 1, "A"), ("T2", 5, 2, "A"), ("T3", 1, 3, None), ("T1", 4, 9, "B")) == {"A": 2, None: 1}
    # T1 moves on, T2 comes late, T3 comes again and T4 is new
    assert fold(("T1", 5, 4, "B"), ("T2", 4, 8, "C"), ("T3", 1, 3, None), ("T4", 1, 5, "A")) == {"B": 1}
    assert fold(("T2", 4, 8, "C")) == {}
    assert dict(zip(kept.get[0], kept.get[3])) == {"T1": "B", "T2": "A", "T3": None, "T4": "A"}
