"""Change-feed jobs: deduplication, upsert into studies, refreshed features,
transitions, history, arrival delays and the two streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialguard.operators import changes as ch
from trialguard.operators import features as fe
from trialguard.operators.labels import label_column
from trialguard.operators.trials import assemble_trials
from trialguard.session import cut_lineage, output_dir, run_dir
from trialguard.sources.buckets import BucketTable, row_hash
from trialguard.sources.registry import read_clean, table_path
from trialguard.streaming import feed

APPLIED_TYPE = T.StructType([T.StructField("updated_at", T.TimestampType()),
                             T.StructField("change_id", T.LongType())])


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return read_clean(spark, root, "study_versions")


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return ch.dedup_changes(_versions(spark, root))


def change_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the change feed with one row per change (``changes``) and the
    repeated deliveries set aside (``quarantine``); returns the kept rows.

    Both tables come from one aggregate of copy counts, which is materialised
    once; the quarantine rows are regenerated from the counts in chunks spread
    over tasks.
    """
    out = out or run_dir(spark, root, "change_dedup")
    counted = cut_lineage(ch.count_copies(_versions(spark, root)))
    columns = [c for c in counted.columns if c != "copies"]
    counted.select(*columns).write.mode("overwrite").parquet(f"{out}/changes")
    ch.repeated_deliveries(counted).select(*columns).write.mode("overwrite") \
        .parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/changes")


def upserted_studies(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The stored studies table after merging the feed: the studies columns and
    ``applied``, the version each trial shows."""
    table = BucketTable(spark, f"{out}/studies", "nct_id")
    stored = read_clean(spark, root, "studies").withColumn("applied", F.lit(None).cast(APPLIED_TYPE))
    versions = _versions(spark, root).select("nct_id", "updated_at", "change_id", *ch.VERSION_FIELDS)
    before = table.read()
    if before is not None:
        versions = versions.unionByName(before.where("applied is not null").select(
            "nct_id", "applied.*", *ch.VERSION_FIELDS))
    table.bring_up_to(ch.upsert_latest(stored, cut_lineage(ch.latest_versions(versions))))
    return table.read()


def registry_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the stored studies table and return it.

    Every run starts from the current studies, so new studies and columns the
    feed doesn't own are up to date. Versions that earlier runs applied take
    part beside the feed's, so a feed may be delivered in pieces. Only buckets
    with a changed trial are written.
    """
    out = out or output_dir(spark, root, "registry_upsert")
    return upserted_studies(spark, root, out).drop("applied")


#: The columns of a trial that its features and label are made from.
FEATURE_INPUTS = ("start_date", "enrollment", "phase", "overall_status", "why_stopped", "conditions_text", "criteria")


def feature_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the stored labelled features up to date with the change feed, and
    list the trials whose features or label the feed changes.

    Beside its features a trial's row stores a hash of what they were made
    from. A run compares those hashes and computes features only for trials
    whose inputs have changed, whichever table the change came from; the result
    equals a full rebuild.
    """
    out = out or output_dir(spark, root, "feature_refresh")
    studies, conditions, eligibilities = (read_clean(spark, root, t)
                                          for t in ("studies", "conditions", "eligibilities"))
    upserted = upserted_studies(spark, root, out)
    trials = cut_lineage(assemble_trials(upserted, conditions, eligibilities).select(
        "nct_id", *FEATURE_INPUTS, row_hash(*FEATURE_INPUTS).alias("source")))
    table = BucketTable(spark, f"{out}/labelled_features", "nct_id")
    stored = table.read()
    if stored is None:
        table.create(_labelled(trials))
    else:
        known = stored.select("nct_id", F.col("source").alias("was"))
        stale = trials.join(known, "nct_id", "left").where("not (source <=> was)").drop("was")
        table.merge(_labelled(stale), known.join(trials, "nct_id", "left_anti"))

    merged = upserted.where("applied is not null").select(
        "nct_id", *[F.col(c).alias(f"new_{c}") for c in ch.VERSION_FIELDS])
    differs = " or ".join(f"not ({c} <=> new_{c})" for c in ch.VERSION_FIELDS)
    touched = cut_lineage(studies.join(merged, "nct_id").where(differs).select("nct_id"))
    before = _labelled(assemble_trials(*(t.join(touched, "nct_id", "left_semi")
                                         for t in (studies, conditions, eligibilities))).withColumn("source", F.lit(0)))
    return fe.changed_features(before, table.read().join(touched, "nct_id", "left_semi"))


def _labelled(trials: DataFrame) -> DataFrame:
    return fe.build_features(trials.withColumn("label", label_column()), keep=("label", "source"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often trials move between statuses."""
    return ch.status_transitions(_deduped(spark, root))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's status validity intervals."""
    return ch.status_history(_deduped(spark, root))


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """How late registry changes arrive, per month."""
    return ch.late_change_report(_deduped(spark, root))


def status_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running trial count per current status from the feed read as a stream."""
    out = out or output_dir(spark, root, "status_stream")
    return feed.run_status_stream(spark, table_path(root, "study_versions"), out)


def safety_stop_alert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One alert per trial the first time the feed shows a safety stop."""
    out = out or output_dir(spark, root, "safety_stop_alert_stream")
    return feed.run_safety_alert_stream(spark, table_path(root, "study_versions"), out)
