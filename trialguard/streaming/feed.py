"""Structured Streaming jobs over the registry change feed.

The feed is read as a file stream. Per-trial state lives in Spark's state
store, keyed by ``nct_id`` or a group of them and checkpointed with the
stream's offsets, so a micro-batch reads and writes only the state of the
trials it carries and their groups, and a restart resumes from the last
committed batch.

* Safety alerts are a built-in streaming aggregate: the ``min`` of a struct
  ordered by (updated_at, change_id) per trial. It is combined partially on
  every task before the shuffle, so a trial with very many versions never
  gathers them in one task. In update mode each batch emits the alerts it
  raised or replaced; they are written to a log partition named by the batch
  number, so a replayed batch rewrites the same files.
* Status counts need the status a trial leaves as well as the one it enters.
  Each input partition first keeps only every trial's latest version (a
  map-side combine); then ``applyInPandasWithState`` keeps the latest versions
  of a group of trials and emits -1 for the old and +1 for the new status
  whenever a trial's current status changes. Trials share a group by a hash of
  their id, so Python is called per group and not per trial. Each batch adds
  its moves to the small counts table (one row per status), written as a
  numbered snapshot.

Both merges are order-independent and ignore repeated deliveries: a late
version only counts when it is later than the kept one (or, for alerts,
earlier), and a copy equals what is kept.
"""

from __future__ import annotations

from collections import Counter
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trialguard.operators.labels import label_column
from trialguard.sources.registry import STUDY_VERSIONS_SCHEMA, clean_strings
from trialguard.sources.snapshots import SnapshotTable

#: Groups of trials whose latest versions are kept together. Part of a stream's
#: checkpoint: a stream begun with another number can't be resumed.
TRIAL_GROUPS = 1 << 14
#: The latest version of each trial of a group, one array per column.
LATEST_STATE = T.StructType([
    T.StructField("nct_id", T.ArrayType(T.StringType())),
    T.StructField("updated_us", T.ArrayType(T.LongType())),
    T.StructField("change_id", T.ArrayType(T.LongType())),
    T.StructField("overall_status", T.ArrayType(T.StringType())),
])
STATUS_DELTA = T.StructType([
    T.StructField("overall_status", T.StringType()),
    T.StructField("delta", T.LongType()),
])
ALERT_COLUMNS = ("nct_id", "change_id", "updated_at", "overall_status", "why_stopped")


def versions_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """The change feed at ``path`` (a Parquet file or folder) as a cleaned stream."""
    reader = spark.readStream.schema(STUDY_VERSIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # a file stream watches a folder: watch the file's folder for that name only
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return clean_strings(reader.parquet(path))


def _run(stream: DataFrame, checkpoint: str, on_batch, mode: str) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_status_deltas(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
                         ) -> Iterator[pd.DataFrame]:
    """Fold new versions of a group's trials into the kept latest versions; emit
    by how much each status gains or loses trials."""
    latest = {trial: version for trial, *version in zip(*state.get)} if state.exists else {}
    moves, changed = Counter(), False
    for frame in frames:
        for trial, *version in zip(*[frame[c].tolist() for c in LATEST_STATE.names]):
            old = latest.get(trial)
            if old is not None and version[:2] <= old[:2]:
                continue
            if pd.isna(version[2]):
                version[2] = None
            if old is not None:
                moves[old[2]] -= 1
            moves[version[2]] += 1
            latest[trial], changed = version, True
    if changed:
        state.update((list(latest), *map(list, zip(*latest.values()))))
    moves = {status: delta for status, delta in moves.items() if delta}
    if moves:
        yield pd.DataFrame({"overall_status": list(moves), "delta": list(moves.values())})


def _latest_rows(frame: pd.DataFrame) -> pd.DataFrame:
    ordered = frame.sort_values(["updated_us", "change_id"], kind="stable")
    return ordered.drop_duplicates("nct_id", keep="last")


def latest_in_partition(frames: Iterator[pd.DataFrame], flush_rows: int = 200_000
                        ) -> Iterator[pd.DataFrame]:
    """Keep each trial's latest version among the rows of one input partition
    (a map-side combine before the state shuffle): the kept rows are reduced
    again whenever they pass ``flush_rows``, so memory follows the number of
    trials in the partition, not its rows."""
    kept: list[pd.DataFrame] = []
    size = 0
    for frame in frames:
        if frame.empty:
            continue
        kept.append(_latest_rows(frame))
        size += len(kept[-1])
        if size > flush_rows and len(kept) > 1:
            kept = [_latest_rows(pd.concat(kept, ignore_index=True))]
            size = len(kept[0])
    if kept:
        yield _latest_rows(pd.concat(kept, ignore_index=True))


def status_deltas(versions: DataFrame) -> DataFrame:
    """The stream of (status, +1/-1) moves of trials between current statuses.

    Each input partition first keeps only every trial's latest version, so a
    trial with very many versions in one micro-batch reaches the state
    shuffle as at most one row per input partition."""
    keyed = versions.select("nct_id", F.unix_micros("updated_at").alias("updated_us"),
                            "change_id", "overall_status")
    combined = keyed.mapInPandas(latest_in_partition, keyed.schema)
    grouped = combined.withColumn("trial_group", F.pmod(F.xxhash64("nct_id"), F.lit(TRIAL_GROUPS)))
    return grouped.groupBy("trial_group").applyInPandasWithState(
        latest_status_deltas, STATUS_DELTA, LATEST_STATE, "append", GroupStateTimeout.NoTimeout)


def run_status_stream(spark: SparkSession, feed_path: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each trial's latest version from the feed and the trial count per
    current status; returns the status counts after all available input."""
    counts = SnapshotTable(spark, f"{out}/status_counts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        moved = batch.groupBy("overall_status").agg(F.sum("delta").alias("trials"))
        prev = counts.read_latest(before=batch_id)
        if prev is not None:
            moved = moved.unionByName(prev)
        merged = moved.groupBy("overall_status").agg(F.sum("trials").cast("bigint").alias("trials"))
        counts.write(batch_id, merged.filter(F.col("trials") != 0).coalesce(1))

    stream = status_deltas(versions_stream(spark, feed_path, max_files_per_trigger))
    _run(stream, f"{out}/checkpoint", on_batch, "append")
    latest = counts.read_latest()
    if latest is None:
        return spark.createDataFrame([], "overall_status string, trials bigint")
    return latest


def earliest_safety_stops(versions: DataFrame) -> DataFrame:
    """Per trial, the earliest safety-stop version seen so far (a streaming aggregate)."""
    hits = versions.filter(label_column() == 1)
    return hits.groupBy("nct_id").agg(F.min(F.struct(
        "updated_at", "change_id", "overall_status", "why_stopped")).alias("a"))


def current_alerts(log: DataFrame) -> DataFrame:
    """The alert table from the alert log: each trial's earliest logged alert."""
    first = log.groupBy("nct_id").agg(
        F.min(F.struct("updated_at", "change_id", "overall_status", "why_stopped")).alias("a"))
    return first.select("nct_id", "a.change_id", "a.updated_at", "a.overall_status",
                        "a.why_stopped")


def run_safety_alert_stream(spark: SparkSession, feed_path: str, out: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise one alert per trial at its earliest safety-stop version; an
    earlier-dated version arriving late replaces the alert. Returns the alert
    table after all available input."""
    log_path = f"{out}/alert_log"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        raised = batch.select("nct_id", "a.change_id", "a.updated_at", "a.overall_status",
                              "a.why_stopped")
        raised.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id:010d}")

    stream = earliest_safety_stops(versions_stream(spark, feed_path, max_files_per_trigger))
    _run(stream, f"{out}/checkpoint", on_batch, "update")
    schema = T.StructType([STUDY_VERSIONS_SCHEMA[c] for c in ALERT_COLUMNS])
    if not _exists(spark, log_path):
        return spark.createDataFrame([], schema)
    return current_alerts(spark.read.schema(schema).parquet(log_path))


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)
