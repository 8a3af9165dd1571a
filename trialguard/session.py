"""Session settings and shared storage locations.

Jobs that write tables or cut lineage use the shared folder the cluster names
in ``spark.checkpoint.dir``. Nothing here falls back to a machine-local folder:
a caller without that setting must pass an explicit output path.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "trialguard.output.dir"


def build_session(master: str | None = None, app_name: str = "trialguard",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew-join handling splits oversized partitions of hot keys. Stream state
    (one entry per trial) is kept in RocksDB, off the JVM heap, and only
    changed entries are checkpointed with each micro-batch.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, if one is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, input_root: str, job: str) -> str:
    """Where a job writes its tables for the input folder ``input_root``.

    ``trialguard.output.dir`` wins; otherwise a folder under the shared
    checkpoint folder, and without one under the session's warehouse
    location. The input path is hashed into the name so that runs on
    different inputs never share tables.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if ckpt:
            base = ckpt.rstrip("/") + "/trialguard"
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse:
                raise RuntimeError("no output folder: set spark.checkpoint.dir or "
                                   "trialguard.output.dir")
            base = warehouse.rstrip("/") + "/trialguard"
    key = input_root if "://" in input_root else os.path.abspath(input_root)
    tag = hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}/{job}"


def run_dir(spark: SparkSession, input_root: str, job: str) -> str:
    """A new folder for one run of a job, so tables that earlier runs returned
    stay readable."""
    return f"{output_dir(spark, input_root, job)}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and return it, so that several passes over it (model
    fits, multi-branch aggregates) read it once computed.

    With a shared checkpoint folder the table is checkpointed there, which
    also cuts the lineage: after a lost executor the job restarts from this
    table instead of from the scans. Without one it is persisted (memory,
    then disk) and lost blocks are recomputed from the lineage.
    """
    spark = df.sparkSession
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(ckpt)
    return df.checkpoint(eager=True)
