"""Tables written once to the cluster's shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trialguard.session import checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/trialguard-llm/{purpose}-{uuid.uuid4().hex}"


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    Later passes read only the columns they use, and a lost executor costs a
    re-read instead of a recomputation.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
