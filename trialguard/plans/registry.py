"""Ingest and assembly jobs: cleaned registry tables, the trials table, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.operators import trials as tr
from trialguard.plans import common
from trialguard.session import run_dir
from trialguard.sources import registry
from trialguard.sources.csv import read_csv, write_csv


def registry_ingest(spark: SparkSession, root: str, out: str | None = None,
                    text: bool = False) -> DataFrame:
    """Validate and clean studies, conditions and eligibilities, write cleaned
    Parquet copies, and return the cleaned studies table as written. With
    ``text``, the folder holds the registry's pipe-delimited text export."""
    out = out or run_dir(spark, root, "registry")
    paths = registry.ingest(spark, root, out, text=text)
    return spark.read.parquet(paths["studies"])


def trial_assembly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the trials table (one row per trial) and return it as written."""
    out = out or run_dir(spark, root, "trials")
    common.trials(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def conditions_text(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's distinct condition names as one sorted text."""
    return tr.conditions_text(registry.read_clean(spark, root, "conditions"))


def csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the trials' ids and free-text columns as CSV with a byte order mark,
    and return the folder as read back."""
    out = out or run_dir(spark, root, "csv_export")
    cols = ["nct_id", "why_stopped", "conditions_text", "criteria"]
    write_csv(common.trials(spark, root).select(*cols), out, bom=True)
    return read_csv(spark, out)
