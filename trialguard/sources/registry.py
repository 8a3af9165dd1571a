"""Registry tables: declared schemas, validation and null-spelling cleanup.

The registry export writes missing values as text (``NA``, ``None``, ...).
Cleaning is a single projection over the scan, so Catalyst keeps predicate
pushdown and column pruning: a job that reads two columns of ``studies`` scans
two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialguard.sources.exports import read_export
from trialguard.vocab import NULL_SPELLINGS

STUDIES_SCHEMA = T.StructType([
    T.StructField("nct_id", T.StringType()),
    T.StructField("overall_status", T.StringType()),
    T.StructField("why_stopped", T.StringType()),
    T.StructField("brief_title", T.StringType()),
    T.StructField("official_title", T.StringType()),
    T.StructField("study_type", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("completion_date", T.DateType()),
    T.StructField("enrollment", T.LongType()),
    T.StructField("enrollment_type", T.StringType()),
    T.StructField("last_update_posted", T.TimestampType()),
])

CONDITIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nct_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

ELIGIBILITIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nct_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("minimum_age", T.StringType()),
    T.StructField("maximum_age", T.StringType()),
    T.StructField("criteria", T.StringType()),
])

STUDY_VERSIONS_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("nct_id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("overall_status", T.StringType()),
    T.StructField("why_stopped", T.StringType()),
    T.StructField("enrollment", T.LongType()),
    T.StructField("phase", T.StringType()),
])

FEATURE_CATALOG_SCHEMA = T.StructType([
    T.StructField("feature_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature_group", T.StringType()),
    T.StructField("description", T.StringType()),
])

SCHEMAS = {
    "studies": STUDIES_SCHEMA,
    "conditions": CONDITIONS_SCHEMA,
    "eligibilities": ELIGIBILITIES_SCHEMA,
    "study_versions": STUDY_VERSIONS_SCHEMA,
    "feature_catalog": FEATURE_CATALOG_SCHEMA,
}

# Columns a job cannot run without; a table lacking one is rejected.
REQUIRED = {
    "studies": ("nct_id", "overall_status", "why_stopped"),
    "conditions": ("nct_id", "name"),
    "eligibilities": ("nct_id", "criteria"),
    "study_versions": ("change_id", "nct_id", "updated_at", "received_at"),
    "feature_catalog": ("feature_name", "position"),
}


class SchemaError(ValueError):
    """A registry table lacks a required column."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def null_spelling_to_null(column: Column, spellings=NULL_SPELLINGS) -> Column:
    """Null when the value is exactly one of the export's null spellings."""
    return F.when(column.isin(list(spellings)), F.lit(None)).otherwise(column)


def clean_strings(df: DataFrame, spellings=NULL_SPELLINGS) -> DataFrame:
    """Turn null spellings into nulls in every string column; other values pass unchanged."""
    return df.select([
        null_spelling_to_null(F.col(f.name), spellings).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def conform(df: DataFrame, schema: T.StructType, required=()) -> DataFrame:
    """Validate required columns, then select and cast to the declared schema.

    Optional declared columns missing from the input come back as typed nulls;
    extra input columns are dropped.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"missing required column(s): {', '.join(missing)}")
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one registry table as stored (Parquet), validated against its declared schema."""
    raw = spark.read.parquet(path)
    return conform(raw, SCHEMAS[name], REQUIRED.get(name, ()))


def read_clean(spark: SparkSession, root: str, name: str,
               keep: dict[str, tuple] | None = None) -> DataFrame:
    """Read a registry table from ``root`` with null spellings turned into nulls.

    ``keep`` maps columns to the values a job needs, e.g. the stopped status
    codes. Those rows are selected on the stored values, before the cleanup,
    so the predicate reaches the Parquet scan (a filter on a cleaned column
    cannot be pushed through its null-spelling expression). The values must
    not be null spellings; then the rows are the same as when filtering after
    the cleanup.
    """
    table = read_table(spark, table_path(root, name), name)
    for column, values in (keep or {}).items():
        clash = set(values) & set(NULL_SPELLINGS)
        if clash:
            raise ValueError(f"{sorted(clash)} are null spellings and cannot be kept in {column}")
        table = table.filter(F.col(column).isin(list(values)))
    return clean_strings(table)


def ingest(spark: SparkSession, root: str, out: str,
           tables=("studies", "conditions", "eligibilities"), text: bool = False) -> dict[str, str]:
    """Validate and clean the raw registry tables and write cleaned Parquet copies.

    With ``text``, the folder holds the registry's pipe-delimited export, one
    ``<table>.txt`` per table, whose quoted values may span lines.
    Every table is validated before anything is written, so a bad export
    leaves no partial output. Returns the written path of each table.
    """
    cleaned = {name: read_text(spark, f"{root.rstrip('/')}/{name}.txt", name) if text
               else read_clean(spark, root, name) for name in tables}
    paths = {}
    for name, df in cleaned.items():
        path = f"{out.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def _clean_cte(name: str) -> str:
    schema = SCHEMAS[name]
    spellings = ", ".join("'" + s.replace("'", "''") + "'" for s in NULL_SPELLINGS)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(f"CASE WHEN {f.name} IN ({spellings}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return f"clean_{name} AS (SELECT {', '.join(cols)} FROM {name})"


# SQL common-table expressions that clean each raw table the same way as
# ``read_clean``; the oracle queries of the jobs start from these.
CLEAN_STUDIES_CTE = _clean_cte("studies")
CLEAN_CONDITIONS_CTE = _clean_cte("conditions")
CLEAN_ELIGIBILITIES_CTE = _clean_cte("eligibilities")
CLEAN_STUDY_VERSIONS_CTE = _clean_cte("study_versions")

# Cleaned studies table, as registry_ingest returns it.
CLEAN_STUDIES_SQL = f"WITH {CLEAN_STUDIES_CTE} SELECT * FROM clean_studies"


def read_text(spark: SparkSession, path: str, name: str, sep: str = "|") -> DataFrame:
    """Read a registry text export (pipe-delimited with a header by default)
    with the declared schema of table ``name``, and clean null spellings.

    Columns are found by name. Values are read as text and cast with
    ``try_cast``, so a malformed number or date becomes null instead of failing
    the job.
    """
    raw = read_export(spark, path, sep)
    schema = SCHEMAS[name]
    present = set(raw.columns)
    missing = [c for c in REQUIRED.get(name, ()) if c not in present]
    if missing:
        raise SchemaError(f"missing required column(s): {', '.join(missing)}")
    # timestamps without a zone are in UTC, whatever the session's zone
    utc = "coalesce(try_cast(concat(`{0}`, '+00:00') AS timestamp), try_cast(`{0}` AS timestamp))"
    typed = raw.select([
        (F.expr(utc.format(f.name) if isinstance(f.dataType, T.TimestampType)
                else f"try_cast(`{f.name}` AS {f.dataType.simpleString()})") if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
    return clean_strings(typed)
