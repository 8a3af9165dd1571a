"""CSV export that spreadsheet tools open as UTF-8, and its reader.

The byte order mark is written as the first character of the first header
name, so every part file of the output folder starts with it. Values keep
their leading and trailing spaces (Spark's writer trims them by default),
values with commas, quotes or line breaks are quoted with inner quotes
doubled, and null is an empty unquoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, bom: bool = True, single_file: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header, optionally with a byte order mark.

    ``single_file`` coalesces to one part file; use it only for small report
    tables, since it funnels the write through one task.
    """
    cols = df.columns
    out = df.select([F.col(f"`{c}`").alias((BOM + c) if (bom and i == 0) else c)
                     for i, c in enumerate(cols)])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` (multi-line values allowed),
    dropping the byte order mark from the first column name.

    An empty unquoted field is null and a quoted empty field ``""`` is the
    empty string. (Spark's reader spells null as the empty string by default,
    which would turn both into null; the reader is given a null spelling, a
    lone NUL character, that text values do not take.) All columns are read
    as strings unless ``schema`` is given.
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
              .option("nullValue", "\u0000").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    df = reader.csv(path)
    renamed = [c[1:] if c.startswith(BOM) else c for c in df.columns]
    df = df.toDF(*renamed)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
