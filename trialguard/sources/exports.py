"""The registry's delimited text exports, written and read in parallel.

A quoted value may hold line breaks, so whether a line starts a record depends
on all quotes before it. Spark still reads such a file in ranges: every range's
quotes are counted and summed over the ranges before it, and that tells whether
it starts inside a quoted value. So each task puts records together by itself,
except those that cross ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialguard.session import cut_lineage

_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_RECORD = pa.schema([("record", pa.string()), ("header", pa.bool_()), ("part", pa.int64()), ("starts", pa.bool_())])


def write_export(table: DataFrame, path: str, sep: str = "|") -> str:
    """Writes a table as a folder of text files, each with a header line.

    Null is an empty field, dates are yyyy-MM-dd and timestamps are in UTC to
    the microsecond. A value that holds the separator, a quote or a line break
    is quoted, with inner quotes doubled. An empty table gives a header alone.
    """
    table.write.options(**_FORMAT, sep=sep, header="true", nullValue="", emptyValue='""', lineSep="\n", timeZone="UTC",
                        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    return path


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the lines of file ranges: (record, header, part, starts).

    ``part`` is null for a whole record. Lines that go on from the range before
    or into the next one come as one piece each, with the range's number; the
    piece that begins the record has ``starts``.
    """
    part, lines, starts, inside, header = None, [], True, False, False

    def piece() -> list[tuple]:
        return [("\n".join(lines), header, part, starts)] if lines else []

    for batch in batches:
        found = []
        for value, here, within, first in zip(*(c.to_pylist() for c in batch.columns)):
            top = here != part
            if top:
                found += piece()
                part, lines, starts, inside = here, [], not within, within
            odd = value.count('"') % 2 == 1
            if not inside:
                starts, header = True, first and top
                if not odd:
                    if value.strip(" ") not in ("", "\r"):
                        found.append((value, header, None, True))
                    continue
            elif top:
                header = False
            lines.append(value)
            inside = inside != odd
            if not inside:
                found += [(text, head, None if starts else part, starts) for text, head, _, _ in piece()]
                lines = []
        yield _records(found)
    yield _records(piece())


def _records(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RECORD.types)], _RECORD.names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, header) for every record of the text file or folder at ``path``:
    its whole text, with quoted line breaks, and whether it is the first of its
    file. Blank lines between records are no records.

    A file that is not compressed is read by as many tasks as it has ranges.
    Lines become records in the task that reads them; only the pieces of
    records that cross ranges, two a range at most, are moved.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"), "value")
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    ranges = lines.groupBy("file", "range").agg(F.sum(quotes).alias("own")).select(
        "file", "range", F.row_number().over(Window.orderBy("file", "range")).cast("long").alias("part"),
        (F.coalesce(F.sum("own").over(earlier), F.lit(0)) % 2 == 1).alias("within"))
    # a broadcast join leaves the lines in their order
    records = cut_lineage(lines.join(F.broadcast(ranges), ["file", "range"]).select(
        "value", "part", "within", (F.col("range") == 0).alias("first")).mapInArrow(
            _assembled, "record string, header boolean, part long, starts boolean"))
    number = F.count_if("starts").over(Window.orderBy("part", "starts"))
    joined = (records.where("part is not null").withColumn("number", number).groupBy("number").agg(
        F.array_sort(F.collect_list(F.struct("part", "record"))).alias("pieces"), F.bool_or("header").alias("header"))
        .select(F.array_join("pieces.record", "\n").alias("record"), "header"))
    return records.where("part is null").select("record", "header").unionByName(joined).withColumn(
        "record", F.regexp_replace("record", r"\r$", ""))


def read_export(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """The export's columns as text, named by its header line. All files of a
    folder must have the same header; a path without a header is an error."""
    records = read_records(spark, path)
    headers = [r[0] for r in records.where("header").select(F.ltrim("record", F.lit("﻿"))).distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(f"{path} has {'files with different headers' if headers else 'no header'}")
    options = {**_FORMAT, "sep": sep, "multiLine": "true"}
    width = headers[0].count(sep) + 1
    names = spark.createDataFrame([(headers[0],)], "record string").select(
        F.from_csv("record", ", ".join(f"c{k} string" for k in range(width)), options).alias("c")).first()["c"]
    names = [n for n in names if n is not None]
    schema = ", ".join(f"c{k} string" for k in range(len(names)))
    fields = records.where("not header").select(F.from_csv("record", schema, options).alias("c")).select("c.*")
    return fields.toDF(*names)
