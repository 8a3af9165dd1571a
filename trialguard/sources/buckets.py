"""A keyed table that is updated in place, bucket by bucket.

Rows are dealt into buckets by a hash of their key. A manifest names the folder
that holds each bucket; an update writes the buckets it touches to a new folder
and then a new manifest, which lists them there and all others where they were.
So a small update costs a small write, tables read earlier stay readable, and a
run that dies before its manifest is complete leaves the table as it was.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialguard.session import cut_lineage

BUCKET = "__bucket"


def row_hash(*columns: str) -> F.Column:
    """A hash of the columns in which nulls count too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


class BucketTable:
    """The table under ``base`` with one row per ``key``, which is never null.
    ``rows_per_bucket`` sets the number of buckets when the table is created."""

    def __init__(self, spark: SparkSession, base: str, key: str, rows_per_bucket: int = 1_000_000):
        self.spark, self.base, self.key = spark, base.rstrip("/"), key
        self.rows_per_bucket = rows_per_bucket

    def _files(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/manifests")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The number of the newest manifest, 0 without a table."""
        path, files = self._files()
        if not files.exists(path):
            return 0
        names = (status.getPath().getName() for status in files.listStatus(path))
        return max((int(name) for name in names if name.isdigit()), default=0)

    def manifest(self) -> dict | None:
        """Number of buckets, schema, and the folder of each bucket that has rows."""
        version = self.version()
        if not version:
            return None
        return json.loads(self.spark.read.text(f"{self.base}/manifests/{version}", wholetext=True).first()[0])

    def _publish(self, version: int, manifest: dict) -> None:
        """Adds a manifest, which appears whole or not at all. If another run
        has published the same version meanwhile, this one fails."""
        path, files = self._files()
        new = self.spark._jvm.org.apache.hadoop.fs.Path
        draft, final = new(path, f"draft-{uuid.uuid4().hex}"), new(path, str(version))
        out = files.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.base} was written by another run")

    def _write(self, rows: DataFrame, buckets: int) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        (rows.withColumn(BUCKET, self._bucket(buckets)).repartition(buckets, BUCKET)
         .write.partitionBy(BUCKET).parquet(f"{self.base}/{folder}"))
        return folder

    def _bucket(self, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _filled(self, folder: str) -> dict[str, str]:
        """Where each bucket written to ``folder`` lies."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{folder}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = (status.getPath().getName() for status in files.listStatus(path))
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names if name.startswith(BUCKET)}

    def create(self, rows: DataFrame) -> None:
        """Stores ``rows`` as the whole table."""
        rows = cut_lineage(rows)
        buckets = max(16, math.ceil(rows.count() / self.rows_per_bucket))
        self._publish(self.version() + 1, {"buckets": buckets, "schema": rows.schema.json(),
                                           "folders": self._filled(self._write(rows, buckets))})

    def _read(self, manifest: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(manifest["schema"]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.base}/{f}" for f in sorted(folders)])

    def read(self) -> DataFrame | None:
        """The table as it is now, or None before it is created."""
        manifest = self.manifest()
        return manifest and self._read(manifest, list(manifest["folders"].values()))

    def merge(self, changed: DataFrame, gone: DataFrame | None = None) -> list[int]:
        """Replaces or inserts the rows of ``changed`` and removes the keys of
        ``gone``. Rewrites only the buckets they fall into, and returns those."""
        manifest, version = self.manifest(), self.version()
        buckets, columns = manifest["buckets"], list(StructType.fromJson(json.loads(manifest["schema"])).names)
        changed = cut_lineage(changed.select(*columns))
        keys = changed.select(self.key)
        if gone is not None:
            keys = keys.unionByName(gone.select(self.key))
        keys = cut_lineage(keys)
        touched = sorted(r[0] for r in keys.select(self._bucket(buckets)).distinct().collect())
        if not touched:
            return []
        old = self._read(manifest, [manifest["folders"][str(b)] for b in touched if str(b) in manifest["folders"]])
        folder = self._write(old.join(keys, self.key, "left_anti").unionByName(changed), buckets)
        folders = {b: f for b, f in manifest["folders"].items() if int(b) not in touched}
        self._publish(version + 1, {**manifest, "folders": folders | self._filled(folder)})
        return touched

    def bring_up_to(self, rows: DataFrame) -> list[int]:
        """Makes the table equal ``rows``, creating it if need be, and returns the
        buckets that had to be written. Keys and hashes are compared first, so
        only rows that differ are moved."""
        stored = self.read()
        if stored is None:
            self.create(rows)
            return list(range(self.manifest()["buckets"]))
        rows = cut_lineage(rows)
        columns = stored.columns
        now = rows.select(self.key, row_hash(*columns).alias("__now"))
        both = cut_lineage(stored.select(self.key, row_hash(*columns).alias("__was"))
                           .join(now, self.key, "full").where("not (__was <=> __now)"))
        return self.merge(rows.join(both.where("__now is not null"), self.key, "left_semi"),
                          both.where("__now is null"))
