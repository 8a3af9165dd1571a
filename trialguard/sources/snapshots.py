"""A table stored as numbered Parquet snapshots under one folder.

Parquet cannot be overwritten while it is being read, so a table that a job
updates from its own previous state (an upsert target, a stream's keyed
state) is written as ``snapshot=<n>`` folders; readers take the highest
complete one (it has Spark's ``_SUCCESS`` marker). Writing snapshot ``n``
again replaces it with the same content, which makes a replayed stream batch
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "snapshot="


class SnapshotTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.base)
        return jvm, path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots, ascending."""
        jvm, path, fs = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.base}/{_PREFIX}{version:010d}"

    def latest(self, before: int | None = None) -> int | None:
        """The highest complete snapshot number, below ``before`` when given."""
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        v = self.latest(before)
        return None if v is None else self.read(v)

    def write(self, version: int, df: DataFrame) -> str:
        path = self.path(version)
        df.write.mode("overwrite").parquet(path)
        return path
