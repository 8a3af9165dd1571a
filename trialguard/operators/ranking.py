"""Running totals and ranks over a global order without a single-task window.

A window ordered over a whole table runs in one task. These helpers split
the order into buckets that are monotone in the ordering key, total each
bucket (a small table, one row per bucket), turn the totals into bucket
offsets with a window over that small table, and finish with windows
partitioned by bucket. Every step is parallel; only the per-bucket totals,
whose size is the bucket count, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.frames import with_scalars


def quantile_bucket(df: DataFrame, key: str, buckets: int, accuracy: int = 10000,
                    group: str | None = None) -> DataFrame:
    """Add ``__bucket``: the number of approximate ``key`` quantile cuts below
    the row's key (per ``group`` when given), so buckets are monotone in
    ``key`` and of similar size. The cuts are one small row per group."""
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    cut = F.percentile_approx(F.col(key).cast("double"), probs, accuracy).alias("__cuts")
    if group:
        cuts = df.groupBy(group).agg(cut)
        joined = df.join(F.broadcast(cuts), group)
    else:
        joined = with_scalars(df, df.agg(cut))
    bucket = F.size(F.filter(F.col("__cuts"), lambda c: c < F.col(key).cast("double")))
    return joined.withColumn("__bucket", bucket).drop("__cuts")


def running_totals(df: DataFrame, key: str, values: list[str], descending: bool = True,
                   buckets: int = 64, group: str | None = None) -> DataFrame:
    """Add ``cum_<v>`` for each value column: the sum over rows at or before the
    row in ``key`` order (descending by default), within ``group`` when given.
    ``key`` must be unique (within a group), e.g. one row per distinct score."""
    g = [group] if group else []
    b = quantile_bucket(df, key, buckets, group=group)
    order_bucket = F.desc("__bucket") if descending else F.asc("__bucket")
    order_key = F.desc(key) if descending else F.asc(key)
    totals = b.groupBy(*g, "__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before = Window.partitionBy(*g).orderBy(order_bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "__bucket", *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0))
                                              .alias(f"__o_{v}") for v in values])
    within = Window.partitionBy(*g, "__bucket").orderBy(order_key) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.join(F.broadcast(offsets), [*g, "__bucket"])
    return out.select(*df.columns, *[(F.col(f"__o_{v}") + F.sum(v).over(within)).alias(f"cum_{v}")
                                     for v in values])


def hash_key(seed: int, *cols: str) -> Column:
    """A deterministic 64-bit pseudo-random key of the row's ids and a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def rank_within(df: DataFrame, group: str, key: Column, tie: str, bits: int = 10) -> DataFrame:
    """Add ``__rank`` (from 0): the row's position within its ``group`` in the
    order of ``key`` (a 64-bit hash), ties by ``tie``.

    The high bits of the hash give 2^bits buckets monotone in the key; the
    per-(group, bucket) counts become offsets, and each bucket is ranked by
    its own window, so no task holds a whole group.
    """
    shift = 64 - bits
    keyed = df.withColumn("__key", key).withColumn(
        "__bucket", F.shiftright(F.col("__key"), shift) + F.lit(1 << (bits - 1)))
    counts = keyed.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "__bucket",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(group, "__bucket").orderBy("__key", tie)
    ranked = keyed.join(F.broadcast(offsets), [group, "__bucket"])
    return ranked.withColumn("__rank", F.col("__offset") + F.row_number().over(within) - 1) \
        .drop("__key", "__bucket", "__offset")
