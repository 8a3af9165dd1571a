"""Resampling of a corpus towards the word use of a target text set.

Documents are drawn without replacement, the likelier the more their words are
those of the target (importance resampling over hashed word runs).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from trialguard.llm.storage import keep

#: Words are runs of ASCII digits, small letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Word runs whose buckets a task remembers.
REMEMBERED = 1 << 19


class Buckets(dict):
    """The bucket of each word run, by its checksum."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = found = crc32(run.encode()) % self.buckets
        return found


def run_buckets(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``texts`` (text and other columns) with ``text`` replaced by ``n_words``
    and ``runs``, the buckets of all runs of up to ``longest`` words as 32-bit
    integers. A null text has no words."""
    place = texts.columns.index("text")
    rest = [f for f in texts.schema.fields if f.name != "text"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        bucket = Buckets(buckets)
        for batch in batches:
            sizes, runs = [], []
            for text in batch.column(place):
                lower = (text.as_py() or "").encode().lower().decode()
                words = [lower[start:end] for _, (start, end) in words_of(lower)]
                sizes.append(len(words))
                found = [bucket[w] for w in words]
                for size in range(2, longest + 1):
                    found += [bucket[" ".join(words[k:k + size])] for k in range(len(words) - size + 1)]
                runs.append(np.array(found, np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*[c for k, c in enumerate(batch.columns) if k != place], pa.array(sizes, pa.int64()),
                 pa.array(runs, pa.binary())], [*[f.name for f in rest], "n_words", "runs"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)
    return texts.mapInArrow(split, f"{kinds}n_words long, runs binary")


def _histogram(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all rows fall into each bucket; tasks send one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), np.int32), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = (rows.select("runs").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets, np.int64)
    out[found.bucket.values.astype(np.int64)] = found.n.values
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, in whole thousandths, the log of how much more frequent its
    runs are in the target than in the source, smoothed by one run a bucket."""
    all_source, all_target, size = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample(texts: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
             percent: int = 10, least_words: int = 20, seed: str = "2024") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``texts``
    (doc_id, text), drawn towards the word use of ``target`` (text).

    Features are all runs of up to ``longest`` words, hashed into ``buckets``
    (a parameter that bounds what reaches the driver). A document's weight is
    the mean gain of its features, rounded down, in thousandths; its score adds
    Gumbel noise from ``seed`` and doc_id, so the highest scores are a draw
    without replacement with chances by weight. Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn and ranked from 1,
    ties by smaller doc_id; all others have a null rank. Texts that are null or
    without a word have weight 0, rows without a doc_id neither score nor rank,
    and with an empty ``target`` all that counts is how rare words are.
    """
    kept = keep(run_buckets(texts.select("doc_id", "text"), longest, buckets), "runs")
    gain = gains(_histogram(kept, buckets), _histogram(run_buckets(target.select("text"), longest, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(r.as_buffer(), np.int32) for r in batch.column(2)]
            weights = [int(gain[r].sum()) // len(r) if len(r) else 0 for r in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(map(len, runs)), pa.int64()),
                 pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8),
                      16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = keep(kept.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    # Scores are thousandths of logarithms, so there are some ten thousand different ones at any size.
    counts = scored.where(able).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    draw = percent * int(counts["count"].sum()) // 100
    before = (counts["count"].cumsum() - counts["count"]).astype("int64")
    offsets = pd.DataFrame({"score": counts["score"], "before": before})[before < draw]
    columns = ["doc_id", "n_features", "weight", "score"]
    if offsets.empty:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = able & (F.col("score") >= int(offsets["score"].min()))
    place = F.expr("before + row_number() over (partition by score order by doc_id)")
    ranked = (scored.where(high).join(F.broadcast(scored.sparkSession.createDataFrame(offsets)), "score")
              .withColumn("rank", place.cast("long")).withColumn("rank", F.expr(f"if(rank <= {draw}, rank, null)")))
    return ranked.select(*columns, "rank").unionByName(
        scored.where(~high | F.col("score").isNull()).select(*columns, F.lit(None).cast("long").alias("rank")))
