"""Documents scored by language models learned from the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.grams import BackOff, all_levels, grams
from trialguard.llm.storage import keep
from trialguard.llm.words import SortedHash, Tally, firsts, flat_text, mix, pieces, word_hashes

ORDER = 6
#: Grams of up to this order (three bytes) are few in any corpus, so every task has them all.
SHORT = 2
#: Words that make up at least one in this many are looked up, all others joined.
FINEST = 1 << 19
#: Bytes of text that a task counts or scores at a time.
PIECE = 1 << 20
#: Bytes of text that ask for their grams' probabilities together, and bytes of
#: text for each bucket of grams.
PACK, BUCKET = 16 << 20, 16 << 20
LEAST_BUCKETS = 64
#: Grams of a bucket whose model is built at a time, and distinct grams of
#: pieces of text that are held apart before they are merged.
PASS, HELD = 500_000, 2_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (model 0) and of short byte grams (model 1)."""
    tallies = [Tally(), Tally()]

    def rows(model: int, counts: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(counts[0]), 100_000):
            keys, n = (x[k:k + 100_000] for x in counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), model, np.int32)),
                                              pa.array(keys.view(np.int64)), pa.array(n)], ["model", "key", "n"])

    for batch in batches:
        data, offsets = flat_text(batch.column(0))
        for i, j in pieces(offsets, PIECE):
            own = offsets[i:j + 1]
            part, own = data[own[0]:own[-1]], own - own[0]
            for model, keys in enumerate((word_hashes(part, own)[0], grams(part, own, SHORT)[0])):
                tallies[model].add(keys)
                if (full := tallies[model].full()) is not None:
                    yield from rows(model, full)
    for model, tally in enumerate(tallies):
        yield from rows(model, tally.emptied())


def _by_bucket(keys: np.ndarray, buckets: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """An order of the grams by bucket, and each bucket's bounds in it. Grams
    whose last bytes before the end are equal share a bucket, so that it holds
    all bytes that follow any of its contexts longer than ``SHORT``."""
    context = (keys >> np.uint64(8)) & np.uint64((1 << 8 * (SHORT + 1)) - 1)
    bucket = (mix(context + np.uint64(seed << 32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _squeezed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second and so on, compressed."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _values(squeezed: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    out = []
    for x in squeezed:
        with pa.input_stream(x.as_buffer(), compression="zstd") as stream:
            planes = np.frombuffer(stream.read(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
        out.append(np.ascontiguousarray(planes.T).view(kind)[:, 0])
    return out


def _asked(table: pa.Table, buckets: int) -> pa.Table:
    """The distinct grams of a pack of texts, by bucket, and how often the
    learned texts hold each."""
    data, offsets = flat_text(table["text"].combine_chunks())
    learned, tally = table["learned"].to_numpy().astype(np.uint64), Tally()
    for i, j in pieces(offsets, PIECE):
        keys, bounds = grams(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ORDER)
        tally.add(keys << np.uint64(1) | np.repeat(learned[i:j], np.diff(bounds)))
        if tally.held > HELD:
            tally.merged()
    keys, n = tally.emptied()
    new = firsts(keys >> np.uint64(1))
    n = np.add.reduceat(np.where(keys & np.uint64(1), n, 0), new).astype(np.int32)
    keys = keys[new] >> np.uint64(1)
    order, at = _by_bucket(keys, buckets)
    some = np.flatnonzero(np.diff(at))
    parts = [order[at[b]:at[b + 1]] for b in some]
    return pa.table({"pack": pa.array(np.full(len(some), table["pack"][0].as_py(), np.int64)),
                     "bucket": pa.array(some), "keys": pa.array([_squeezed(keys[p]) for p in parts], pa.binary()),
                     "n": pa.array([_squeezed(n[p]) for p in parts], pa.binary())})


def _answered(table: pa.Table, short: pd.DataFrame) -> pa.Table:
    """The probabilities of a bucket's grams, for each pack that asked.

    The bucket is gone over in passes. Each takes the grams of some contexts,
    all packs' together, so only its share of the model is in memory."""
    asked = _values(table["keys"], np.uint64)
    ends = np.cumsum([len(x) for x in asked])
    flat, n = np.concatenate(asked), np.concatenate(_values(table["n"], np.int32))
    del asked
    chance = np.empty(len(flat), np.float32)
    order, at = _by_bucket(flat, max(1, math.ceil(len(flat) / PASS)), seed=1)
    for part in (order[a:b] for a, b in zip(at[:-1], at[1:]) if a < b):
        keys, row = np.unique(flat[part], return_inverse=True)
        count = np.bincount(row, n[part])
        rows = pd.concat([short, all_levels(keys[count > 0], count[count > 0], ORDER, SHORT + 1)])
        chance[part] = BackOff(rows, 1, ORDER, 0.5, exclusion=True).log10(keys)[:, 0][row]
    return pa.table({"pack": table["pack"], "bucket": table["bucket"], "chance": pa.array(
        [_squeezed(x) for x in np.split(chance, ends[:-1])], pa.binary())})


def _byte_scores(texts: DataFrame, short: pd.DataFrame, buckets: int) -> DataFrame:
    """(pack, bucket, chance): for each pack of texts (pack, learned, text) the
    log10 probabilities of its distinct grams, in ascending order by bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(short)
    return (texts.groupBy("pack").applyInArrow(lambda table: _asked(table, buckets),
                                               "pack long, bucket long, keys binary, n binary")
            .groupBy("bucket").applyInArrow(lambda table: _answered(table, shared.value),
                                            "pack long, bucket long, chance binary"))


def _scored(table: pa.Table, answers: pa.Table, frequent: SortedHash, value: np.ndarray, buckets: int) -> pa.Table:
    """Each text's code length from the answers to its pack's grams, and its
    words: how many there are, what the frequent ones add to the baseline, and
    the hashes of all others."""
    data, offsets = flat_text(table["text"].combine_chunks())
    parts, out = [], []
    for i, j in pieces(offsets, PIECE):
        keys, bounds = grams(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ORDER)
        keys, at = np.unique(keys, return_inverse=True)
        parts.append((i, j, keys, at.astype(np.int32), bounds))
    distinct = np.zeros(0, np.uint64)
    for part in parts:
        distinct = np.sort(np.append(distinct, part[2]), kind="stable")
        distinct = distinct[firsts(distinct)]
    chance = np.empty(len(distinct), np.float32)
    chance[_by_bucket(distinct, buckets)[0]] = np.concatenate(_values(answers.sort_by("bucket")["chance"], np.float32))
    while parts:
        i, j, keys, at, bounds = parts.pop(0)
        own = offsets[i:j + 1] - offsets[i]
        sums = np.add.reduceat(chance[np.searchsorted(distinct, keys)][at], bounds[:-1], dtype=np.float64)
        hashes, bounds = word_hashes(data[offsets[i]:offsets[j]], own)
        row = frequent.rows(hashes)
        known = np.concatenate(([0], np.cumsum(row >= 0)))
        base = np.concatenate(([0.0], np.cumsum(value[row])))
        rare = pa.ListArray.from_arrays(pa.array((bounds - known[bounds]).astype(np.int32)),
                                        pa.array(hashes[row < 0].view(np.int64)))
        out.append(pa.table({
            "doc_id": table["doc_id"][i:j], "n_tokens": pa.array(np.diff(bounds) + 1),
            "known": pa.array(np.diff(known[bounds])), "base": pa.array(base[bounds[1:]] - base[bounds[:-1]]),
            "score": pa.array(sums), "rare": rare}))
    return pa.concat_tables(out)


def language_model_scores(documents: DataFrame, training: str) -> DataFrame:
    """Each document's log10 probability under a byte model and a word baseline.

    Rows (doc_id, text) for which the SQL condition ``training`` holds are
    learned from; all are scored whole. Returns per row: doc_id, n_tokens,
    n_known, train_tokens, base_score and score. A null text is empty; with
    no training rows every byte is equally likely.

    ``score`` is the code length of prediction by partial matching with six
    bytes of context: a byte not listed after a context escapes to the next
    shorter one, where the bytes already ruled out are excluded. Every gram of
    the training rows counts, however rare. The grams are dealt out in buckets;
    packs of texts send each bucket their distinct grams with counts and get
    the probabilities back, so no task holds the whole model and a gram that
    is everywhere is sent once per pack.

    ``base_score`` adds up smoothed frequencies of lower-cased words and one
    end per text. Frequent words are looked up in a table of bounded size; all
    others are joined with their counts.
    """
    learned = documents.where(training)
    counts = keep(learned.select("text").mapInArrow(_counted, "model int, key long, n long")
                  .groupBy("model", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("model = 0")
    texts = learned.count()
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    scale = math.log10(total + 0.5 * (distinct + 1))
    common = words.where(f"n * {FINEST} >= {total}").select("key", "n").toPandas()
    end = math.log10(texts + 0.5) - scale
    short = counts.where("model = 1").select("key", "n").toPandas()
    short = all_levels(short.key.values.astype(np.uint64), short.n.values, SHORT)
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    packs, buckets = max(1, math.ceil(size / PACK)), max(LEAST_BUCKETS, math.ceil(size / BUCKET))
    packed = documents.select(F.expr(f"pmod(xxhash64(doc_id, text), {packs}L)").alias("pack"), "doc_id", "text",
                              F.expr(f"coalesce({training}, false)").alias("learned"))
    shared = documents.sparkSession.sparkContext.broadcast(
        (SortedHash(common.key.values.astype(np.uint64)),
         np.append(np.log10(common.n.values + 0.5) - scale, 0.0)))

    found = packed.groupBy("pack").cogroup(
        _byte_scores(packed.drop("doc_id"), short, buckets).groupBy("pack")).applyInArrow(
        lambda table, answers: _scored(table, answers, *shared.value, buckets),
        "doc_id long, n_tokens long, known long, base double, score double, rare array<long>")
    scored = keep(found.select(F.monotonically_increasing_id().alias("row"), "*"), "scores")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - F.lit(scale)).alias("more")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(texts > 0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + F.lit(end)).alias("base_score"), "score")
