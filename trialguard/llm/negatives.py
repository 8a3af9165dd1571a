"""Hard negatives of anchor vectors, filtered by one-bit codes.

After a random rotation a vector is close to the corner of the cube that its
signs point at. Its code is those signs, stored with the vector's length and
its alignment, the cosine between vector and corner. Counting the bits that a
code shares with an anchor estimates their inner product, and how far the
vector strays from its corner bounds the error. Only vectors whose interval
reaches into the result are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.storage import keep

#: Components and rows of the index, and anchors, that one task compares at a time.
COMPONENTS, ROWS, ANCHORS = 1 << 21, 1 << 15, 1024
#: Bits that an anchor's components are rounded to, and vectors with the most
#: promising estimates that are scored first, to see what others have to beat.
PLANES, FIRST = 6, 128


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """The same random rotation on every machine."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits in 64-bit words."""
    short = np.packbits(bits, axis=1)
    return np.pad(short, ((0, 0), (0, -short.shape[1] % 8))).view(np.uint64)


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's packed signs, length and alignment."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    alignment = np.abs(turned).sum(1) / np.where(length > 0, length, 1) / math.sqrt(vectors.shape[1])
    return _packed(turned > 0), length, np.minimum(alignment, 1)


def intervals(code: np.ndarray, length: np.ndarray, alignment: np.ndarray, anchor: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """An estimate of each coded vector's inner product with ``anchor``, and how
    far the true one can be from it."""
    width = len(anchor)
    turned = anchor @ rotation(width)
    low, step = turned.min(), max(np.ptp(turned), 1e-300) / ((1 << PLANES) - 1)
    whole = np.rint((turned - low) / step).astype(np.int64)
    shared = np.zeros(len(code))
    for bit in range(PLANES):
        plane = _packed((whole >> bit & 1)[None].astype(bool))
        shared += float(1 << bit) * np.bitwise_count(code & plane).sum(1)
    ones = np.bitwise_count(code).sum(1)
    # The corner's components are +1 and -1 over the root of the width.
    corner = (2 * (step * shared + low * ones) - (step * whole + low).sum()) / math.sqrt(width)
    rounding = np.linalg.norm(turned - step * whole - low)
    size = float(turned @ turned)
    across = np.sqrt(np.maximum(size - np.maximum(np.abs(corner) - rounding, 0) ** 2, 0))
    slack = alignment * rounding + np.sqrt(1 - alignment ** 2) * across + 1e-6 * math.sqrt(size)
    return length * alignment * corner, length * slack


class Shard:
    """Rows of the index that one task compares with anchors."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.length, self.alignment = rows["length"].to_numpy(), rows["alignment"].to_numpy()
        self.vectors = _matrix(rows["vector"], np.int64)
        self.code = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)

    def best(self, anchor: np.ndarray, who: np.ndarray, k: int, low: int, high: int, most: int
             ) -> tuple[np.ndarray, np.ndarray]:
        """Of the rows ``who``, places and scores of all that can be among the
        first ``k`` with scores from ``low`` to ``high``, and of those up to
        ``most``, by score and id."""
        middle, slack = intervals(self.code[who], self.length[who], self.alignment[who], anchor.astype(float))
        if len(who) > FIRST:
            distance = np.abs(middle - min(high, middle.max()))
            tried = self.vectors[who[np.argpartition(distance, FIRST)[:FIRST]]] @ anchor
            tried = np.sort(tried[(tried >= low) & (tried <= high)])
            low = tried[-k] if len(tried) >= k else low
        who = who[(middle + slack >= low) & (middle - slack <= most)]
        score = self.vectors[who] @ anchor
        order = np.lexsort((self.ids[who], -score))
        return who[order], score[order]


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind)


def _compare(index: DataFrame, anchors: DataFrame, shards: int, search: Callable, kinds: str) -> DataFrame:
    """Every block of anchors with every shard of the index, a pair a task.
    ``search`` gets a shard and one anchor's row and yields tuples of ``kinds``."""
    blocks = max(1, math.ceil(anchors.count() / ANCHORS))
    names = [k.split()[0] for k in kinds.split(", ")]

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[] for _ in names]
        if len(left) and len(right):
            shard = Shard(left)
            for k, vector in enumerate(_matrix(right["vector"], np.int64)):
                row = {c: right[c][k].as_py() for c in right.column_names if c != "vector"} | {"vector": vector}
                for values in search(shard, row):
                    size = max(np.size(v) for v in values)
                    for place, value in zip(found, values):
                        place.append(np.broadcast_to(np.asarray(value, np.int64), size))
        return pa.table({n: np.concatenate(f) if f else np.zeros(0, np.int64) for n, f in zip(names, found)})

    key = ["width", "shard", "block"]
    left = (index.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})"))
            .withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))))
    right = (anchors.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks})"))
             .withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)"))))
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(meet, kinds)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score): for the rows (vec_id, embedding, label) that the SQL
    condition ``anchors`` picks, what to contrast them with.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of such whole vectors, a 64-bit integer, so their sums of
    products must fit one. An anchor's positives are the
    ``positives`` rows of its label with the highest scores. Each of them gets
    the ``negatives`` highest rows of other labels whose score is ``low`` to
    ``high`` per cent of its own. Ties go to the smaller vec_id. Rows with a
    null id or label, or whose vector is null, empty or holds null or
    non-finite components, take no part; vectors of different widths are not
    compared, and rows that share the anchor's vec_id are not its positives.
    """
    good = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")).where(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = good.select("vec_id", "label", F.size("embedding").alias("width"),
                        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                code, length, alignment = codes(_matrix(pa.chunked_array([part.column("vector")]), np.float64))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(length),
                     pa.array(alignment)], [*part.schema.names, "code", "length", "alignment"])

    index = keep(whole.mapInArrow(coded, "vec_id long, label long, width int, vector array<long>, code binary,"
                                         " length double, alignment double"), "codes")
    rows, widest = index.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(1))).first()
    shards = max(1, math.ceil(rows / min(ROWS, max(1, COMPONENTS // widest))))
    # New names keep Spark from taking both sides of a comparison for one table.
    asked = index.where(anchors).select(*[F.col(c).alias(c) for c in ("vec_id", "label", "width", "vector")])

    def same_label(shard: Shard, anchor: dict) -> Iterator[tuple]:
        who = np.flatnonzero((shard.labels == anchor["label"]) & (shard.ids != anchor["vec_id"]))
        if len(who):
            limit = np.iinfo(np.int64)
            who, score = shard.best(anchor["vector"], who, positives, limit.min, limit.max, limit.max)
            yield anchor["vec_id"], shard.ids[who[:positives]], score[:positives]

    near = _compare(index, asked, shards, same_label, "anchor_id long, positive_id long, positive_score long")
    near = keep(near.withColumn("place", F.expr(
        "row_number() over (partition by anchor_id order by positive_score desc, positive_id)"))
        .where(F.col("place") <= positives).drop("place"), "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("positive_score")).alias("scores"))

    def other_label(shard: Shard, anchor: dict) -> Iterator[tuple]:
        bounds = [(s, -(-low * s // 100), high * s // 100) for s in anchor["scores"] if low * s <= high * s]
        who = np.flatnonzero(shard.labels != anchor["label"])
        if not bounds or not len(who):
            return
        # One look-up serves all positives: the lowest one's results reach down furthest.
        who, score = shard.best(anchor["vector"], who, negatives, *bounds[0][1:], bounds[-1][2])
        for positive, least, most in bounds:
            first, last = np.searchsorted(-score, [-most, -least + 1])
            last = min(last, first + negatives)
            if first < last:
                yield anchor["vec_id"], positive, shard.ids[who[first:last]], score[first:last]

    far = _compare(index, asked.join(wanted, "vec_id"), shards, other_label,
                   "anchor_id long, positive_score long, negative_id long, negative_score long")
    far = far.withColumn("rank", F.expr("row_number() over (partition by anchor_id, positive_score"
                                        " order by negative_score desc, negative_id)")).where(F.col("rank") <= negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
