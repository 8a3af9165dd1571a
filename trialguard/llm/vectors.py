"""Links between near-identical vectors, and approximate nearest neighbours."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.components import connected_components
from trialguard.llm.storage import keep

COSINE = 0.98
#: Vectors that one filter catches on average, and rows compared in one block.
PER_FILTER, BLOCK = 500, 1024
#: How far below its best filter's score a vector still enters filters. Scores
#: of linked vectors differ by a few hundredths, so they share their best ones.
MARGIN = 0.12

PIVOTS, PREFIX, SHARD, QUERIES = 256, 64, 8192, 2048
#: Vectors that pivots are chosen from.
CANDIDATES = 4096
#: Share of each shard, nearest by footrule distance, that is compared exactly.
#: Measured recall of the 20 nearest is 0.97 on directionless vectors.
RERANK = 0.2


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id and only finite components, not all zero."""
    return vectors.where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def _codebook(words: int, width: int, block: int) -> np.ndarray:
    made = np.random.default_rng([words, width, block]).standard_normal((words, width))
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def filters_of(vectors: np.ndarray, words: int) -> list[np.ndarray]:
    """The filters each unit vector falls into. A filter's direction joins one
    code word for each half of the vector, so the best of words**2 directions
    are listed from two short score lists."""
    half = vectors.shape[1] // 2 or 1
    left = vectors[:, :half] @ _codebook(words, half, 0).T
    right = (vectors[:, half:] @ _codebook(words, vectors.shape[1] - half, 1).T
             if vectors.shape[1] > half else np.zeros((len(vectors), words)))
    margin, out = MARGIN * math.sqrt(2), []
    for x, y in zip(left, right):
        i, j = np.flatnonzero(x >= x.max() - margin), np.flatnonzero(y >= y.max() - margin)
        near = x[i][:, None] + y[j][None, :] >= x.max() + y.max() - margin
        out.append(np.sort((i[:, None] * words + j[None, :])[near]))
    return out


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(x, np.float64) for x in column])


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one block of a filter that no earlier filter finds too."""
    low, high, own = rows.low.iloc[0], rows.high.iloc[0], rows["filter"].iloc[0]
    x = _matrix(rows.embedding)
    length = np.linalg.norm(x, axis=1)
    near = (x @ x.T) / (length[:, None] * length[None, :]) >= COSINE
    np.fill_diagonal(near, False)
    if low != high:
        near &= rows.chunk.values[:, None] != rows.chunk.values[None, :]
    some = np.flatnonzero(near.any(1))
    if len(some) == 0:
        return pd.DataFrame({"id": [], "links": [], "to": []}, dtype="int64")
    near, rows = near[np.ix_(some, some)], rows.iloc[some]
    earlier = [np.asarray(f)[np.asarray(f) < own] for f in rows.filters]
    if total := sum(map(len, earlier)):
        names, at = np.unique(np.concatenate(earlier), return_inverse=True)
        has = np.zeros((len(some), len(names)), np.float32)
        has[np.repeat(np.arange(len(some)), [len(f) for f in earlier]), at] = 1
        near &= (has @ has.T) == 0
    ids, root = rows.id.values, np.arange(len(some))
    while True:
        least = np.minimum(root, np.where(near, root[None, :], len(some)).min(1))
        if (least == root).all():
            break
        root = least
    return pd.DataFrame({"id": ids, "links": near @ rows["copies"].values, "to": ids[root]})


def near_identical(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id) per vector (vec_id, embedding, label).

    Vectors of equal label are linked at a cosine of 0.98. n_links counts a
    vector's direct links; component_id is the smallest vec_id that links
    reach. Vectors without a label, or that are null, zero or not finite,
    link with nothing.

    Equal vectors are folded into one with a count. Every vector enters all
    spherical caps whose direction suits it almost as well as its best, caps
    are joined, and the pairs met there are verified in double precision; a
    pair counts only in the first cap it shares. Full caps are split into
    blocks that are compared two by two, so no task holds more than two.
    """
    good = usable(vectors.select("vec_id", "embedding", "label")).where("label is not null")
    same = ["label", "embedding"]
    classes = keep(good.groupBy(*same).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    words = max(1, math.ceil(math.sqrt(classes.count() / PER_FILTER)))

    def assign(batches):
        for rows in batches:
            for _, part in rows.groupby(rows.embedding.map(len)):
                x = _matrix(part.embedding)
                yield part.assign(filters=filters_of(x / np.linalg.norm(x, axis=1, keepdims=True), words))

    kinds = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    found = keep(classes.mapInPandas(assign, f"{kinds}, filters array<int>"), "filters")
    posted = found.select("label", F.size("embedding").alias("width"), "id", F.explode("filters").alias("filter"))
    place = ["label", "width", "filter"]
    sizes = posted.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    blocks = (posted.join(sizes, place)
              .withColumn("chunk", F.expr("pmod(xxhash64(id), chunks)"))
              .withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)")))
              .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
              .select(*place, "id", "chunk", "low", "high"))
    met = keep(blocks.join(found.select("id", "embedding", "copies", "filters"), "id")
               .groupBy(*place, "low", "high").applyInPandas(_linked, "id long, links long, to long"), "met")
    parts = connected_components(met.select(F.col("id").alias("a"), F.col("to").alias("b")))
    result = (classes.join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(parts, "id", "left")
              .select(*same, F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    linked = good.join(result, same).select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def _spread(x: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the vectors, each the one least like those before it,
    so that a large group of near copies gets no more than its share of space."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    picked, nearest_pick = [0], unit @ unit[0]
    while len(picked) < min(PIVOTS, len(x)):
        picked.append(int(nearest_pick.argmin()))
        nearest_pick = np.maximum(nearest_pick, unit @ unit[picked[-1]])
    return x[picked]


def _weights(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per vector, its nearest pivots and how far before the prefix's end each ranks."""
    depth = min(PREFIX, len(pivots))
    order = np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :depth]
    out = np.zeros((len(x), len(pivots)), np.int16)
    np.put_along_axis(out, order, np.arange(depth, 0, -1, dtype=np.int16)[None], 1)
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` nearest
    other vectors found, by inner product in double precision, ties to the
    smaller vec_id. Null, zero and non-finite vectors take no part.

    A vector is represented by the order of its nearest pivots (vectors of a
    bounded sample that differ most from each other) and posted under each. A query adds up, over the
    posting lists of its own pivots, what two orders have in common, which
    ranks a shard's vectors by footrule distance; the nearest fifth, and at
    least ``k`` + 1, are compared exactly. Queries and index meet in blocks of fixed
    size. Of equal vectors only the ``k`` + 1 smallest ids are indexed: no more
    can be among the nearest.
    """
    good = usable(vectors.select("vec_id", "embedding"))
    distinct = keep(good.withColumn("copy", F.expr(
        "row_number() over (partition by embedding order by vec_id)")).where(f"copy <= {k + 1}"), "index")
    sample = [r[0] for r in distinct.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id")
              .select("embedding").limit(CANDIDATES).collect()]
    spread = {width: _spread(_matrix([p for p in sample if len(p) == width])) for width in set(map(len, sample))}
    asked = usable(queries.select("vec_id", "embedding"))
    shards = max(1, math.ceil(distinct.count() / SHARD))
    blocks = max(1, math.ceil(asked.count() / QUERIES))

    def search(key, index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, part in index.groupby(index.embedding.map(len)):
            mine = asked[asked.embedding.map(len) == width].sort_values("vec_id")
            if len(mine) == 0:
                continue
            part = part.sort_values("vec_id")
            ids, x, q = part.vec_id.values, _matrix(part.embedding), _matrix(mine.embedding)
            pivots = spread.get(width, x[:1])
            near = _weights(x, pivots)
            lists = [(i := np.flatnonzero(near[:, p]), near[i, p]) for p in range(len(pivots))]
            most = min(len(ids), max(k + 1, math.ceil(RERANK * len(ids))))
            for query, vector, row in zip(mine.vec_id.values, q, _weights(q, pivots)):
                common = np.zeros(len(ids), np.int32)
                for p in np.flatnonzero(row):
                    at, value = lists[p]
                    common[at] += np.minimum(value, row[p])
                best = np.arange(len(ids))
                if most < len(ids):
                    cut = np.partition(common, len(ids) - most)[len(ids) - most]
                    above = np.flatnonzero(common > cut)
                    best = np.concatenate((above, np.flatnonzero(common == cut)[:most - len(above)]))
                best = best[ids[best] != query]
                score = (x[best] * vector).sum(1)
                top = np.lexsort((ids[best], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best][top], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    index = (distinct.select("vec_id", "embedding", F.expr(f"pmod(xxhash64(vec_id), {shards})").alias("shard"))
             .withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))))
    asked = (asked.select("vec_id", "embedding", F.expr(f"pmod(xxhash64(vec_id), {blocks})").alias("block"))
             .withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)"))))
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    return (found.distinct().withColumn("rank", F.expr(
        "row_number() over (partition by query_id order by score desc, vec_id)"))
        .where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score"))
