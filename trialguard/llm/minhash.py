"""Near-duplicate documents by b-bit MinHash signatures.

Every document becomes its set of word shingles. Bands of full minima propose
pairs; the low bits of all minima, packed into a few longs, estimate each
pair's similarity by bit counts, corrected for low bits that agree by chance.
A parity sketch rules out pairs that surely differ too much, and the rest is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.components import connected_components
from trialguard.llm.storage import keep
from trialguard.llm.words import constants, mix, texts_words

HASHES, ROWS, BITS = 128, 4, 4
PERCENT, WORDS = 75, 5
#: Cells of the parity sketch.
CELLS = 512
#: Five standard deviations of the estimate.
SLACK = 0.2
#: Documents of a bucket that one task compares with its leaders.
SLICE = 256
#: Ids of documents to compare are broadcast up to this many, and joined beyond it.
BROADCAST_IDS = 2_000_000

_SCALE = (constants(HASHES, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFT = (constants(HASHES, 4) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text of fewer words than
    ``size`` is one shingle; without words the set is empty."""
    place = constants(size, 5)
    for _, words, bounds in texts_words(column):
        rows = max(0, len(words) - size + 1)
        sums = np.zeros(rows, np.uint64)
        for k in range(size):
            sums += words[k:k + rows] * place[k]
        sums = mix(sums)
        for i, j in zip(bounds[:-1], bounds[1:]):
            if j - i >= size:
                own = np.sort(sums[i:j - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif j > i:
                yield mix(np.array([(words[i:j] * place[:j - i]).sum() + np.uint64(j - i)]))
            else:
                yield sums[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(high), 8192):
        least = np.minimum(least, (high[None, k:k + 8192] * _SCALE[:, None] + _SHIFT[:, None]).min(1))
    return least


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = constants(ROWS + 1, 6)
    packed = lambda flags: np.packbits(flags.astype(np.uint8), axis=1).view(np.uint64)
    for batch in batches:
        n = len(batch)
        sizes, sums, xors = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        least = np.zeros((n, HASHES), np.uint64)
        odd = np.zeros((n, CELLS), np.uint8)
        for i, own in enumerate(shingle_sets(batch.column(1))):
            if len(own):
                sizes[i], sums[i], xors[i] = len(own), own.sum(), np.bitwise_xor.reduce(mix(own))
                least[i] = minima(own)
                odd[i] = np.bincount((own % np.uint64(CELLS)).astype(np.int64), minlength=CELLS) & 1
        bands = least.reshape(n, -1, ROWS)
        number = np.arange(bands.shape[1], dtype=np.uint64)
        bands = mix((bands * place[:ROWS]).sum(2, dtype=np.uint64) + number * place[ROWS])
        low = np.hstack([packed(least >> np.uint64(k) & np.uint64(1)) for k in range(BITS)])
        as_lists = lambda x: pa.ListArray.from_arrays(
            pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(sums.view(np.int64)),
             pa.array(xors.view(np.int64)), as_lists(bands), as_lists(low),
             as_lists(packed(odd))],
            ["doc_id", "n_shingles", "sum", "xor", "bands", "bits", "odd"])


def sketches(documents: DataFrame) -> DataFrame:
    """Per document: set size, fingerprint of the set, band keys, packed low
    bits, and for each cell of a hash whether it holds an odd number of shingles."""
    return documents.select("doc_id", "text").mapInArrow(
        _sketches, "doc_id long, n_shingles long, sum long, xor long, "
                   "bands array<long>, bits array<long>, odd array<long>")


def estimated_similarity(left: str, right: str) -> str:
    """SQL for the similarity that two packed signatures suggest: the share of
    equal low bits, less those that agree by chance."""
    longs = HASHES // 64
    differ = " + ".join(
        "bit_count(" + " | ".join(f"({left}[{i}] ^ {right}[{i}])" for i in range(k, BITS * longs, longs)) + ")"
        for k in range(longs))
    equal = f"(1 - ({differ}) / {float(HASHES)}D)"
    return f"(({equal} - {0.5 ** BITS}D) / {1 - 0.5 ** BITS}D)"


def may_link(left: str, right: str) -> str:
    """SQL that is false for pairs whose sets surely differ too much to link.

    A cell whose parity differs holds at least one shingle that only one of
    the sets has, so this never rules out a link."""
    differ = " + ".join(f"bit_count(odd_{left}[{i}] ^ odd_{right}[{i}])" for i in range(CELLS // 64))
    return (f"{100 + PERCENT}L * ({differ})"
            f" <= {100 - PERCENT}L * (n_shingles_{left} + n_shingles_{right})")


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(len(batch), bool)
        pairs = zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)))
        for i, (x, y) in enumerate(pairs):
            both = np.sort(np.concatenate((x, y)))
            shared = int((both[1:] == both[:-1]).sum())
            linked[i] = shared > 0 and 100 * shared >= PERCENT * (len(both) - shared)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
            pa.array(linked))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirmed, "a long, b long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document (doc_id, text).

    Documents are linked when their shingle sets share 75 % of their union;
    component_id is the smallest doc_id that links reach. Texts without words
    link with nothing. Rows that repeat a doc_id count as one document; rows
    with a null doc_id get a null component.

    Equal sets are folded into one first. In every band's bucket the document
    that shares most buckets leads: it is usually the text that the others
    were copied from. Each other document is compared with the leader that
    resembles it most. Only buckets that still hold several components are
    searched further, with ever more documents leading, until all have led, so
    no pair goes unseen and a group of copies never becomes all its pairs.
    """
    sketch = keep(sketches(documents), "sketches")
    usable = sketch.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum", "xor"]
    sets = keep(usable.groupBy(*same).agg(
        F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("bands", "bits", "odd"))), "sets")
    members = sets.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = keep(members.join(shared, "band"), "shared")
    central = shared.groupBy("id").agg(F.sum("size").alias("central"))
    buckets = keep(shared.join(central, "id"), "buckets")

    sketched = ["n_shingles", "bits", "odd"]
    buckets = buckets.join(sets.select("id", *sketched), "id")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def likely(rows: DataFrame, start: int, count: int) -> DataFrame:
        """Rows beside the documents that lead their bucket from place ``start``
        on, where sketches don't rule out a link between different parts.
        Large buckets are dealt out in slices, each with a copy of the leaders."""
        first = (rows.withColumn("place", F.expr(
            "row_number() over (partition by band order by central desc, id)"))
            .where(f"place <= {start + count}").where(f"place > {start}")
            .withColumn("slice", F.explode(F.expr(f"sequence(0L, size div {SLICE})"))))
        # A fixed number of tasks: the work follows the pairs, not the bytes that Spark merges partitions by.
        rows = (rows.withColumn("slice", F.expr(f"pmod(xxhash64(id), 1 + size div {SLICE})"))
                .repartition(tasks, "band", "slice"))
        sides = [side.select("band", "slice", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "part", "central", *sketched)))
                 for side, name in ((first, "a"), (rows, "b"))]
        return (sides[1].join(sides[0], ["band", "slice"])
                .where("part_a <> part_b and (central_b < central_a or central_b = central_a and id_b > id_a)")
                .withColumn("estimate", F.expr(estimated_similarity("bits_a", "bits_b")))
                .where(f"estimate >= {PERCENT / 100 - SLACK}D").where(may_link("a", "b"))
                .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "estimate"))

    closest = likely(buckets.withColumn("part", F.col("id")), 0, 1)
    closest = keep(closest.groupBy("b").agg(F.expr("max_by(a, estimate)").alias("a")), "pairs")

    wanted = keep(buckets.select(F.col("id").alias("doc_id")).distinct(), "wanted")
    small = wanted.count() <= BROADCAST_IDS
    texts = keep(documents.select("doc_id", "text").join(
        F.broadcast(wanted) if small else wanted, "doc_id", "left_semi"), "texts")
    links = keep(_confirm(closest, texts), "links")
    parts = connected_components(links)

    start, count, rest = 0, 8, buckets
    while True:
        rest = (rest.where(f"size > {start + 1}").drop("part").join(parts, "id", "left")
                .withColumn("part", F.coalesce("component_id", "id")).drop("component_id"))
        mixed = (rest.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                 .where("low < high").select("band"))
        rest = keep(rest.join(mixed, "band", "left_semi"), "open")
        if rest.isEmpty():
            break
        new = keep(_confirm(likely(rest, start, count).select("a", "b").distinct(), texts), "links")
        if not new.isEmpty():
            links = links.unionByName(new)
            parts = connected_components(links)
        start, count = start + count, count * 16

    classes = (sets.select(*same, "id").join(parts, "id", "left")
               .select(*same, F.coalesce("component_id", "id").alias("component_id")))
    return (sketch.select("doc_id", *same).join(classes, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
