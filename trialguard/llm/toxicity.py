"""Toxicity scores learned from many weak voters.

Voters are word lists and patterns in several languages, and words or word
beginnings that labelled texts single out. A generative label model estimates
how often each votes on toxic and on other texts and how far voters repeat
each other; its posteriors are the labels of a linear classifier, which then
scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.storage import keep
from trialguard.llm.words import SortedHash, Spans, Tally, flat_text, pieces, word_bounds

#: Common insults by language; a list votes when a text has one of its words.
INSULTS = {
    "en": "asshole bastard bitch clown creep cretin disgusting dumbass freak idiot imbecile loser moron pathetic "
          "pig retard scum scumbag stupid subhuman trash ugly vermin whore worthless",
    "de": "abschaum arschloch bastard depp drecksau dummkopf hurensohn idiot miststück schlampe trottel vollidiot "
          "wichser widerlich",
    "fr": "abruti connard connasse crétin débile enculé imbécile minable ordure pute raclure salaud salope",
    "es": "basura cabrón cretino escoria estúpido gilipollas hijoputa idiota imbécil puta zorra",
}
#: Texts that the voters and the classifier are fitted on, about.
LABELLED, UNLABELLED = 30_000, 10_000
#: Words and word beginnings (of 4, 5 and 6 bytes) that may be evidence, and
#: how many of these vote by themselves.
FEATURES, VOTERS = 2048, 40
#: Standard deviations by which a word must occur more often in toxic texts.
CERTAIN = 3.5
ROUNDS, EPOCHS, PENALTY = 50, 1000, 0.2
THRESHOLD = 0.7

_GAP = np.ones(256, bool)
_GAP[65:91] = _GAP[97:123] = _GAP[128:] = False


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per piece of the column: its rows, and the text and hash of each word
    and word beginning. Words are runs of letters; A-Z count as a-z."""
    data, offsets = flat_text(column)
    for i, j in pieces(offsets, 1 << 20):
        own = offsets[i:j + 1] - offsets[i]
        part = data[offsets[i]:offsets[j]]
        if len(part) == 0:
            yield i, j, np.zeros(0, np.int64), np.zeros(0, np.uint64)
            continue
        starts, stops = word_bounds(part, own, _GAP)
        text, spans = np.searchsorted(own, starts, side="right") - 1, Spans(part)
        texts, found = [text], [spans.hashes(starts, stops)]
        for size in (4, 5, 6):
            long = stops - starts > size
            texts.append(text[long])
            found.append(spans.hashes(starts[long], starts[long] + size) + np.uint64(size))
        yield i, j, np.concatenate(texts), np.concatenate(found)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label every feature occurs."""
    tallies = [Tally(), Tally()]

    def rows(toxic: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), toxic, np.int32)),
                                           pa.array(n)], ["key", "toxic", "n"])

    for batch in batches:
        labels = batch.column(1).to_numpy()
        for i, j, text, found in features(batch.column(0)):
            order = np.lexsort((found, text))
            text, found = text[order], found[order]
            new = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[:len(text)]
            for toxic in (0, 1):
                tallies[toxic].add(found[new & (labels[i:j][text] == toxic)])
                if (full := tallies[toxic].full()) is not None:
                    yield rows(toxic, *full)
    for toxic, tally in enumerate(tallies):
        yield rows(toxic, *tally.emptied())


def votes(evidence: np.ndarray, lists: list[np.ndarray], column: pa.Array) -> Iterator[tuple]:
    """Per text: places of the evidence it has, and the votes of lists and patterns."""
    known = SortedHash(evidence)
    lists = [SortedHash(x) for x in lists]
    for i, j, text, found in features(column):
        at = known.rows(found)
        pairs = np.unique(text[at >= 0] * max(1, len(evidence)) + at[at >= 0])
        own, at = pairs // max(1, len(evidence)), pairs % max(1, len(evidence))
        cast = np.zeros((j - i, len(lists) + 2), bool)
        for k, words in enumerate(lists):
            cast[text[words.rows(found) >= 0], k] = True
        for k, value in enumerate(column[i:j].to_pylist()):
            cast[k, -2] = bool(value) and value.isupper()
            cast[k, -1] = bool(value) and "!!!" in value
        yield i, j, own, at, cast


def calibrated(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Log odds as probabilities, on the line (slope and constant) that suits
    the labelled ones best; slightly drawn to the odds as they are."""
    known, line = labels >= 0, np.stack((odds, np.ones(len(odds))), 1)
    own, scale = line[known], np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(own @ scale, -30, 30)))
        slope = own.T @ (labels[known] - chance) - 1e-3 * (scale - [1, 0])
        scale += np.linalg.solve((own.T * (chance * (1 - chance))) @ own + 1e-3 * np.eye(2), slope)
    return 1 / (1 + np.exp(-np.clip(line @ scale, -30, 30)))


def label_model(cast: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each text's probability of being toxic given its votes alone. ``labels``
    are 1, 0 or -1 if unknown; they only calibrate the voters. Expectation
    maximisation estimates how often each voter votes on either kind of text,
    taking labelled ones for what they are; a voter counts less the more it
    agrees with others beyond that. The odds are then calibrated."""
    known, x = labels >= 0, cast
    belief = np.where(known, labels, labels[known].mean() if known.any() else 0.5).astype(np.float64)
    weight = np.ones(x.shape[1])
    for _ in range(ROUNDS):
        share = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        toxic = (belief @ x + 0.05) / (belief.sum() + 1)
        other = ((1 - belief) @ x + 0.05) / ((1 - belief).sum() + 1)
        rest = (x - belief[:, None] * toxic - (1 - belief[:, None]) * other)
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-6
        agree = np.clip((rest.T @ rest) / len(x) / spread[:, None] / spread[None, :], 0, 1)
        np.fill_diagonal(agree, 0)
        weight = 1 / (1 + agree.sum(1))
        odds = np.log(share / (1 - share)) + x @ (weight * np.log(toxic / other)) + (1 - x) @ (
            weight * np.log((1 - toxic) / (1 - other)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        new = np.where(known, labels, posterior)
        moved, belief = np.abs(new - belief).max(), new
        if moved < 1e-4:
            break
    return calibrated(odds, labels)


def linear_model(text: np.ndarray, feature: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """Logistic regression on present features; the last weight is the constant."""
    weights, speed = np.zeros(size + 1), np.zeros(size + 1)
    spread = np.append(np.sqrt(np.bincount(feature, minlength=size) + 1.0), np.sqrt(len(target)))
    for _ in range(EPOCHS):
        ahead = weights + 0.9 * speed
        score = ahead[-1] + np.bincount(text, ahead[feature], len(target))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(feature, error[text], size) + PENALTY * ahead[:-1], error.sum()) / spread ** 2
        speed = 0.9 * speed - slope
        weights += speed
    return weights


def score_toxicity(texts: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` with ``toxicity`` (0 to 1) and ``toxic``, whether it is 0.7 or more.

    Learned from ``documents`` (doc_id, text): a bounded sample of those with
    a label in ``labels`` (doc_id, toxic) and a smaller one of the others.
    Null and empty texts get the score of a text without evidence; without
    labels every score is 0. Columns of the same names are replaced."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.where(part < min(1.0, LABELLED / max(1, known.count())) * 1_000_000)
    chosen = keep(chosen.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    few = min(1.0, UNLABELLED / max(1, documents.count())) * 1_000_000
    sample = keep(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
                  .where(F.col("toxic").isNotNull() | (part < few))
                  .select("text", F.coalesce("toxic", F.lit(-1)).alias("toxic")), "sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = (sample.where("toxic >= 0").mapInArrow(_counted, "key long, toxic int, n long").groupBy("key")
              .agg(F.expr("coalesce(sum(n) filter (where toxic = 1), 0)").alias("a"),
                   F.expr("coalesce(sum(n) filter (where toxic = 0), 0)").alias("b")).where("a + b >= 3"))
    share = toxic / max(1, toxic + other)
    strength = F.expr(f"(a - (a + b) * {share}D) / sqrt((a + b) * {max(share * (1 - share), 1e-9)}D)")
    best = [r["key"] for r in counts.where(strength >= CERTAIN).orderBy(F.desc(strength), "key").limit(FEATURES).collect()]
    evidence = np.array(best, np.int64).view(np.uint64)
    lists = [next(features(pa.array([words])))[3][:len(words.split())] for words in INSULTS.values()]
    width = len(lists) + 2

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, own, at, vote in votes(evidence, lists, batch.column(0)):
                ends = np.searchsorted(own, np.arange(j - i + 1)).astype(np.int32)
                packed = (vote.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i:j], pa.array(packed.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(at.astype(np.int32)))], ["toxic", "votes", "found"])

    weights = np.append(np.zeros(len(evidence)), -np.inf)
    if toxic and other:
        rows = sample.mapInArrow(cast, "toxic int, votes long, found array<int>").toArrow()
        text = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["found"]).to_numpy())
        found = pc.list_flatten(rows["found"]).to_numpy().astype(np.int64)
        ballots = np.zeros((len(rows), min(VOTERS, len(evidence)) + width), np.float32)
        ballots[text[found < VOTERS], found[found < VOTERS]] = 1
        ballots[:, -width:] = rows["votes"].to_numpy()[:, None] >> np.arange(width) & 1
        weights = linear_model(text, found, label_model(ballots, rows["toxic"].to_numpy()), len(evidence))
    added = ["toxicity", "toxic"]
    rest = texts.drop(*added)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SortedHash(evidence)
        for batch in batches:
            total = np.full(len(batch), weights[-1])
            for i, j, text, found in features(batch.column(batch.schema.get_field_index("text"))):
                at = known.rows(found)
                pairs = np.unique(text[at >= 0] * max(1, len(evidence)) + at[at >= 0])
                total[i:j] += np.bincount(pairs // max(1, len(evidence)),
                                          weights[pairs % max(1, len(evidence))], j - i)
            chance = 1 / (1 + np.exp(-np.clip(total, -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance), pa.array(chance >= THRESHOLD)],
                                             [*batch.schema.names, *added])

    return rest.mapInArrow(score, f"{kinds}, toxicity double, toxic boolean")
