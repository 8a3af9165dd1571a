"""Language identification by Kneser-Ney models of each language's letters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from trialguard.llm.grams import BackOff, all_levels, grams
from trialguard.llm.samples import sample_each
from trialguard.llm.storage import keep
from trialguard.llm.words import Tally, flat_text, pieces

ORDER, DISCOUNT = 4, 0.75
#: Labelled texts each language's model is fitted on, about.
LABELLED = 8_000
#: A text is rejected if its best model needs this many times the bits per
#: byte that all but one in a thousand labelled texts need.
REJECT = 1.25
#: Bytes of text looked at together; each takes some sixty bytes of memory.
PIECE = 1 << 19
#: Bytes by which short texts are drawn towards the usual code length.
SHORT = 20

#: Bytes as the models see them: lower-case letters, one mark for all other ASCII.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies: dict[int, Tally] = {}
    for batch in batches:
        models = batch.column(0).to_numpy()
        for model in np.unique(models):
            data, offsets = flat_text(batch.column(1).filter(pa.array(models == model)))
            for i, j in pieces(offsets, PIECE):
                own = offsets[i:j + 1]
                tallies.setdefault(model, Tally()).add(
                    grams(_LETTER[data[own[0]:own[-1]]], own - own[0], ORDER)[0])
                tallies[model].merged()
    for model, tally in tallies.items():
        keys, n = tally.emptied()
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), model, np.int32)),
                                          pa.array(keys.view(np.int64)), pa.array(n)], ["model", "key", "n"])


def identify_languages(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """``texts`` with ``lang_pred``, ``lang_score`` (0 to 1) and
    ``lang_accepted``.

    The models are learned from ``labelled`` (doc_id, text, lang), from a bounded
    sample of each language; null languages and texts are passed over. The
    language whose model gives a text the lowest cross-entropy wins, ties to
    the first in the alphabet. ``lang_accepted`` is false for texts that no
    model describes about as well as its own language, and for texts without
    a letter, whose language is ``und``. The columns replace others of the
    same names.
    """
    sample, sizes = sample_each(labelled.where("text is not null").select("doc_id", "lang", "text"), "lang", LABELLED)
    names = sorted(sizes)
    model, limit, usual = None, 0.0, 0.0
    if names:
        number = F.create_map(*[F.lit(x) for pair in enumerate(names) for x in reversed(pair)])
        sample = keep(sample.select(number[F.col("lang")].cast("int").alias("model"), "text"), "labelled")
        # Every gram of the bounded sample counts; their number is bounded with it.
        counts = (sample.mapInArrow(_counted, "model int, key long, n long")
                  .groupBy("model", "key").agg(F.sum("n").alias("n"))).toArrow()
        of, keys, n = (counts[c].to_numpy() for c in ("model", "key", "n"))
        rows = pd.concat([all_levels(keys[of == k].astype(np.uint64), n[of == k], ORDER, distinct=True)
                          .assign(model=k) for k in np.unique(of)])
        model = BackOff(rows, len(names), ORDER, DISCOUNT, exclusion=False)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def costs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per piece: -log10 probability by model, length, and whether there are letters."""
        data, offsets = flat_text(column)
        for i, j in pieces(offsets, PIECE):
            own = offsets[i:j + 1] - offsets[i]
            part = _LETTER[data[offsets[i]:offsets[j]]]
            keys, bounds = grams(part, own, ORDER)
            total = -np.add.reduceat(shared.value.log10(keys), bounds[:-1], axis=0, dtype=np.float64)
            letters = np.concatenate(([0], np.cumsum((part >= 97) & (part < 123))))
            some = np.diff(letters[own]) > 0
            for k in np.flatnonzero(~some & (np.diff(own) > 0)):
                some[k] = any(c.isalpha() for c in column[i + int(k)].as_py())
            yield total, np.diff(bounds), some

    if names:
        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for total, length, _ in costs(batch.column(0)):
                    yield pa.RecordBatch.from_arrays([pa.array(total.min(1)), pa.array(length)], ["cost", "length"])

        fitted = keep(sample.select("text").mapInArrow(best, "cost double, length long"), "fitted")
        usual = fitted.agg(F.sum("cost") / F.sum("length")).first()[0]
        limit = REJECT * fitted.agg(F.expr(
            f"percentile((cost + {SHORT * usual}D) / (length + {SHORT}), 0.999)")).first()[0]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, found = batch.schema.get_field_index("text"), []
            if names:
                for total, length, some in costs(batch.column(place)):
                    rate = (total + SHORT * usual) / (length[:, None] + SHORT)
                    odds = 10.0 ** (-(rate - rate.min(1, keepdims=True)) * np.minimum(length, 100)[:, None])
                    found.append((np.where(some, total.argmin(1), -1), np.where(some, 1 / odds.sum(1), 0.0),
                                  some & (rate.min(1) <= limit)))
            pick, score, accepted = map(np.concatenate, zip(*found)) if found else (
                np.full(len(batch), -1), np.zeros(len(batch)), np.zeros(len(batch), bool))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([*names, "und"]).take(pa.array(np.where(pick < 0, len(names), pick))),
                 pa.array(score), pa.array(accepted)], [*batch.schema.names, *added])

    added = ["lang_pred", "lang_score", "lang_accepted"]
    rest = texts.drop(*added)
    schema = StructType([*rest.schema.fields, StructField("lang_pred", StringType()),
                         StructField("lang_score", DoubleType()), StructField("lang_accepted", BooleanType())])
    return rest.mapInArrow(predict, schema)
