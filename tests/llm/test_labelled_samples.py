"""Models learned from bounded samples miss no label. Texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialguard.llm import languages, mixing, toxicity
from trialguard.llm.grams import BackOff, all_levels, grams

KINDS = "doc_id long, text string, lang string"


def _prose(seed, words, syllables):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_a_language_of_equal_texts_keeps_its_model(spark, monkeypatch):
    monkeypatch.setattr(languages, "LABELLED", 50)
    same = _prose(0, 30, ("ter", "sun", "ve"))
    rows = [(i, same, "same") for i in range(1000)]
    rows += [(1000 + i, _prose(i, 30, ("ka", "lo", "mi")), "other") for i in range(1000)]
    table = spark.createDataFrame(rows, KINDS)
    found = languages.identify_languages(table, table).groupBy("lang", "lang_pred").count().collect()
    assert {(r.lang, r.lang_pred): r["count"] for r in found} == {("same", "same"): 1000, ("other", "other"): 1000}


def test_a_rare_domain_reaches_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LABELLED", 50)
    rows = [(i, _prose(i % 7, 40, ("ka", "lo", "mi")), "common") for i in range(4000)]
    rows += [(4000 + i, _prose(3, 40, ("ter", "sun", "ve")), "rare") for i in range(12)]
    table = spark.createDataFrame(rows, KINDS).withColumn("mix_words", F.lit("clash"))
    rated = mixing.mixing_rates(table, "lang", {"common": 0.5, "rare": 0.5})
    tokens = {r.lang: r.n for r in rated.groupBy("lang").agg(F.sum(F.expr("mix_rate * mix_tokens")).alias("n")).collect()}
    assert tokens["rare"] / sum(tokens.values()) == pytest.approx(0.5, abs=0.02)
    with pytest.raises(ValueError, match="absent"):
        mixing.mixing_rates(table, "lang", {"common": 0.5, "absent": 0.5})


def test_kneser_ney_equals_its_formula():
    """Interpolated probabilities from plain counters, rare grams included."""
    line = b"\xff\xff" + (_prose(1, 60, ("ka", "lo", "mi")) + " zyx").encode() + b"\xff"
    data = np.frombuffer(line[2:-1], np.uint8)
    keys, n = np.unique(grams(data, np.array([0, len(data)]), 2)[0], return_counts=True)
    model = BackOff(all_levels(keys, n, 2, distinct=True), 1, 2, 0.75, exclusion=False)
    counts = [Counter(line[i - 2:i + 1] for i in range(2, len(line)))]
    for _ in range(2):  # shorter grams count the different bytes before them
        counts.append(Counter(g[1:] for g in counts[-1]))
    after = defaultdict(dict)
    for level in counts:
        for gram, count in level.items():
            after[len(gram) - 1, gram[:-1]][gram[-1]] = count

    def chance(context, byte):
        shorter = chance(context[1:], byte) if context else 1 / 256
        seen = after.get((len(context), context))
        if not seen:
            return shorter
        total = sum(seen.values())
        return max(seen.get(byte, 0) - 0.75, 0) / total + 0.75 * len(seen) / total * shorter

    for i in range(2, len(line)):
        key = np.array([line[i - 2] << 16 | line[i - 1] << 8 | line[i]], np.uint64)
        assert 10.0 ** model.log10(key)[0, 0] == pytest.approx(chance(line[i - 2:i], line[i]), rel=1e-4)


def test_label_model_finds_the_voters_true_odds():
    """Independent voters of known accuracy; one text in twenty is labelled."""
    rng = np.random.default_rng(2)
    toxic = rng.random(20_000) < 0.3
    on, off = np.array([0.7, 0.5, 0.4, 0.6, 0.2]), np.array([0.05, 0.1, 0.02, 0.2, 0.1])
    votes = rng.random((len(toxic), 5)) < np.where(toxic[:, None], on, off)
    labels = np.where(np.arange(len(toxic)) % 20 == 0, toxic, -1)
    odds = np.log(0.3 / 0.7) + np.where(votes, np.log(on / off), np.log((1 - on) / (1 - off))).sum(1)
    found, want = toxicity.label_model(votes.astype(np.float32), labels), 1 / (1 + np.exp(-odds))
    assert np.abs(found - want).mean() < 0.03 and np.abs(found - want).max() < 0.2
    # a text's own label does not decide its posterior
    same = (votes == votes[0]).all(1)
    assert np.ptp(found[same]) < 1e-6 and len(set(labels[same])) > 1
