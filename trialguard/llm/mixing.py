"""Rates for repeating documents so that domains reach target token shares.

Only DataFrame functions are used. A document's domain is not taken from its
label: a classifier learned from labelled rows gives every text a probability
for each domain, and rates are fitted to the expected tokens of each.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.llm.samples import sample_each
from trialguard.llm.storage import keep

#: Labelled rows of each domain the classifier is fitted on, about; marker words per domain.
LABELLED, MARKERS = 5_000, 16
STEPS, TOLERANCE, MISS = 60, 1e-3, 0.02
#: Targets are the domains' own shares to this power, which lifts small ones.
SMOOTHING = 0.7
#: Texts of uncertain domain take part of the tokens; this keeps the others at one copy.
HEADROOM = 1.05


def _words() -> Column:
    return F.split(F.lower(F.trim(F.coalesce("text", F.lit("")))), r"\s+")


def domain_markers(texts: DataFrame, domain: str) -> tuple[list[str], dict[str, float], dict[str, dict[str, float]]]:
    """From a bounded sample of each domain's labelled rows: the domains, each
    one's log prior (less what absent markers add), and per marker word each
    domain's log odds. Markers are the words whose frequency differs most
    between a domain and the rest."""
    sample, rows = sample_each(texts.select("doc_id", "text", F.col(domain).cast("string").alias("domain")),
                               "domain", LABELLED)
    domains = sorted(rows)
    if not domains:
        return [], {}, {}
    sample = keep(sample.select("domain", F.array_distinct(_words()).alias("words")), "labelled")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    counts = (sample.select("domain", F.explode("words").alias("word")).where("word <> ''")
              .groupBy("word").agg(F.count("*").alias("all"), *[
                  F.count_if(F.col("domain") == d).alias(f"in{i}") for i, d in enumerate(domains)]))
    counts = keep(counts, "counts")
    markers = {}
    for i, d in enumerate(domains):
        inside = F.col(f"in{i}") / sizes[d]
        outside = (F.col("all") - F.col(f"in{i}")) / max(1, total - sizes[d])
        for row in counts.orderBy(F.desc(F.abs(inside - outside)), "word").limit(MARKERS).collect():
            share = [(row[f"in{j}"] + 0.5) / (sizes[x] + 1) for j, x in enumerate(domains)]
            markers[row["word"]] = {x: (math.log(p), math.log(1 - p)) for x, p in zip(domains, share)}
    prior = {d: math.log(rows[d] / sum(rows.values())) + sum(m[d][1] for m in markers.values()) for d in domains}
    return domains, prior, {w: {d: p - q for d, (p, q) in m.items()} for w, m in markers.items()}


def with_posteriors(texts: DataFrame, domain: str) -> tuple[DataFrame, list[str]]:
    """The rows with ``mix_tokens`` (words of the whole text) and
    ``mix_posterior`` (a probability per domain, to three decimals)."""
    domains, prior, markers = domain_markers(texts, domain)
    if not domains:
        return texts.withColumn("mix_tokens", F.lit(0)).withColumn("mix_posterior", F.array(F.lit(1.0))), [""]
    odds = F.create_map(*[x for w, m in markers.items()
                          for x in (F.lit(w), F.array(*[F.lit(m[d]) for d in domains]))])
    seen = F.array_intersect("mix_words", F.array(*[F.lit(w) for w in markers]))
    score = F.aggregate(F.transform(seen, lambda w: odds[w]), F.array(*[F.lit(prior[d]) for d in domains]),
                        lambda total, x: F.zip_with(total, x, lambda a, b: a + b))
    weight = F.transform("mix_score", lambda x: F.exp(x - F.array_max("mix_score")))
    rows = (texts.withColumn("mix_words", _words())
            .withColumn("mix_tokens", F.expr("if(mix_words[0] = '', 0, size(mix_words))"))
            .withColumn("mix_score", score).drop("mix_words")
            .withColumn("mix_score", weight)
            .withColumn("mix_posterior", F.expr(
                "transform(mix_score, x -> round(x / aggregate(mix_score, 0D, (s, y) -> s + y), 3))"))
            .drop("mix_score"))
    return rows, domains


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after the gradient steps taken so far: each step moves
    it against its domains' errors and never below zero."""
    rate = F.lit(1.0)
    if steps:
        taken = F.array(*[F.array(*[F.lit(e) for e in step]) for step in steps])
        rate = F.aggregate(taken, rate, lambda r, e: F.greatest(F.lit(0.0), r - F.aggregate(
            F.zip_with(e, "mix_posterior", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)))
    return rate


def mixing_rates(texts: DataFrame, domain: str, targets: dict[str, float] | None = None) -> DataFrame:
    """The rows (with columns doc_id and text) plus ``mix_tokens``,
    ``mix_posterior``, ``mix_rate`` and ``mix_copies``.

    Rates solve a nonnegative least-squares problem by projected gradient: the
    expected tokens per domain, sum of rate x tokens x posterior, shall match
    the targets, in shares of the total. Without ``targets`` these are the
    domains' own shares, smoothed. The total is such that no domain has to
    shrink, so rare domains are repeated rather than common ones dropped.
    Copies are the rate rounded up or down by a hash of the id, so that they
    average to it. A target for a domain without labelled rows is an error, and
    a fit that ends further than ``MISS`` from its targets gives a warning.
    Columns named ``mix_`` as above, ``mix_words`` and ``mix_score`` are
    replaced or dropped. Documents of equal posterior share a rate and are summed
    before the fit: a step reads one row per posterior, whatever the input.
    """
    rows, domains = with_posteriors(texts, domain)
    if unknown := sorted(d for d, share in (targets or {}).items() if share > 0 and domains != [""] and d not in domains):
        raise ValueError(f"no labelled rows for {', '.join(unknown)}")
    cells = keep(rows.groupBy("mix_posterior").agg(F.sum("mix_tokens").alias("tokens")), "cells")

    def totals(steps: list[list[float]]) -> list[float]:
        return [x or 0.0 for x in cells.select(*[
            F.sum(F.col("tokens") * _rate(steps) * F.col("mix_posterior")[i]) for i in range(len(domains))]).first()]

    own = totals([])
    whole = sum(own) or 1.0
    wish = [targets.get(d, 0.0) if targets else (x / whole) ** SMOOTHING for d, x in zip(domains, own)]
    wish = [x / (sum(wish) or 1.0) for x in wish]
    scale = HEADROOM * max([x / w for x, w in zip(own, wish) if w > 0] or [whole])
    steps: list[list[float]] = []
    for _ in range(STEPS):
        error = [(x - scale * w) / max(y, 1e-6 * whole) for x, w, y in zip(totals(steps) if steps else own, wish, own)]
        if max(map(abs, error)) < TOLERANCE:
            break
        steps.append(error)
    else:
        if whole > 1 and (missed := max(map(abs, error))) > MISS:
            warnings.warn(f"after {STEPS} steps the tokens of a domain are {missed:.0%} off its target", stacklevel=2)
    part = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return (rows.withColumn("mix_rate", _rate(steps))
            .withColumn("mix_copies", (F.floor("mix_rate") + (part < F.col("mix_rate") % 1).cast("int")).cast("int")))
