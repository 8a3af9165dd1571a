"""Importance resampling against a plain computation. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from trialguard.llm import jobs, resampling


def _expected(documents, benchmark, longest, buckets, percent, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    own = {i: features(text) for i, text in documents}
    source = Counter(b for _, f in own.values() for b in f)
    target = Counter(b for text in benchmark for b in features(text)[1])
    s_all, t_all = source.total() + buckets, target.total() + buckets
    rows = {}
    for i, (words, found) in own.items():
        gain = [math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found]
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in rows if own[i][0] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def _documents():
    rng, plain, rare = random.Random(4), ["trial", "Dose", "ÉTÉ", "42", "safe"], ["quark", "boson", "日本"]
    texts = [None, "", " \n", "One", "a_b-c\x00d", "word " * 5000]
    texts += [" ".join(rng.choices(rng.choice([plain, plain + rare]), k=rng.randint(1, 60))) for _ in range(400)]
    return [*enumerate(texts), *((900 + i, texts[7]) for i in range(200))]


@pytest.mark.parametrize("longest, buckets, percent, least", [(1, 10_000, 10, 20), (3, 50, 40, 3), (1, 7, 0, 20)])
def test_draw_equals_a_plain_computation(spark, longest, buckets, percent, least):
    documents, benchmark = _documents(), ["Quark boson quark.", None, "日本 trial"]
    rows = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("clash"))
    target = spark.createDataFrame([(b,) for b in benchmark], "text string")
    found = resampling.resample(rows, target, longest, buckets, percent, least).collect()
    assert len(found) == len(documents)
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected(documents, benchmark, longest, buckets, percent, least)


def test_empty_tables_and_rows_without_an_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "x " * 30), (1, "x " * 30)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    found = {r.doc_id: r for r in resampling.resample(some, none, percent=100).collect()}
    assert found[None].score is None and found[None].rank is None and found[1].rank == 1


def test_job_draws_a_tenth_of_whole_documents(spark, tmp_path):
    documents, benchmark = _documents(), ["quark boson"]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.resampled_documents(spark, str(tmp_path)).collect()}
    assert found == _expected(documents, benchmark, 1, 10_000, 10, 20)
