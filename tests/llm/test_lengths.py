"""Prefix token counts against the tokenizers library, prefix by prefix.
All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialguard.llm import jobs, lengths

ODD = [None, "", "  ", "a   b \n\n  c\n\td  ", "don't we're they'll I've '", "we'rest 'll!'re",
       "x  <|endoftext|> y<|endoftext|><|endoftext|>\n", "we'<|endoftext|>", "<|endo", " " * 90 + "x", "=" * 200,
       "Ünïcode ≥ 日本語 　　x   y", "👩‍👩‍👧 é", "123 4567  89"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_counts_as_the_tokenizer_does(spark, tokenizer):
    rng, letters = random.Random(1), [*"ab 'relvst\n\t.,!<|>1", "<|endoftext|>", "é", " ", " the", "ing"]
    texts = ODD + ["".join(rng.choices(letters, k=60)) for _ in range(60)] + ["".join(rng.choices("abcXYZ", k=150))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rows.withColumn("prefix_tokens", F.lit("replaced")).withColumn("words", F.lit(1))
    found = lengths.with_prefix_tokens(rows, tokenizer)
    assert found.columns == ["doc_id", "text", "words", "prefix_tokens"]
    library = Tokenizer.from_file(tokenizer)
    for row in found.collect():
        text = row.text or ""
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert row.prefix_tokens == want, text


def test_cuts_and_budgets_are_answered_from_stored_counts(spark, tokenizer):
    rows = spark.createDataFrame([(1, "one two  three four"), (2, ""), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in lengths.with_prefix_tokens(rows, tokenizer).select(
        "doc_id", lengths.tokens_of(7).alias("cut"), lengths.tokens_of(99).alias("whole"),
        F.expr("text").alias("text"), lengths.characters_within(2).alias("fits")).collect()}
    assert (found[1].cut, found[1].whole, found[1].text[:found[1].fits]) == (2, 5, "one two")
    assert [(found[i].cut, found[i].whole, found[i].fits) for i in (2, 3)] == [(0, 0, 0)] * 2


def test_counts_of_whole_documents(spark, tokenizer, tmp_path):
    texts = [*ODD, "word " * 600, "word " * 600]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(tokenizer)
    found = jobs.document_token_counts(spark, str(tmp_path), tokenizer).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        size = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), size, size > 512)
        most = max(n for n in range(len(text) + 1)
                   if n < 400 or len(library.encode(text[:n], add_special_tokens=False).ids) <= 512)
        assert row.n_characters_kept == most
    assert lengths.token_counts(rows.limit(0), tokenizer).count() == 0
