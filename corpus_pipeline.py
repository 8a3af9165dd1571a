"""Turns raw documents into tokenised training text, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder with the other tables, and returns the documents it keeps. ``run``
writes every stage's result to the cluster's shared folder before the next
one starts, so a failure repeats one stage and not the pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialguard.llm import bpe, languages, minhash, mixing, toxicity
from trialguard.llm.storage import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.score_toxicity(docs, docs.select("doc_id", "text"), labels)
    return scored.where("not toxic").select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return languages.identify_languages(docs, docs).where("lang_accepted").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    copies = (minhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages reach their smoothed token shares."""
    # Written first: a filter on the computed copies would repeat the classifier's work.
    rated = keep(mixing.mixing_rates(docs, "lang"), "rated")
    return rated.where("mix_copies > 0").withColumn(
        "copy", F.explode(F.expr("sequence(1, mix_copies)"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the vocabulary in ``TOKENIZER_DIR``."""
    return bpe.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select(
        "doc_id", "lang", "source", "token_ids")


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_unknown_languages", drop_unknown_languages),
    ("drop_near_copies", drop_near_copies),
    ("mix_languages", mix_languages),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised documents of the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
