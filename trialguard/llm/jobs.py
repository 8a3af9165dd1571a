"""Jobs that apply the operators to the tables of a folder.

Each takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``pages.parquet``, reads whole tables and returns
one row per document, vector, page or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialguard.llm import (bpe, languages, lengths, licences, minhash, mixing, resampling, scoring, storage,
                            toxicity, vectors, warc)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    found = minhash.near_duplicates(table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_identical_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links to almost equal vectors of its label, its group, and
    whether it is the one to keep."""
    found = vectors.near_identical(table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    rows = table(spark, root, "embeddings")
    return vectors.nearest(rows, rows.where("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes the pages as WARC archives, reads them back and lists each
    page's payload size, digest and, if another page holds it, that page."""
    records = warc.page_records(table(spark, root, "pages"))
    archives = warc.write_archives(records, storage.shared_folder(spark, "warc"))
    page = "cast(nullif(substring({}, 10), '') as long)"
    return warc.read_archives(archives).select(
        F.expr(page.format("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", F.expr(page.format("refers_to")).alias("refers_to"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licences.scan_licences(table(spark, root, "documents")).select(
        "doc_id", "licences", "licence_sentences")


def mixed_languages(spark: SparkSession, root: str) -> DataFrame:
    """How often to repeat each document so that languages reach their smoothed shares."""
    return mixing.mixing_rates(table(spark, root, "documents"), "lang").select(
        "doc_id", "mix_tokens", "mix_posterior", "mix_rate", "mix_copies")


def _held_out(folds: int) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability under a byte model and a word baseline that
    are learned from four fifths of the documents."""
    documents = table(spark, root, "documents")
    found = scoring.language_model_scores(documents, "coalesce(crc32(cast(doc_id as string)) % 5 <> 1, true)")
    return found.withColumn("held_out", _held_out(5))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language by its text, learned from two thirds of the documents."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(3))
    found = languages.identify_languages(documents.drop("lang"), documents.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.
    ``tokenizer`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.with_token_digests(table(spark, root, "documents"), tokenizer)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity by its text, learned from two thirds of the documents."""
    documents = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", _held_out(3))
    labels = table(spark, root, "labels").where(~_held_out(3))
    found = toxicity.score_toxicity(documents, documents, labels)
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                        F.col("toxic").cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and how much of it fits 512
    tokens. ``tokenizer`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return lengths.token_counts(table(spark, root, "documents"), tokenizer)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn towards the word use of the benchmark."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
