"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.llm import (
    bpe,
    embeddings,
    exact,
    licenses,
    packing,
    quality,
    shards,
    simhash,
    substrings,
    unigram,
)
from procurisk.llm.common import read

#: Score from which a document counts as good.
GOOD = 0.3
SHARDS = [f"shard-{n:03d}" for n in range(256)]


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), words=4, max_bits=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 50-byte passages of earlier ones."""
    return substrings.remove_repeats(read(spark, tables_dir, "documents"), length=50)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of texts equal but for white space."""
    return exact.exact_duplicates(read(spark, tables_dir, "documents"))


def bpe_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return bpe.encoding_digests(read(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector among those of its label."""
    return embeddings.near_duplicate_vectors(read(spark, tables_dir, "embeddings"), threshold=0.98)


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, of 256 equal ones."""
    return shards.assign_shards(read(spark, tables_dir, "documents"), SHARDS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; held-out ones are never learnt from."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, read(spark, tables_dir, "labels"))
    return quality.with_scores(docs, model).select(
        "doc_id",
        quality.is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 4096 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), end_id=2, window=4096)


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters and unigram tokens of every document."""
    return unigram.token_counts(read(spark, tables_dir, "documents"))
