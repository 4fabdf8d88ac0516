"""Prepares a training corpus: quality filter, three kinds of dedup, packing.

``run(spark, tables_dir)`` applies ``STAGES`` to the table ``documents``.  Each
stage is written to the shared checkpoint folder and read again, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.llm import exact, packing, quality, simhash, substrings
from procurisk.llm.common import read
from procurisk.llm.jobs import GOOD
from procurisk.session import work_path

#: Marks the column with each row's own key, from the first stage to the last dedup by rows.
KEY = "corpus_row"


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` and a column of row keys, under a name that no other column has."""
    name, taken = KEY, {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, {KEY: True})


def _key(docs: DataFrame) -> str | None:
    return next((f.name for f in docs.schema if f.metadata.get(KEY)), None)


def _chosen(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` keeps, each by its own stored key.

    ``choose`` gets a doc_id that no two rows share: the document's own, where
    there is one, then the row's key.  So rows that repeat or lack an id are
    decided on one by one.
    """
    if not _key(docs):
        docs = _with_key(docs).checkpoint()
    key = _key(docs)
    own = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", key)
    kept = choose(docs.select(own.alias("doc_id"), "text")).select(F.col(f"doc_id.{key}").alias(key))
    return docs.join(kept, key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    Null and empty texts go; without any labelled document, all stay.
    """
    model = quality.fit(docs, read(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    good = quality.with_scores(rows, model).where(F.col("score") >= GOOD)
    return _with_key(good.select("row.*"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, null and blank ones being equal."""
    return _chosen(docs, lambda rows: exact.exact_duplicates(rows).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate fingerprints; blank texts are one group."""

    def first_of_groups(rows: DataFrame) -> DataFrame:
        return simhash.near_duplicates(rows, words=4, max_bits=4).where("doc_id = component_id")

    kept = _chosen(docs, first_of_groups)
    return kept.drop(_key(kept))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without 50-byte passages of earlier ones; ``n_chars`` follows the text.

    No document goes: what is left of one may be empty, and null texts stay null.
    """
    cut = substrings.without_repeats(docs, length=50)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences; an empty text is an end mark only."""
    return packing.pack_documents(docs, end_id=2, window=4096)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
