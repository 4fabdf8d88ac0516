"""Exact duplicates by recipes: documents as ordered lists of deduplicated chunks.

A text without its white space is cut at places that its own characters set,
so equal texts get equal chunks.  Each distinct chunk moves once, to be given
an identifier that no other chunk has; documents are then compared by their
lists of identifiers, a few bytes for each few hundred characters, and long
texts never move as a whole.  Everything is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: At least 200 characters, then up to the next sentence mark or digit, or 2000 in all.
CHUNK = r"(?s).{200,2000}?[.!?:;0-9]|.{1,2000}"


def normalised(text: str | Column) -> Column:
    """The text without blanks, tabs and line breaks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _clashes(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(digest, chunk, ordinal): chunks that share their digest with another chunk."""
    table = docs.select(F.explode(_chunks(normalised("text"))).alias("chunk"))
    table = table.select(digest(F.col("chunk")).alias("digest"), "chunk").distinct()
    shared = table.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    order = Window.partitionBy("digest").orderBy("chunk")
    return table.join(shared.select("digest"), "digest", "left_semi").withColumn(
        "ordinal", F.row_number().over(order)
    )


def recipes(docs: DataFrame, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """doc_id, points (code points of the text), text_sha256 and recipe.

    ``recipe`` lists a (digest, ordinal) pair per chunk.  The chunk table is
    checked for different chunks with one digest; they get ordinals from 1,
    all others have 0, so equal recipes mean equal texts.
    """
    clashes = _clashes(docs, digest).checkpoint()
    text = normalised("text")
    rows = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("points"),
        F.sha2(text, 256).alias("text_sha256"),
        _chunks(text).alias("chunks"),
    )
    plain = F.transform("chunks", lambda c: F.struct(digest(c).alias("digest"), F.lit(0).alias("ordinal")))
    if clashes.isEmpty():
        return rows.select("doc_id", "points", "text_sha256", plain.alias("recipe"))
    part = F.struct("at", F.struct("digest", F.coalesce("ordinal", F.lit(0)).alias("ordinal")).alias("id"))
    numbered = (
        rows.dropDuplicates(["text_sha256"])
        .select("text_sha256", F.posexplode("chunks").alias("at", "chunk"))
        .withColumn("digest", digest(F.col("chunk")))
        .join(clashes, ["digest", "chunk"], "left")
        .groupBy("text_sha256")
        .agg(F.transform(F.sort_array(F.collect_list(part)), lambda x: x["id"]).alias("recipe"))
    )
    return (
        rows.join(numbered, "text_sha256", "left")
        .withColumn("recipe", F.coalesce("recipe", plain))
        .select("doc_id", "points", "text_sha256", "recipe")
    )


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which document stays of each group of texts equal but for white space.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256 (of the text without white space).  The row with the most code
    points stays, of several the one with the smallest doc_id, nulls last.  Null and blank
    texts are equal to each other.  Rows that repeat a doc_id and its text are
    members of the group like any other and share one answer.
    """
    listed = recipes(docs, digest).withColumn("key", F.xxhash64("recipe")).checkpoint()
    groups = listed.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("points")).alias("points"), F.isnull("doc_id"), "doc_id")).alias("first"),
    )
    # Joined on the recipe and its hash, so that both sides are shuffled anew
    # and adaptive execution can split a group that holds very many documents.
    groups = groups.withColumn("key", F.xxhash64("recipe"))
    return listed.join(groups, ["key", "recipe"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
        "text_sha256",
    )
