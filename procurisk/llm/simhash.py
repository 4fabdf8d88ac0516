"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has eight bytes.  If two differ in at most ``max_bits`` bits, at
least ``8 - max_bits`` bytes are equal at their positions.  An inverted index
lists fingerprints by positional bytes; pairs that meet there are tallied by
equal bytes, those below the guaranteed number are dropped, and the rest are
verified by their bit distance.

A single positional byte has only 256 values, so its lists would hold a fixed
share of the corpus.  The index therefore lists several positions together:
of the first ``max_bits + width`` positions at least ``width`` must agree, so
every true pair meets under one of the ``width``-sized subsets of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.common import attach, components, forest

BYTES = 8
#: Fingerprints of one index list that are compared in one piece.
BLOCK = 2048
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    words = min(words, len(tokens))
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = np.concatenate([[0], np.cumsum(sizes[:-1] + 1)])
    first = starts[: len(tokens) - words + 1]
    last = (starts + sizes)[words - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), _SHINGLES_AT_ONCE):
        a, b = (x[at : at + _SHINGLES_AT_ONCE].tolist() for x in (first, last))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(a, b)), np.uint64, len(a)
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fp): the fingerprint of each whole text, as a signed long."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in text], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fp"))


def _lists(max_bits: int) -> list[tuple[int, ...]]:
    width = min(3, BYTES - max_bits)
    return list(combinations(range(max_bits + width), width))


def _compare(key: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints among equal ``key`` (sorted), as a spanning forest."""
    left, right = [], []
    shift, at = 1, np.arange(len(key) - 1)
    while len(at):
        at = at[at + shift < len(key)]
        at = at[key[at] == key[at + shift]]
        differ = fp[at] ^ fp[at + shift]
        equal = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        enough = equal >= BYTES - max_bits
        near = np.bitwise_count(differ[enough]) <= max_bits
        found = at[enough][near]
        left.append(fp[found])
        right.append(fp[found + shift])
        if sum(map(len, left)) > 1 << 21:
            nodes, root = forest(np.concatenate(left), np.concatenate(right))
            left, right = [nodes], [root]
        shift += 1
    if not left:
        return fp[:0], fp[:0]
    nodes, root = forest(np.concatenate(left), np.concatenate(right))
    return nodes[nodes != root], root[nodes != root]


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): edges that connect the distinct ``fp`` at most ``max_bits`` apart.

    Edges span the same components as all such pairs, without listing the pairs.
    An index list longer than ``BLOCK`` is dealt into blocks, and every pair of
    blocks is compared in its own piece, so no task holds a whole long list.
    """
    byte = [F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255)) for i in range(BYTES)]
    keys = []
    for n, places in enumerate(_lists(max_bits)):
        key = F.lit(n).cast("long")
        for i in places:
            key = key * 256 + byte[i]
        keys.append(key)
    postings = distinct.select("fp", F.explode(F.array(*keys)).alias("key"))
    long_lists = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.coalesce(blocks, F.lit(1))).cast("int")
    pieces = (
        attach(postings, long_lists, "key")
        .select("key", "fp", own.alias("own"), F.coalesce(blocks, F.lit(1)).alias("blocks"))
        .select("key", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("piece"))
    )

    def batches(frames):
        key, fp = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for x in frames:
            key = np.concatenate([key, x["piece"].to_numpy(np.int64)])
            fp = np.concatenate([fp, x["fp"].to_numpy(np.int64).view(np.uint64)])
            whole = np.searchsorted(key, key[-1]) if len(key) else 0
            if whole >= 1 << 17:
                yield star(key[:whole], fp[:whole])
                key, fp = key[whole:], fp[whole:]
        yield star(key, fp)

    def star(key, fp):
        a, b = _compare(key, fp, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        pieces.repartition("piece")
        .sortWithinPartitions("piece")
        .mapInPandas(batches, "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id reachable over fingerprints
    that differ in at most ``max_bits`` bits.  Null and blank texts have
    fingerprint zero and are linked like any other; a text with fewer than
    ``words`` words is one shingle.  Rows that repeat a doc_id each get their own
    fingerprint.  Null ids never name a component unless it has no other.
    Columns other than doc_id and text are not used.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    prints = fingerprints(docs, words).checkpoint()
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = components(links(first.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    classes = first.join(linked, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = attach(classes.select("fp", "root"), smallest, "root").select("fp", "component_id")
    return attach(prints, named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
