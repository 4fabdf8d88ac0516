"""Helpers shared by the corpus operators: reading, skew-safe joins, components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder, with the schema its Parquet files carry."""
    return spark.read.parquet(table_path(tables_dir, name))


def lowest_hashes(rows: DataFrame, *columns: str, size: int) -> DataFrame:
    """At most ``size`` of ``rows``: those whose ``columns`` hash lowest.

    The number of rows sets a bound on the hash first, so a partition passes on its
    share of the sample only, however many partitions there are.
    """
    order = F.xxhash64(*columns)
    share = 1.1 * size / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(order < int(2**64 * share) - 2**63)
    return rows.orderBy(order, *columns).limit(size)


def attach(rows: DataFrame, values: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join per-key ``values`` to ``rows``, where one long ``key`` may hold most rows.

    ``values`` usually comes out of an aggregation by the same key.  Spark would
    reuse that partitioning and could then not split a hot key, because adaptive
    skew handling needs a plain shuffle on both sides.  Recomputing the key
    (``key ^ 0``) hides the old partitioning, so hot partitions are split.
    """
    other = values.select(
        F.expr(f"`{key}` ^ 0L").alias("__key"), *[c for c in values.columns if c != key]
    )
    return rows.join(other, rows[key] == other["__key"], how).drop("__key")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and the smallest node reachable from each, for edges ``a[i]-b[i]``."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[: len(a)], index[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        step = root.copy()
        np.minimum.at(step, root[x], low)
        np.minimum.at(step, root[y], low)
        step = np.minimum(step, step[step])
        if np.array_equal(step, root):
            return nodes, nodes[root]
        root = step


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``edges`` (a, b).

    Alternates two steps until the edges are stars around their smallest node:
    every node links its larger neighbours to its smallest one, then its smaller
    neighbours to the smallest of them.  Both keep the components and add no
    edges, and the number of rounds grows with the logarithm of the longest
    chain.  Each round is checkpointed, so a lost executor costs one round, and
    a node with very many neighbours is split over tasks by ``attach``.
    """
    edges = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            attach(both, low, "a", "inner")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = attach(large, low, "a", "inner").select(
            F.explode(
                F.array(
                    F.struct(F.col("a"), F.col("low").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                )
            ).alias("e")
        )
        edges = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1])
