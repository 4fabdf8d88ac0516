"""Joins that stay spread over tasks when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000


def deal(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``; joins and groupings by them and more need no other shuffle.

    ``size`` is about how many rows there are.  Where the session's number of
    shuffle partitions would make large tasks of them, there are more tasks, so
    the memory of one doesn't grow with the table.
    """
    tasks = size // ROWS_PER_TASK
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *keys)
    return rows.repartition(*keys)


def attach_per_key(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row per ``key``.

    Adaptive execution splits a hot key only where both sides are shuffled for
    the join.  ``values`` mostly comes out of an aggregation by the same key, and
    Spark would reuse that partitioning; taking the key out of an array hides it.
    ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    other = values.select(
        F.element_at(F.array(key), 1).alias("_chave"), *[c for c in values.columns if c != key]
    )
    return rows.join(other, rows[key] == other["_chave"], how).drop("_chave")
