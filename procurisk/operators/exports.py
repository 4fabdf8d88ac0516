"""Exports in bounded slices: every slice of a table is one delimited file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurisk.operators.political import number_rows
from procurisk.operators.sinks import write_delimited
from procurisk.sources.register_loads import size_bounded_slices


def _group(level: Column, levels: list[str]) -> Column:
    """A slice's group as text; levels that it doesn't tell apart are left out."""
    return F.to_json(F.struct(level.cast("int").alias("nivel"), *levels))


def place_in_slices(records: DataFrame, levels: list[str], row_id: str, cap: int = 20000) -> tuple[DataFrame, DataFrame]:
    """``records`` with the number of their slice (``fatia``), and the numbered slices.

    Slices are those of :func:`size_bounded_slices`.  Rows are numbered in the order of
    ``levels`` and ``row_id`` without passing through one task; a row's number within
    its group tells which part of an oversized group it belongs to.
    """
    slices = number_rows(size_bounded_slices(records, levels, cap), [*levels, "nivel", "parte"], "fatia").withColumn(
        "_group", _group(F.col("nivel"), levels)
    ).checkpoint()
    rows = number_rows(records, [*levels, row_id], "_n")
    groups = slices.groupBy("_group").agg(F.max("partes").alias("_parts"), F.sum("n").alias("_total"))
    candidates = F.array(*[_group(F.lit(i + 1), levels[: i + 1]) for i in range(len(levels))])
    placed = rows.select("_n", F.explode(candidates).alias("_group")).join(groups, "_group")
    starts = placed.groupBy("_group").agg(F.min("_n").alias("_start"))
    part = F.expr("cast(((_n - _start + 1) * _parts + _total - 1) div _total as int)")
    numbers = (
        placed.join(starts, "_group")
        .withColumn("parte", part)
        .join(slices.select("_group", "parte", "fatia"), ["_group", "parte"])
        .select("_n", "fatia")
    )
    return rows.join(numbers, "_n").select(*records.columns, "fatia"), slices.drop("_group")


def export_slices(records: DataFrame, levels: list[str], row_id: str, target: str, cap: int = 20000) -> DataFrame:
    """Write each slice to a file of its own under ``target``; return the slices.

    Files lie in folders ``fatia=<number>``, with a header, fields parted by commas.
    """
    rows, slices = place_in_slices(records, levels, row_id, cap)
    write_delimited(rows.repartition("fatia"), target, partition_by=["fatia"])
    return slices
