"""Stored downloads: one row per collected file or page, with its text.

``coleta`` holds (data_coleta, fonte, url, conteudo).  Delimited and JSON texts
are taken apart by Spark's own parsers, so a feed of any number of files is
one distributed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}


def feed(downloads: DataFrame, source: str) -> DataFrame:
    """(id_coleta, data_coleta, url, html) of one source's files or pages."""
    return downloads.where(F.col("fonte") == source).select(
        "id_coleta", "data_coleta", "url", F.col("conteudo").alias("html")
    )


def delimited_records(files: DataFrame, columns: list[str], skip: int = 0, place: str | None = None) -> DataFrame:
    """One row of text ``columns`` per record, with the file's ``url`` and ``data_coleta``.

    A record is a line of quoted fields parted by ``;``; the first ``skip``
    lines (banners and header) and blank lines are left out.  ``place`` names a
    further column with the record's line number.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    lines = files.select("url", "data_coleta", F.posexplode(F.split("html", "\r?\n")).alias("_n", "_line"))
    lines = lines.where((F.col("_n") >= skip) & (F.trim("_line") != ""))
    kept = ["url", "data_coleta"]
    if place:
        lines, kept = lines.withColumnRenamed("_n", place), [*kept, place]
    return lines.select(*kept, F.from_csv("_line", schema, CSV_OPTIONS).alias("_r")).select(*kept, "_r.*")


def json_records(files: DataFrame, fields: str, envelope: str | None = None) -> DataFrame:
    """One row of ``fields`` (DDL) per element of a JSON array, with ``data_coleta``.

    ``envelope`` names the field of a surrounding object that holds the array.
    """
    array = f"array<struct<{fields}>>"
    if envelope is None:
        items = F.from_json("html", array)
    else:
        items = F.from_json("html", f"`{envelope}` {array}")[envelope]
    return files.select("data_coleta", F.explode(items).alias("_r")).select("data_coleta", "_r.*")
