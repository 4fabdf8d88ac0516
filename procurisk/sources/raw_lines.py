"""Delimited files as published: zipped, below banner lines, headers changing between releases.

Spark's readers can't open archives, skip banners or follow renamed columns.
Tasks therefore unpack each archive member once to numbered lines in shared
storage, and plain files are read by Spark's splittable text source.  From then
on both are tables of lines: every file's own header line says where its columns
stand, and Spark's CSV parser takes the records apart.
"""

from __future__ import annotations

import fnmatch
import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.functions.text import fold_ascii
from procurisk.sources.downloads import CSV_OPTIONS

LINES = "arquivo string, membro string, numero long, linha string"
"""File, archive member ('' in plain files), line number from 0, and the line."""
_AT_ONCE = 1 << 22


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that holds ``path`` (local, HDFS, object stores) and the path inside it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def _open(path: str):
    storage, inner = file_system(path)
    return storage.open_input_file(inner)


def listed(spark: SparkSession, path: str) -> DataFrame:
    """(path) of the files that a folder or pattern holds; their bytes aren't read."""
    return spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("path"))


def _records(text: io.TextIOBase) -> Iterator[str]:
    """Lines of delimited text; a line break inside quotes doesn't end a record."""
    held = ""
    for line in text:
        held += line
        if held.count('"') % 2 == 0:
            yield held.rstrip("\r\n")
            held = ""
    if held:
        yield held.rstrip("\r\n")


def archive_lines(archives: DataFrame, target: str, member_glob: str = "*.csv", encoding: str = "iso-8859-1") -> DataFrame:
    """The lines of all members matching ``member_glob`` in the ZIP files ``archives.path``.

    Each member is one task's work, once: its lines are stored at ``target``, where
    any number of tasks read them.  A member is never held in memory as a whole.
    """

    def members(frames):
        for x in frames:
            for path in x["path"]:
                with _open(path) as raw, zipfile.ZipFile(raw) as archive:
                    names = fnmatch.filter(archive.namelist(), member_glob)
                yield pd.DataFrame({"arquivo": path, "membro": names})

    def unpack(frames):
        for x in frames:
            for path, name in zip(x["arquivo"], x["membro"]):
                with _open(path) as raw, zipfile.ZipFile(raw) as archive, archive.open(name) as member:
                    lines, first, size = [], 0, 0
                    for line in _records(io.TextIOWrapper(member, encoding, newline="")):
                        lines.append(line)
                        size += len(line)
                        if size >= _AT_ONCE:
                            yield part(path, name, first, lines)
                            lines, first, size = [], first + len(lines), 0
                    yield part(path, name, first, lines)

    def part(path, name, first, lines):
        return pd.DataFrame({"arquivo": path, "membro": name, "numero": range(first, first + len(lines)), "linha": lines})

    found = archives.select("path").mapInPandas(members, "arquivo string, membro string")
    found.repartition("arquivo", "membro").mapInPandas(unpack, LINES).write.mode("overwrite").parquet(target)
    return archives.sparkSession.read.schema(LINES).parquet(target)


def file_lines(spark: SparkSession, path: str, encoding: str = "iso-8859-1") -> DataFrame:
    """The lines of plain files, large ones read by several tasks.

    Only lines in a file's first part are numbered, so that banners and headers can
    be told from records; ``numero`` is null in its other parts.  The text itself
    never passes through Python.
    """

    @F.pandas_udf("long")
    def number(places: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        file, count = None, 0
        for names, starts in places:
            out = []
            for place in zip(names, starts):
                count = count + 1 if place == file else 0
                file = place
                out.append(None if place[1] else count)
            yield pd.Series(out, dtype="Int64")

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("arquivo"),
        F.lit("").alias("membro"),
        number("_metadata.file_path", "_metadata.file_block_start").alias("numero"),
        "value",
    )
    line = F.decode(F.col("value").cast("binary"), encoding)
    return raw.select("arquivo", "membro", "numero", F.rtrim(line, F.lit("\r")).alias("linha"))


def first_lines(files: DataFrame, number: int, encoding: str = "iso-8859-1") -> DataFrame:
    """Line ``number`` of each plain file in ``files.path``; no more of it is read."""

    def peek(frames):
        for x in frames:
            for path in x["path"]:
                with _open(path) as raw:
                    text = io.TextIOWrapper(raw, encoding, newline="")
                    for n, line in enumerate(text):
                        if n == number:
                            yield pd.DataFrame([(path, "", n, line.rstrip("\r\n"))], columns=["arquivo", "membro", "numero", "linha"])
                            break

    return files.select("path").mapInPandas(peek, LINES)


def _plain(name: Column) -> Column:
    """A column name without accents, case and punctuation."""
    return F.trim(F.regexp_replace(fold_ascii(F.upper(name)), "[^A-Z0-9]+", " "))


def _header(heads: DataFrame, sep: str) -> DataFrame:
    names = F.transform(F.split("linha", re.escape(sep)), _plain)
    return heads.select("arquivo", "membro", names.alias("colunas"))


def named_records(
    lines: DataFrame, columns: dict[str, list[str]] | list[str], skip: int = 0, sep: str = ";", heads: DataFrame | None = None
) -> DataFrame:
    """The records of all files as text ``columns``, wherever each file has them.

    ``columns`` lists names, or maps each to all names that releases have given it;
    accents, case and punctuation don't matter.  A column that a file lacks is
    null.  The header is line ``skip`` of each file, or given by ``heads``.
    ``arquivo`` and ``membro`` tell where a record comes from.
    """
    wanted = columns if isinstance(columns, dict) else {c: [c] for c in columns}
    headers = _header(lines.where(F.col("numero") == skip) if heads is None else heads, sep)
    width = headers.agg(F.max(F.size("colunas"))).first()[0] or 1
    places = [
        F.greatest(*[F.array_position("colunas", _plain(F.lit(n))) for n in names], F.lit(0)).cast("int")
        for names in wanted.values()
    ]
    where = headers.select(F.col("arquivo").alias("_a"), F.col("membro").alias("_m"), F.array(*places).alias("_places"))
    fields = F.from_csv("linha", ", ".join(f"c{i} string" for i in range(width)), {**CSV_OPTIONS, "sep": sep})
    body = lines.where(F.coalesce(F.col("numero") > skip, F.lit(True)) & (F.trim("linha") != ""))
    return (
        body.join(where, (F.col("arquivo") == F.col("_a")) & (F.col("membro") == F.col("_m")))
        .withColumn("_f", fields)
        .withColumn("_f", F.array(*[F.col(f"_f.c{i}") for i in range(width)]))
        .select(*[F.get("_f", F.col("_places")[i] - 1).alias(c) for i, c in enumerate(wanted)], "arquivo", "membro")
    )


def unknown_columns(
    lines: DataFrame, columns: dict[str, list[str]] | list[str], skip: int = 0, sep: str = ";"
) -> DataFrame:
    """(coluna, arquivos): header names that ``columns`` doesn't know, and how many files have them."""
    names = [n for c in (columns.values() if isinstance(columns, dict) else [columns]) for n in c]
    found = _header(lines.where(F.col("numero") == skip), sep).select("arquivo", F.explode("colunas").alias("coluna"))
    known = F.array(*[_plain(F.lit(n)) for n in names])
    return (
        found.where(~F.array_contains(known, F.col("coluna")))
        .groupBy("coluna")
        .agg(F.countDistinct("arquivo").alias("arquivos"))
    )


def placed_records(lines: DataFrame, columns: list[str], skip: int = 1, sep: str = ";") -> DataFrame:
    """The records below ``skip`` lines as text ``columns`` by position, with ``arquivo`` and ``membro``."""
    fields = F.from_csv("linha", ", ".join(f"`{c}` string" for c in columns), {**CSV_OPTIONS, "sep": sep})
    body = lines.where(F.coalesce(F.col("numero") >= skip, F.lit(True)) & (F.trim("linha") != ""))
    return body.select(fields.alias("_f"), "arquivo", "membro").select("_f.*", "arquivo", "membro")


def scan_banner_files(
    spark: SparkSession, path: str, columns: dict[str, list[str]] | list[str], skip: int = 1, sep: str = ";", encoding: str = "iso-8859-1"
) -> DataFrame:
    """Records of plain files whose header follows ``skip`` banner lines (see :func:`named_records`)."""
    heads = first_lines(listed(spark, path), skip, encoding)
    return named_records(file_lines(spark, path, encoding), columns, skip, sep, heads)
