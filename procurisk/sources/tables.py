"""Read the loaded procurement and register tables with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from procurisk import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` of ``tables_dir`` lives: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A file pattern for streaming table ``name``: matches one file or a folder of parts.

    A streaming file source needs a folder or a pattern, not a single file
    path; the one-character class keeps the pattern exact.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` (``<name>.parquet``) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for every loaded table of one folder.

    ``Tables(spark, path).proposta`` reads ``path/proposta.parquet``.  Nothing
    is scanned until an action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)

    @cached_property
    def companies(self) -> DataFrame:
        """Company register documents parsed to typed rows (one per document)."""
        from procurisk.sources.registers import parse_company_documents

        return parse_company_documents(self.read("empresa_documento"))
