"""Data-quality and cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.operators import cleaning, quality
from procurisk.sources.tables import Tables


def donation_rows_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per election year: donor IDs present and leading zeros preserved."""
    return quality.donation_rows_check(Tables(spark, tables_dir).doacao_campanha)


def candidacy_lookup_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cpf, ano) pairs that would break a many-to-one candidacy lookup."""
    return quality.candidacy_lookup_unique(Tables(spark, tables_dir).candidatura)


def donation_candidate_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many donations find their candidate."""
    t = Tables(spark, tables_dir)
    return quality.donation_candidate_coverage(t.doacao_campanha, t.candidatura)


def bid_table_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid rows set aside for breaking a basic rule, with the first broken rule."""
    t = Tables(spark, tables_dir)
    aside, _, _ = quality.bid_table_validation(spark, t.proposta, t.lote, t.fornecedor)
    return aside.select("id_proposta", "id_lote", "motivo")


def supplier_name_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier names folded for matching."""
    return cleaning.supplier_name_normalize(Tables(spark, tables_dir).fornecedor)


def supplier_document_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier tax IDs cleaned to standard length with person/company type."""
    return cleaning.supplier_document_normalize(Tables(spark, tables_dir).fornecedor)


def supplier_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tax IDs shared by several supplier records."""
    return cleaning.supplier_duplicate_documents(Tables(spark, tables_dir).fornecedor)
