"""Award-pattern jobs over the loaded procurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.operators import awards
from procurisk.sources.tables import Tables


def contract_splitting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases split into small contracts that stay below the tender threshold."""
    return awards.contract_splitting(Tables(spark, tables_dir).contrato)


def winner_rotation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier pairs that take turns winning one buyer's lots."""
    t = Tables(spark, tables_dir)
    return awards.winner_rotation(t.proposta, t.lote)


def donor_contract_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign donors' public contracts before and after the election."""
    t = Tables(spark, tables_dir)
    return awards.donor_contract_return(t.doacao_campanha, t.fornecedor, t.contrato)
