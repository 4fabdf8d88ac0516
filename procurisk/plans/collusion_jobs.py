"""Collusion jobs over the loaded procurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.operators import collusion, features
from procurisk.sources.registers import company_phones, parse_partners
from procurisk.sources.tables import Tables


def cobid_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of valid bids by different suppliers in lots of 2 to 7 bids."""
    t = Tables(spark, tables_dir)
    return features.cobid_pairs(t.proposta, t.lote)


def cobid_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings and relative wins of every supplier pair in small lots."""
    t = Tables(spark, tables_dir)
    return features.cobid_stats(t.proposta, t.lote)


def collusion_same_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-group suppliers that repeatedly bid against each other."""
    t = Tables(spark, tables_dir)
    return collusion.collusion_same_group(t.proposta, t.lote, t.fornecedor)


def collusion_same_phone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers sharing a registered phone that repeatedly bid against each other."""
    t = Tables(spark, tables_dir)
    return collusion.collusion_same_phone(
        t.proposta, t.lote, t.fornecedor, company_phones(t.empresa_documento)
    )


def collusion_price_difference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose small-lot bids keep the same rounded price difference."""
    t = Tables(spark, tables_dir)
    return collusion.collusion_price_difference(t.proposta, t.lote, t.fornecedor)


def collusion_shared_partner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Big small-lot winners meeting a firm of another group that shares a partner."""
    t = Tables(spark, tables_dir)
    return collusion.collusion_shared_partner(
        t.proposta, t.lote, t.fornecedor, parse_partners(t.empresa_documento)
    )


def collusion_price_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose small-lot bids keep one rounded price ratio across systems."""
    t = Tables(spark, tables_dir)
    return collusion.collusion_price_ratio(t.proposta, t.lote, t.fornecedor)


def collusion_top_loser_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, serial losers and the firms that keep beating them."""
    t = Tables(spark, tables_dir)
    return collusion.collusion_top_loser(t.proposta, t.lote, t.contrato, t.fornecedor)
