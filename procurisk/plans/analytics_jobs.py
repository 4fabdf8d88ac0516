"""Screening, network and model jobs over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.operators import models, networks, screening
from procurisk.sources.tables import Tables

BENCH = [
    "competitor_counts_approx",
    "unit_price_quantiles_approx",
    "bid_price_anomaly_score",
]


def competitor_counts_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct rivals per supplier from unions of per-lot sketches."""
    return screening.competitor_counts_approx(Tables(spark, tables_dir).proposta)


def unit_price_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile unit price per buyer and unit."""
    t = Tables(spark, tables_dir)
    return screening.unit_price_quantiles_approx(t.proposta, t.lote)


def company_link_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of companies sharing a person partner or a phone."""
    return networks.company_link_components(Tables(spark, tables_dir).empresa_documento)


def winning_bid_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win probability of each bid of odd lots, from a model trained on even lots."""
    t = Tables(spark, tables_dir)
    return models.winning_bid_model(t.proposta, t.lote)


def bid_price_anomaly_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust score of how unusual each bid's unit price is within its lot."""
    t = Tables(spark, tables_dir)
    return models.bid_price_anomaly_score(t.proposta, t.lote)
