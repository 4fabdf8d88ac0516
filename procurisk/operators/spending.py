"""Spending patterns of buyers and win patterns of suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurisk.functions.numbers import sum_or_zero
from procurisk.operators.features import valid
from procurisk.operators.joins import deal


def buyer_concentration(contracts: DataFrame) -> DataFrame:
    """How concentrated each buyer's valid, positive contract spending is.

    ``hhi`` is the Herfindahl-Hirschman index of supplier shares (0 to 1).
    Spending is summed per (buyer, supplier) first; the buyer-level pass then
    sees one row per supplier.
    """
    c = contracts.where(valid() & (F.col("valor") > 0))
    per = c.groupBy("id_base", "id_entidade", "id_fornecedor").agg(F.sum("valor").alias("v"))
    g = per.groupBy("id_base", "id_entidade").agg(
        F.sum("v").alias("valor_total"),
        F.count(F.lit(1)).alias("n_fornecedores"),
        F.sum(F.col("v") * F.col("v")).alias("sq"),
        F.max(F.struct(F.col("v"), (-F.col("id_fornecedor")).alias("neg"))).alias("top"),
    )
    return g.select(
        "id_base",
        "id_entidade",
        "valor_total",
        "n_fornecedores",
        (F.col("sq") / (F.col("valor_total") * F.col("valor_total"))).alias("hhi"),
        (-F.col("top.neg")).alias("maior_fornecedor"),
        (F.col("top.v") / F.col("valor_total")).alias("maior_participacao"),
    )


def buyer_monthly_spend(contracts: DataFrame) -> DataFrame:
    """Monthly count, value and distinct suppliers of each buyer's valid contracts."""
    c = contracts.where(valid() & F.col("data").isNotNull())
    return c.groupBy("id_base", "id_entidade", F.trunc("data", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("n_contratos"),
        sum_or_zero(F.col("valor")).alias("valor_total"),
        F.countDistinct("id_fornecedor").alias("n_fornecedores"),
    )


def single_bidder_top_buyers(lots: DataFrame, top: int = 20, min_lots: int = 20) -> DataFrame:
    """The ``top`` buyers with the highest share of single-bid lots.

    Only buyers with at least ``min_lots`` lots of known bid count qualify.  The
    ranking is a distributed top-k; only ``top`` rows reach the final window.
    """
    g = lots.where(F.col("num_propostas").isNotNull()).groupBy("id_base", "id_entidade").agg(
        F.count(F.lit(1)).alias("n_lotes"), F.count_if(F.col("num_propostas") == 1).alias("n_um_licitante")
    )
    g = g.where(F.col("n_lotes") >= min_lots).withColumn(
        "participacao", F.col("n_um_licitante") / F.col("n_lotes")
    )
    order = [
        F.col("participacao").desc(),
        F.col("n_lotes").desc(),
        F.col("id_base").asc(),
        F.col("id_entidade").asc(),
    ]
    best = g.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"),
        "id_base",
        "id_entidade",
        "n_lotes",
        "n_um_licitante",
        "participacao",
    )


def supplier_yearly_win_rate(bids: DataFrame, lots: DataFrame) -> DataFrame:
    """Per (base, supplier, lot year): lots bid, lots won, value won, win rate."""
    b = bids.where(valid() & F.col("id_fornecedor").isNotNull()).select(
        "id_lote", "id_base", "id_fornecedor", "valor", "proposta_ganhadora"
    )
    lot = lots.where(F.col("data").isNotNull()).select("id_lote", "id_base", F.year("data").alias("ano"))
    won = F.coalesce("proposta_ganhadora", F.lit(False))
    per_lot = (
        deal(b, bids.count(), "id_lote", "id_base")
        .join(lot, ["id_lote", "id_base"])
        .groupBy("id_base", "id_fornecedor", "ano", "id_lote")
        .agg(F.bool_or(won).alias("ganhou"), F.sum(F.when(won, F.col("valor"))).alias("valor"))
    )
    g = per_lot.groupBy("id_base", "id_fornecedor", "ano").agg(
        F.count(F.lit(1)).alias("n_lotes"),
        F.count_if("ganhou").alias("n_lotes_ganhos"),
        sum_or_zero(F.col("valor")).alias("valor_ganho"),
    )
    return g.withColumn("taxa", F.col("n_lotes_ganhos") / F.col("n_lotes"))
