"""Public money that reaches companies while they are sanctioned or on a watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurisk.functions.taxids import digits_only
from procurisk.operators.cleaning import supplier_document_normalize
from procurisk.operators.features import valid

_OPEN = "9999-12-31"


def barred_periods(sanctions: DataFrame) -> DataFrame:
    """(documento, inicio, fim, n_listas): when each company was barred, sanctions merged.

    Sanctions that overlap, or follow one another by a day, form one period; ``fim``
    is null if it is open-ended.  A sanction without a start, or that ends before it
    starts, doesn't count.  Sanctions collected again are dropped before the window,
    so it holds a company's distinct sanctions only.
    """
    spans = (
        sanctions.where("tipo_documento = 'J' and inicio_punicao is not null")
        .select(
            "documento",
            "base_origem",
            F.col("inicio_punicao").alias("inicio"),
            F.coalesce("fim_punicao", F.lit(_OPEN).cast("date")).alias("fim"),
        )
        .where("inicio <= fim")
        .distinct()
    )
    order = Window.partitionBy("documento").orderBy("inicio", "fim")
    reached = F.max("fim").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # A day's distance is asked for, not added to an end that may be the last date there is.
    apart = F.coalesce(F.date_diff("inicio", reached) > 1, F.lit(True))
    numbered = spans.withColumn("_new", apart.cast("int")).withColumn("_period", F.sum("_new").over(order))
    periods = numbered.groupBy("documento", "_period").agg(
        F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.count_distinct("base_origem").alias("n_listas")
    )
    return periods.select("documento", "inicio", F.nullif("fim", F.lit(_OPEN).cast("date")).alias("fim"), "n_listas")


def company_barred_periods(sanctions: DataFrame, suppliers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Barred periods, with number and value of the contracts signed strictly inside them.

    A company's periods never meet, so a contract falls into one at most.
    Contracts are summed by company and day before they meet the periods.
    """
    periods = barred_periods(sanctions)
    days = (
        contracts.where(valid() & F.col("data").isNotNull())
        .join(suppliers.select("id_fornecedor", "documento"), "id_fornecedor")
        .groupBy("documento", "data")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valor").alias("v"))
    )
    inside = (days["data"] > periods["inicio"]) & F.coalesce(days["data"] < periods["fim"], F.lit(True))
    awarded = (
        periods.join(days, (periods["documento"] == days["documento"]) & inside)
        .groupBy(periods["documento"], "inicio")
        .agg(F.sum("n").alias("n_contratos"), F.sum("v").alias("valor_contratos"))
    )
    return (
        periods.join(awarded, ["documento", "inicio"], "left")
        .select("documento", "inicio", "fim", "n_listas", "n_contratos", "valor_contratos")
        .fillna(0, ["n_contratos", "valor_contratos"])
    )


def payee_payments_under_sanction(commitments: DataFrame, payments: DataFrame, sanctions: DataFrame) -> DataFrame:
    """What each company was promised and paid, and what it was paid while under sanction.

    Spending rows have codigo_favorecido, data_emissao and valor_reais, each entry
    once.  Payees are companies, known by 14 digits.  First and last day of a
    sanction count as under it.
    """
    company = F.col("codigo_favorecido").rlike(r"^\d{14}$")
    cnpj = F.col("codigo_favorecido").alias("cnpj")
    amount = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("valor_reais"), F.lit(0.0)).alias("v")]
    promised = commitments.where(company).groupBy(cnpj).agg(*amount)
    days = payments.where(company).groupBy(cnpj, "data_emissao").agg(*amount)
    periods = barred_periods(sanctions).select(F.col("documento").alias("_d"), "inicio", "fim")
    covered = (F.col("inicio") <= F.col("data_emissao")) & F.coalesce(F.col("data_emissao") <= F.col("fim"), F.lit(True))
    barred = F.col("_d").isNotNull()
    paid = (
        days.join(periods, (F.col("cnpj") == F.col("_d")) & covered, "left")
        .groupBy("cnpj")
        .agg(
            F.sum("n").alias("n_pagamentos"),
            F.sum("v").alias("valor_pago"),
            F.sum(F.when(barred, F.col("n"))).alias("n_pagos_sob_punicao"),
            F.sum(F.when(barred, F.col("v"))).alias("valor_pago_sob_punicao"),
        )
    )
    out = promised.withColumnsRenamed({"n": "n_empenhos", "v": "valor_empenhado"}).join(paid, "cnpj", "full")
    return out.fillna(0, out.columns[1:])


def watchlist_screening(listed: DataFrame, suppliers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Suppliers on watch lists, with the cases against them and what their contracts bring.

    ``listed`` has fonte, parte (tax ID in any punctuation), caso and data_coleta, one
    row per collection.  A supplier registered several times counts as one.
    """
    cases = (
        listed.select("fonte", digits_only("parte").alias("documento"), "caso", "data_coleta")
        .where("documento <> ''")
        .groupBy("documento", "fonte")
        .agg(
            F.count_distinct("caso").alias("n_casos"),
            F.min("data_coleta").alias("primeira_coleta"),
            F.max("data_coleta").alias("ultima_coleta"),
        )
    )
    earned = contracts.where(valid()).groupBy("id_fornecedor").agg(F.count(F.lit(1)).alias("n"), F.sum("valor").alias("v"))
    firms = (
        supplier_document_normalize(suppliers)
        .where(F.col("documento_limpo").isNotNull())
        .join(earned, "id_fornecedor", "left")
        .groupBy(F.col("documento_limpo").alias("documento"))
        .agg(F.sum("n").alias("n_contratos"), F.sum("v").alias("valor_contratos"))
        .fillna(0)
    )
    return cases.join(firms, "documento")
