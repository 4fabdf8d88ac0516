"""Patterns in who is awarded what: split purchases, rotating winners, donors' contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurisk.operators.features import valid


def contract_splitting(contracts: DataFrame, threshold: float = 17600, max_gap_days: int = 30) -> DataFrame:
    """Series of small contracts of one buyer and supplier that together reach the tender threshold.

    Valid, dated contracts worth more than 0 and less than ``threshold`` form a
    series while each is dated at most ``max_gap_days`` after the one before.
    Series of two or more contracts that total at least ``threshold`` are kept.
    Contracts are summed per day first, so a pair's window holds one row a day
    however many contracts it has.
    """
    key = ["id_base", "id_entidade", "id_fornecedor"]
    small = contracts.where(valid() & F.col("data").isNotNull() & (F.col("valor") > 0) & (F.col("valor") < threshold))
    days = small.groupBy(*key, "data").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("v"), F.max("valor").alias("m")
    )
    order = Window.partitionBy(*key).orderBy("data")
    gap = F.datediff("data", F.lag("data").over(order))
    starts = days.withColumn("novo", F.when(gap <= max_gap_days, 0).otherwise(1))
    series = starts.withColumn("serie", F.sum("novo").over(order)).groupBy(*key, "serie").agg(
        F.min("data").alias("inicio"),
        F.max("data").alias("fim"),
        F.sum("n").alias("n_contratos"),
        F.sum("v").alias("valor_total"),
        F.max("m").alias("maior_valor"),
    )
    return series.where((F.col("n_contratos") >= 2) & (F.col("valor_total") >= threshold)).drop("serie")


def winner_rotation(bids: DataFrame, lots: DataFrame, min_lots: int = 4) -> DataFrame:
    """Supplier pairs x < y that take turns winning lots of one buyer.

    A supplier wins a lot if any of its valid bids there is marked as winning.
    Dated lots in which both bid and exactly one won count, in order of date
    and lot; ``n_trocas`` is how often the winner differs from the one before
    and ``taxa_troca`` its share of the possible changes (1 for perfect turns).
    Winners meet losers only, so a lot gives about as many pairs as bidders.
    Changes are counted within each month and then between months, so no task
    holds all lots of a pair.
    """
    key = ["id_base", "id_entidade", "id_fornecedor_x", "id_fornecedor_y"]
    place = lots.where(F.col("data").isNotNull()).select("id_lote", "id_base", "id_entidade", "data")
    took_part = (
        bids.where(valid() & F.col("id_fornecedor").isNotNull())
        .groupBy("id_lote", "id_base", "id_fornecedor")
        .agg(F.coalesce(F.bool_or("proposta_ganhadora"), F.lit(False)).alias("ganhou"))
    )
    won = took_part.where("ganhou").select("id_lote", "id_base", F.col("id_fornecedor").alias("g"))
    lost = took_part.where("not ganhou").select("id_lote", "id_base", F.col("id_fornecedor").alias("p"))
    met = won.join(lost, ["id_lote", "id_base"]).join(place, ["id_lote", "id_base"]).select(
        "id_base",
        "id_entidade",
        F.least("g", "p").alias("id_fornecedor_x"),
        F.greatest("g", "p").alias("id_fornecedor_y"),
        (F.col("g") < F.col("p")).alias("x"),
        F.struct("data", "id_lote").alias("ordem"),
        F.trunc("data", "month").alias("mes"),
    )
    in_month = Window.partitionBy(*key, "mes").orderBy("ordem")
    months = (
        met.withColumn("troca", F.col("x") != F.lag("x").over(in_month))
        .groupBy(*key, "mes")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("x").alias("nx"),
            F.count_if("troca").alias("t"),
            F.min_by("x", "ordem").alias("primeiro"),
            F.max_by("x", "ordem").alias("ultimo"),
        )
    )
    by_month = Window.partitionBy(*key).orderBy("mes")
    pairs = (
        months.withColumn("troca", F.col("primeiro") != F.lag("ultimo").over(by_month))
        .groupBy(*key)
        .agg(
            F.sum("n").alias("n_lotes"),
            F.sum("nx").alias("n_vitorias_x"),
            (F.sum("n") - F.sum("nx")).alias("n_vitorias_y"),
            (F.sum("t") + F.count_if("troca")).alias("n_trocas"),
        )
    )
    taking_turns = (F.col("n_lotes") >= min_lots) & (F.col("n_vitorias_x") > 0) & (F.col("n_vitorias_y") > 0)
    return pairs.where(taking_turns).withColumn("taxa_troca", F.try_divide("n_trocas", F.col("n_lotes") - 1))


def donor_contract_return(donations: DataFrame, suppliers: DataFrame, contracts: DataFrame) -> DataFrame:
    """What supplier companies that donated to campaigns earned before and after the election.

    One row per donor and election year.  ``valor_antes`` adds up the valid
    contracts of the election year and the year before, ``valor_depois`` those
    of the two years after, over every supplier record of the company.
    Contracts are summed per company and year before they meet donations.
    """
    firms = suppliers.where(F.length("documento") == 14).select("id_fornecedor", F.col("documento").alias("cnpj"))
    given = (
        donations.withColumnRenamed("documento_doador", "cnpj")
        .join(firms.select("cnpj").distinct(), "cnpj", "left_semi")
        .groupBy("cnpj", "ano")
        .agg(
            F.sum("valor_doacao").alias("valor_doado"),
            F.countDistinct("cpf_candidato").alias("n_candidatos"),
            F.coalesce(F.bool_or("eleito"), F.lit(False)).alias("doou_a_eleito"),
        )
    )
    earned = (
        contracts.where(valid() & F.col("data").isNotNull())
        .groupBy("id_fornecedor", F.year("data").alias("exercicio"))
        .agg(F.sum("valor").alias("v"))
        .join(firms, "id_fornecedor")
        .groupBy("cnpj", "exercicio")
        .agg(F.sum("v").alias("v"))
    )
    since = F.col("exercicio") - F.col("ano")
    zero = F.lit(0.0)
    return (
        given.join(earned, "cnpj", "left")
        .groupBy(*given.columns)
        .agg(
            F.coalesce(F.sum(F.when(since.isin(-1, 0), F.col("v"))), zero).alias("valor_antes"),
            F.coalesce(F.sum(F.when(since.isin(1, 2), F.col("v"))), zero).alias("valor_depois"),
        )
        .withColumn("variacao", F.col("valor_depois") - F.col("valor_antes"))
    )
