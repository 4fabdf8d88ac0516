"""Company risk: sanctions, political money, amendments and precocity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.operators.partners import ELECTION, candidate_names


def company_sanctioned(sanctions: DataFrame) -> DataFrame:
    """Sanctions against companies (type ``J``), repeated rows kept."""
    return sanctions.where(F.col("tipo_documento") == "J").select(
        F.col("documento").alias("cnpj"), "base_origem", "tipo_punicao", "data_coleta", "orgao_punicao"
    )


def contracts_during_sanction(
    sanctions: DataFrame, suppliers: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Contracts dated strictly inside a sanction of their supplier.

    A contract repeats once per matching sanction row; a null bound never
    matches.  Sanctions meet suppliers first (both small), then contracts by
    supplier id, so the large contract table is scanned once.
    """
    s = sanctions.where(F.col("inicio_punicao").isNotNull() & F.col("fim_punicao").isNotNull())
    sup = s.select("documento", "inicio_punicao", "fim_punicao").join(
        suppliers.select("documento", "id_fornecedor"), "documento"
    )
    c = contracts.where(F.col("data").isNotNull()).select(
        "id_contrato", "id_base", "id_fornecedor", "valor", "data"
    )
    return (
        sup.join(c, "id_fornecedor")
        .where((F.col("inicio_punicao") < F.col("data")) & (F.col("data") < F.col("fim_punicao")))
        .select(
            "id_contrato",
            "id_base",
            F.col("documento").alias("cnpj"),
            F.col("valor").alias("valor_contrato"),
            F.col("data").alias("data_contrato"),
        )
    )


def company_donor(donations: DataFrame) -> DataFrame:
    """Donations with the donor as ``cnpj`` (individual donors not removed)."""
    return donations.select(
        F.col("documento_doador").alias("cnpj"),
        "nome_candidato",
        "cpf_candidato",
        *ELECTION,
        F.col("valor_doacao").alias("valor_doado"),
    )


def company_campaign_vendor(expenses: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Campaign expenses with the vendor as ``cnpj`` and the candidate's name."""
    return expenses.join(candidate_names(candidacies), "cpf_candidato", "left").select(
        F.col("documento_fornecedor").alias("cnpj"),
        "nome_candidato",
        "cpf_candidato",
        *ELECTION,
        "valor_despesa",
    )


def _valid_nonzero(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("id_avoid") == 0) & F.col("valor").isNotNull() & (F.col("valor") != 0)
    )


def amendment_inflation(
    contracts: DataFrame,
    amendments: DataFrame,
    suppliers: DataFrame,
    buyers: DataFrame,
    min_ratio: float = 1.5,
) -> DataFrame:
    """Buyer-supplier pairs whose amendments exceed ``min_ratio`` times their contracts.

    Both totals use valid, non-null, non-zero rows; amendments attach through
    the distinct contract keys of any validity.  Amendments are summed per
    contract before meeting the contract table.
    """
    key = ["id_base", "id_entidade", "id_fornecedor"]
    ctot = _valid_nonzero(contracts).groupBy(*key).agg(
        F.sum("valor").alias("valor_total_contratos"), F.count(F.lit(1)).alias("n_contratos")
    )
    per_contract = _valid_nonzero(amendments).groupBy("id_contrato", "id_base").agg(
        F.sum("valor").alias("v"), F.count(F.lit(1)).alias("n")
    )
    ckeys = contracts.select("id_contrato", *key).distinct()
    atot = (
        per_contract.join(ckeys, ["id_contrato", "id_base"])
        .groupBy(*key)
        .agg(F.sum("v").alias("valor_total_aditivos"), F.sum("n").alias("n_aditivos"))
    )
    both = ctot.join(atot, key).withColumn(
        "significancia_aditivos", F.try_divide(F.col("valor_total_aditivos"), F.col("valor_total_contratos"))
    )
    kept = both.where(F.col("significancia_aditivos") > min_ratio)
    sup = suppliers.select("id_fornecedor", F.col("documento").alias("cnpj"))
    buy = F.broadcast(
        buyers.select("id_entidade", "id_base", F.col("nome").alias("nome_entidade"))
    )
    return kept.join(sup, "id_fornecedor").join(buy, ["id_entidade", "id_base"]).select(
        "id_base",
        "id_entidade",
        "nome_entidade",
        "cnpj",
        "significancia_aditivos",
        F.col("n_aditivos").cast("long"),
        "valor_total_aditivos",
        "valor_total_contratos",
    )


def company_precocity(
    bids: DataFrame, contracts: DataFrame, suppliers: DataFrame, founding: DataFrame
) -> DataFrame:
    """Days from a supplier's founding to its first valid bid and first valid contract.

    ``founding`` holds (cnpj, data_constituicao) from the company register.
    Keys are every (base, supplier) with any bid or contract and a supplier row.
    """
    key = ["id_base", "id_fornecedor"]

    def firsts(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("id_fornecedor").isNotNull()).groupBy(*key).agg(
            F.min(F.when(F.col("id_avoid") == 0, F.col("data"))).alias(name)
        )

    b = firsts(bids, "data_primeira_proposta")
    c = firsts(contracts, "data_primeiro_contrato")
    keyed = b.join(c, key, "full")
    sup = suppliers.select("id_fornecedor", F.col("documento").alias("cnpj"))
    found = founding.groupBy("cnpj").agg(F.min("data_constituicao").alias("data_constituicao"))
    out = keyed.join(sup, "id_fornecedor").join(found, "cnpj", "left")
    return out.select(
        "id_base",
        "id_fornecedor",
        "cnpj",
        "data_primeira_proposta",
        "data_primeiro_contrato",
        "data_constituicao",
        F.datediff("data_primeira_proposta", "data_constituicao").alias("dias_ate_proposta"),
        F.datediff("data_primeiro_contrato", "data_constituicao").alias("dias_ate_contrato"),
    )
