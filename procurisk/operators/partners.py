"""Partner risk: company partners who are politicians, sanctioned, on welfare,
donors or campaign vendors.

People are linked across registers by the *masked key*: characters 4 to 9 of
the CPF (the only digits a masked CPF publishes) plus the exact name.  The
key can link two different people, so results are leads for review, not
findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.functions.taxids import masked_digits

ELECTION = ["ano", "partido", "cargo", "municipio", "uf", "eleito"]
PROGRAMMES = ["bpc", "bolsa_familia", "garantia_safra", "peti", "seguro_defeso"]


def _keyed_partners(partners: DataFrame, person_ids_only: bool = False) -> DataFrame:
    p = partners
    if person_ids_only:
        p = p.where(F.length("documento_socio") == 11)
    return p.withColumn("k", masked_digits("documento_socio"))


def partner_politician(partners: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Companies with a partner who ran for office (masked key, no length filter)."""
    p = _keyed_partners(partners).select("cnpj", "k", F.col("nome_socio").alias("nome"))
    c = candidacies.select(masked_digits("cpf").alias("k"), "nome", "cpf", *ELECTION)
    return p.join(c, ["k", "nome"]).select("cnpj", "cpf", *ELECTION).distinct()


def partner_sanctioned(partners: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Companies with a personally sanctioned partner (type ``F``, masked key)."""
    p = _keyed_partners(partners).select(
        "cnpj", "k", F.col("nome_socio").alias("nome"), F.col("documento_socio").alias("cpf")
    )
    s = sanctions.where(F.col("tipo_documento") == "F").select(
        masked_digits("documento").alias("k"),
        "nome",
        "base_origem",
        "tipo_punicao",
        "data_coleta",
        "orgao_punicao",
    )
    return (
        p.join(s, ["k", "nome"])
        .select("cnpj", "cpf", "base_origem", "tipo_punicao", "data_coleta", "orgao_punicao")
        .distinct()
    )


def partner_beneficiary(partners: DataFrame, benefits: DataFrame) -> DataFrame:
    """Partners (11-character IDs) who receive welfare, with their programmes.

    Payments are first counted per (masked key, name, NIS, programme), so a
    recipient's monthly rows collapse before the join; the programme list
    repeats each programme once per matched payment row, sorted.
    """
    p = (
        _keyed_partners(partners, person_ids_only=True)
        .select(
            "cnpj",
            F.col("documento_socio").alias("cpf_socio_beneficiario"),
            "nome_socio",
            F.col("data_entrada_texto").alias("data_entrada_sociedade"),
            "k",
        )
        .distinct()
    )
    pay = benefits.groupBy(
        masked_digits("cpf_beneficiario_anonimizado").alias("k"),
        F.col("nome_beneficiario").alias("nome_socio"),
        F.col("nis_beneficiario").alias("nis_socio_beneficiario"),
        "id_tipo_beneficio",
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = p.join(pay, ["k", "nome_socio"])
    g = joined.groupBy(
        "cnpj",
        "cpf_socio_beneficiario",
        "nome_socio",
        "nis_socio_beneficiario",
        "data_entrada_sociedade",
    ).agg(
        F.array_sort(F.collect_list(F.struct("id_tipo_beneficio", "n"))).alias("progs"),
        *[
            F.sum(F.when(F.col("id_tipo_beneficio") == prog, F.col("n")).otherwise(F.lit(0)))
            .alias(f"socio_beneficiario_{prog}")
            for prog in PROGRAMMES
        ],
    )
    listed = F.array_join(
        F.flatten(F.transform("progs", lambda e: F.array_repeat(e["id_tipo_beneficio"], e["n"].cast("int")))),
        "; ",
    )
    return g.select(
        "cnpj",
        "cpf_socio_beneficiario",
        "nis_socio_beneficiario",
        "data_entrada_sociedade",
        F.lit(None).cast("string").alias("data_saida_sociedade"),
        "nome_socio",
        listed.alias("beneficio_social"),
        *[F.col(f"socio_beneficiario_{p}").cast("long") for p in PROGRAMMES],
    )


def partner_donor(partners: DataFrame, donations: DataFrame) -> DataFrame:
    """Companies whose partner (11-character ID) donated to a campaign.

    Equal donations collapse into one row, as in the published model.
    """
    p = _keyed_partners(partners, person_ids_only=True).select(
        "cnpj", "k", F.col("nome_socio").alias("nome"), F.col("documento_socio").alias("cpf")
    )
    d = donations.select(
        masked_digits("documento_doador").alias("k"),
        F.col("nome_doador").alias("nome"),
        F.col("valor_doacao").alias("valor_doado"),
        "cpf_candidato",
        "nome_candidato",
        *ELECTION,
    )
    return (
        p.join(d, ["k", "nome"])
        .select("cnpj", "cpf", "valor_doado", "cpf_candidato", "nome_candidato", *ELECTION)
        .distinct()
    )


def candidate_names(candidacies: DataFrame) -> DataFrame:
    """(cpf_candidato, nome_candidato): the greatest name per candidate CPF."""
    return candidacies.where(F.col("cpf").isNotNull()).groupBy(
        F.col("cpf").alias("cpf_candidato")
    ).agg(F.max("nome").alias("nome_candidato"))


def partner_campaign_vendor(
    partners: DataFrame, expenses: DataFrame, candidacies: DataFrame
) -> DataFrame:
    """Companies whose partner was paid by a campaign, matched by the full ID."""
    p = partners.select("cnpj", F.col("documento_socio").alias("cpf"))
    e = expenses.select(
        F.col("documento_fornecedor").alias("cpf"), "valor_despesa", "cpf_candidato", *ELECTION
    ).join(candidate_names(candidacies), "cpf_candidato")
    return (
        p.join(e, "cpf")
        .select("cnpj", "cpf", "valor_despesa", "cpf_candidato", "nome_candidato", *ELECTION)
        .distinct()
    )
