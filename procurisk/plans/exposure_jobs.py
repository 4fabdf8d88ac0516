"""Jobs on public money that reaches sanctioned or watch-listed companies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.functions.taxids import digits_only, pad_left
from procurisk.operators import exposure
from procurisk.plans.feed_jobs import IRREGULAR_ACCOUNT_COLUMNS
from procurisk.sources import spending
from procurisk.sources.downloads import delimited_records, feed, json_records
from procurisk.sources.tables import Tables


def company_barred_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each company was barred from public contracts, and what it was awarded meanwhile."""
    t = Tables(spark, tables_dir)
    return exposure.company_barred_periods(t.punicao, t.fornecedor, t.contrato)


def payee_payments_under_sanction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal commitments and payments by company, and payments made under a sanction."""
    t = Tables(spark, tables_dir)
    commitments, payments = (spending.first_versions(t.coleta, kind) for kind in ("empenho", "pagamento"))
    return exposure.payee_payments_under_sanction(commitments, payments, t.punicao)


def supplier_watchlist_screening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers on the bankruptcy, embargo, irregular-accounts and barred-persons lists."""
    t = Tables(spark, tables_dir)

    def of(source: str, rows: DataFrame, party: Column | str, case: str) -> DataFrame:
        party = F.col(party) if isinstance(party, str) else party
        return rows.select(F.lit(source).alias("fonte"), party.alias("parte"), F.col(case).alias("caso"), "data_coleta")

    def entries(source: str, party: str, case: str, envelope: str | None = None) -> DataFrame:
        return json_records(feed(t.coleta, source), f"{party} string, {case} string", envelope)

    accounts = delimited_records(feed(t.coleta, "contas_irregulares"), IRREGULAR_ACCOUNT_COLUMNS, skip=1)
    # Bankruptcy records may have lost the leading zeros of a company's ID.
    bankrupt = F.nullif(digits_only("cnpj"), F.lit(""))
    lists = [
        of("falencias", entries("falencias", "cnpj", "processo"), pad_left(bankrupt, 14), "processo"),
        of("embargos", entries("embargos", "CPF_CNPJ_EMBARGADO", "SEQ_TAD", "data"), "CPF_CNPJ_EMBARGADO", "SEQ_TAD"),
        of("contas_irregulares", accounts, "cpf_cnpj", "processo"),
        of("quadro_inabilitados", entries("quadro_inabilitados", "CPF", "PAS", "value"), "CPF", "PAS"),
        of("quadro_proibidos", entries("quadro_proibidos", "CPF_CNPJ", "PAS", "value"), "CPF_CNPJ", "PAS"),
    ]
    return exposure.watchlist_screening(reduce(lambda a, b: a.unionByName(b), lists), t.fornecedor, t.contrato)
