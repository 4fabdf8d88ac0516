"""Jobs over the company register feed and the sanctions and welfare tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.operators import loads
from procurisk.sources import registers
from procurisk.sources.tables import Tables
from procurisk.operators.sinks import write_sorted


def company_register_load_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One typed company row per register document, written sorted by CNPJ."""
    df = registers.parse_company_documents(Tables(spark, tables_dir).empresa_documento)
    return write_sorted(spark, df, ["cnpj"], output, "empresa")


def partner_register_load_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per partner of every register document, written sorted by CNPJ."""
    df = registers.parse_partners(Tables(spark, tables_dir).empresa_documento).drop("data_entrada_texto")
    return write_sorted(spark, df, ["cnpj"], output, "socio")


def company_activity_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (company, activity code), main or secondary."""
    return registers.company_activity_codes(Tables(spark, tables_dir).empresa_documento)


def company_register_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest received document of each company."""
    return registers.latest_company_documents(Tables(spark, tables_dir).empresa_documento)


def sanction_replace_by_key_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Sanction collections folded by date, each replacing its party's rows; new snapshot."""
    from procurisk.operators.sinks import write_snapshot

    df = loads.sanction_replace_by_key(Tables(spark, tables_dir).punicao)
    return write_snapshot(spark, df, output, "punicao_snapshot")


def sanctions_in_force_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties under a sanction on 2023-12-31."""
    return loads.sanctions_in_force(Tables(spark, tables_dir).punicao)


def benefit_history_build_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each recipient's payment history per programme, written as a new snapshot."""
    from procurisk.operators.sinks import write_snapshot

    df = loads.benefit_history(Tables(spark, tables_dir).beneficios_sociais)
    return write_snapshot(spark, df, output, "historico_beneficios")


def benefit_next_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month to fetch per welfare programme."""
    return loads.next_month(Tables(spark, tables_dir).beneficios_sociais)


def contract_load_cursor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next day to load for the contracts table."""
    return loads.next_day(Tables(spark, tables_dir).contrato, "data")
