"""Loads of the collected raw feeds: registers, spending files, pages and warrants.

Feeds are collected again and again.  Each load gives the table as it stands after
every collection, whatever the batches: keyed feeds keep the newest rows of a key or,
where known entries are never touched, the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.operators.exports import export_slices
from procurisk.operators.loads import first_per_key, latest_per_key
from procurisk.plans.matrix_jobs import RiskModels
from procurisk.session import work_path
from procurisk.sources import register_loads, spending, warrants
from procurisk.sources.downloads import delimited_records, feed, json_records
from procurisk.sources.files import discover_releases, linked_documents, scan_html_table
from procurisk.sources.tables import Tables, stream_path

# Columns of the aircraft register, in file order.
AIRCRAFT_COLUMNS = [
    "MARCA", "PROPRIETARIO", "OUTROS_PROPRIETARIOS", "SG_UF", "CPF_CNPJ", "NM_OPERADOR", "OUTROS_OPERADORES",
    "UF_OPERADOR", "CPF_CGC", "NR_CERT_MATRICULA", "NR_SERIE", "CD_CATEGORIA", "CD_TIPO", "DS_MODELO",
    "NM_FABRICANTE", "CD_CLS", "NR_PMD", "CD_TIPO_ICAO", "NR_TRIPULACAO_MIN", "NR_PASSAGEIROS_MAX", "NR_ASSENTOS",
    "NR_ANO_FABRICACAO", "DT_VALIDADE_CVA", "DT_VALIDADE_CA", "DT_CANC", "DS_MOTIVO_CANC", "CD_INTERDICAO",
    "CD_MARCA_NAC1", "CD_MARCA_NAC2", "CD_MARCA_NAC3", "CD_MARCA_ESTRANGEIRA", "DS_GRAVAME", "DT_MATRICULA",
]
# Columns of the audit court's list of irregular accounts, in file order.
IRREGULAR_ACCOUNT_COLUMNS = [
    "ficha", "cpf_cnpj", "nome", "uf", "municipio", "processo", "data_julgamento", "deliberacoes",
]
_BARRED = "Nome string, Penalidade string, Prazo_em_anos int, Inicio_cumprimento date, Final_penalidade date"


def _feed(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return feed(Tables(spark, tables_dir).coleta, source)


def aircraft_register_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aircraft register of every collection, owners and operators cleaned."""
    raw = delimited_records(_feed(spark, tables_dir, "aeronaves"), AIRCRAFT_COLUMNS, skip=2)
    return register_loads.aircraft(raw.drop("url"))


def bankruptcies_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bankruptcies and recoveries; a new collection replaces rows of its company and case."""
    fields = "cnpj string, razaoSocial string, processo string, siglaOrgao string, ocorrencia string, data date"
    rows = register_loads.bankruptcies(json_records(_feed(spark, tables_dir, "falencias"), fields))
    return latest_per_key(rows, ["cnpj", "processo"], "data_coleta")


def barred_persons_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons barred from banking; a new collection replaces rows of its case and document."""
    out = json_records(_feed(spark, tables_dir, "quadro_inabilitados"), f"PAS string, CPF string, {_BARRED}", "value")
    ban = json_records(_feed(spark, tables_dir, "quadro_proibidos"), f"PAS string, CPF_CNPJ string, {_BARRED}", "value")
    return latest_per_key(register_loads.barred_persons(out, ban), ["PAS", "CPF_CNPJ"], "data_coleta")


def embargoes_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Environmental embargoes of every collection, 51 text columns and the collection's date."""
    fields = ", ".join(f"{f} string" for f in register_loads.EMBARGO_FIELDS)
    rows = json_records(_feed(spark, tables_dir, "embargos"), fields, "data")
    return register_loads.embargoes(rows, keep=["data_coleta"])


def enforcement_decisions_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money-laundering rulings, one row per party ID, from each page's newest copy."""
    pages = latest_per_key(_feed(spark, tables_dir, "decisoes"), ["url"], "data_coleta")
    return register_loads.enforcement_decisions(pages)


def exposed_persons_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Politically exposed persons of every collection."""
    files = _feed(spark, tables_dir, "pep")
    return register_loads.exposed_persons(delimited_records(files, list(register_loads.EXPOSED_PERSON_HEADERS), skip=1))


def financial_institutions_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banks and insurers by company root and segment, with the last collection that has them."""
    def names(source: str, key: str, name: str, envelope: str | None = None) -> DataFrame:
        rows = json_records(_feed(spark, tables_dir, source), f"{key} string, {name} string", envelope)
        return rows.groupBy(key).agg(F.max_by(name, "data_coleta").alias(name))

    banks = delimited_records(_feed(spark, tables_dir, "bancos"), ["CNPJ", "NOME"], skip=8).withColumn(
        "id_segmento", F.regexp_extract("url", r"[?&]seg=(\d+)", 1)
    )
    insurers = json_records(_feed(spark, tables_dir, "seguradoras"), "entcgc string, mercodigo string", "value")
    rows = register_loads.financial_institutions(
        banks, names("segmentos", "id", "nome"), insurers, names("mercados", "Codigo", "Descricao", "value")
    )
    return latest_per_key(rows, ["cnpj_raiz", "segmento"], "data_coleta")


def headcount_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees per company, one column per year from 2010 to 2018."""
    return RiskModels(spark, tables_dir).headcount


def irregular_accounts_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit-court findings of every collection."""
    raw = delimited_records(_feed(spark, tables_dir, "contas_irregulares"), IRREGULAR_ACCOUNT_COLUMNS, skip=1)
    return register_loads.irregular_accounts(raw).drop("url", "data_coleta")


def market_suspensions_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Securities-market suspensions; a case and person already loaded are left as they are."""
    pages = _feed(spark, tables_dir, "afastamentos")
    day = pages.select(F.col("id_coleta").cast("string").alias("page_id"), "data_coleta")
    rows = scan_html_table(pages, id_col="id_coleta").join(day, "page_id")
    found = register_loads.market_suspensions(rows, keep=["data_coleta"])
    return first_per_key(found, ["numero_processo", "nome"], "data_coleta").drop("data_coleta")


def linked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision documents that suspension pages link to, and which of them are still to be collected."""
    return linked_documents(_feed(spark, tables_dir, "afastamentos"), Tables(spark, tables_dir).coleta, "xl70")


def offence_taxonomy_expand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence sets as one row per alternative: law, article and qualifiers."""
    columns = ["specific_set", "name", "description", "criminal_offense"]
    sets = delimited_records(_feed(spark, tables_dir, "conjuntos_penais"), columns, skip=1)
    return register_loads.offence_taxonomy(sets.select(*columns).distinct(), "specific_set", "criminal_offense")


def release_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest release of each download page and its file's address."""
    return discover_releases(_feed(spark, tables_dir, "lancamentos"))


def spending_daily_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commitments, settlements and payments, loaded by streams that take each entry once."""
    root = work_path(spark, "spending")
    kinds = []
    for kind in spending.SPENDING_LAYOUTS:
        target = f"{root}/{kind}"
        spending.run_collected_catch_up(spark, stream_path(tables_dir, "coleta"), target, f"{target}/checkpoint", kind)
        kinds.append(spending.common_layout(spending.read_entries(spark, target, kind), kind))
    return reduce(lambda a, b: a.unionByName(b), kinds)


def _warrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = json_records(_feed(spark, tables_dir, "mandados"), "id long, numeroProcesso string")
    return warrants.listed_warrants(listings, Tables(spark, tables_dir).mandado_detalhe)


def warrant_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed arrest warrants in 39 columns, with the first and last day that lists them."""
    return _warrants(spark, tables_dir)


def warrant_identity_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warrants whose missing CPF is filled where exactly one registered person fits."""
    born = F.date_format(F.to_date(F.col("data_nascimento").cast("string"), "yyyyMMdd"), "yyyy-MM-dd")
    people = Tables(spark, tables_dir).pessoa.withColumn("data_nascimento", born)
    found = register_loads.resolve_identity(_warrants(spark, tables_dir), people)
    return found.withColumn("metodo_identificacao_cpf", F.col("regra_cpf")).select(*warrants.WARRANT_COLUMNS)


WARRANT_SLICE_LEVELS = ["orgao_expedidor_uf", "orgao_expedidor_municipio", "orgao_expedidor", "tipo_peca"]


def warrant_export_slices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export slices of at most 20,000 warrants by state, city, agency and document type."""
    return register_loads.size_bounded_slices(_warrants(spark, tables_dir), WARRANT_SLICE_LEVELS)


def warrant_export_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warrants written as one delimited file per slice, with the rows that each file holds."""
    target = work_path(spark, "warrant-export")
    slices = export_slices(_warrants(spark, tables_dir), WARRANT_SLICE_LEVELS, "id", target)
    written = spark.read.option("header", "true").option("escape", "\\").csv(target).groupBy("fatia")
    return slices.join(written.agg(F.count(F.lit(1)).alias("linhas_no_arquivo")), "fatia", "left")
