"""Streaming and incremental-load jobs over the loaded tables.

Each job treats a table's Parquet files as the arriving input, runs its
stream until nothing is left (``availableNow``), and returns the result read
back from the sink.  Sinks and checkpoints go to a fresh folder under the
session's checkpoint root, so a job never reads output of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk import schemas
from procurisk.operators.sinks import append_sorted
from procurisk.session import work_path
from procurisk.sources.tables import Tables, stream_path
from procurisk.streaming import streams


def bid_stream_supplier_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of valid bids per supplier, kept by a checkpointed stream."""
    root = work_path(spark, "bid-totals")
    streams.run_bid_totals(spark, stream_path(tables_dir, "proposta"), f"{root}/out", f"{root}/ckpt")
    return streams.read_bid_totals(spark, f"{root}/out")


def benefit_monthly_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly welfare totals per programme, late months included."""
    root = work_path(spark, "benefit-months")
    streams.run_benefit_months(
        spark, stream_path(tables_dir, "beneficios_sociais"), f"{root}/out", f"{root}/ckpt"
    )
    return streams.read_benefit_months(spark, f"{root}/out")


def company_register_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company and partner tables appended as register documents arrive; the company table."""
    root = work_path(spark, "register-stream")
    streams.run_register_tables(
        spark, stream_path(tables_dir, "empresa_documento"), f"{root}/out", f"{root}/ckpt"
    )
    return streams.read_register_table(spark, f"{root}/out", "empresa")


def bid_daily_catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids loaded day by day into a date-partitioned warehouse table."""
    root = work_path(spark, "bid-catch-up")
    streams.run_daily_catch_up(spark, stream_path(tables_dir, "proposta"), f"{root}/out", f"{root}/ckpt")
    return streams.read_warehouse_bids(spark, f"{root}/out")


def bid_warehouse_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bids appended to a typed warehouse table sorted by (base, lot)."""
    bids = Tables(spark, tables_dir).proposta
    out = append_sorted(spark, bids, work_path(spark, "bid-warehouse"), ["id_base", "id_lote"])
    return out.select(*[f.name for f in schemas.PROPOSTA.fields])


def warrant_detail_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed arrest warrants with their detail's number, and which still wait for one."""
    root = work_path(spark, "warrant-matching")
    sources = (stream_path(tables_dir, name) for name in ("coleta", "mandado_detalhe"))
    streams.run_warrant_matching(spark, *sources, f"{root}/out", f"{root}/ckpt")
    return streams.read_matched_warrants(spark, f"{root}/out")


def partner_full_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company partners with full CPFs from the person register, namesakes counted."""
    root = work_path(spark, "partner-ids")
    people = Tables(spark, tables_dir).pessoa
    streams.run_partner_ids(spark, stream_path(tables_dir, "empresa_documento"), people, f"{root}/out", f"{root}/ckpt")
    return spark.read.parquet(f"{root}/out")
