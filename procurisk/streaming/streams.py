"""Streams over appended files: running totals, monthly series, register tables,
warrants matched with their details, and a day-by-day warehouse load.

Replay safety.  ``foreachBatch`` may run a micro-batch again after a failure.
Each sink below writes what a batch produced under a folder named by its
batch id and overwrites that folder, so a replay replaces its own output and
never adds to it.  The readers then combine the per-batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from procurisk import schemas
from procurisk.operators.features import valid
from procurisk.sources.registers import parse_company_documents, parse_partners, partners_with_people

BATCH = "lote_carga"
"""Partition column holding the micro-batch id in per-batch sinks."""


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder, file or glob) as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Overwrite this batch's own partition of the table at ``path``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _run(query_writer, checkpoint: str):
    """Start with ``availableNow`` (consume what exists, then stop) and wait."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- bid totals

BID_TOTAL_KEY = ["id_base", "id_fornecedor"]


def bid_totals_updates(bids: DataFrame) -> DataFrame:
    """Streaming aggregate of valid bids per (base, supplier); a null supplier is a group."""
    won = F.col("proposta_ganhadora") == F.lit(True)
    return bids.where(valid()).groupBy(*BID_TOTAL_KEY).agg(
        F.count(F.lit(1)).alias("n_propostas"),
        F.coalesce(F.sum("valor"), F.lit(0.0)).alias("valor_total"),
        F.count_if(won).alias("n_ganhadoras"),
        F.max("data").alias("data_ultima"),
    )


def run_bid_totals(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Consume the bid files under ``source`` and record changed totals per batch.

    The totals live in the stream's state store (checkpointed); each batch
    writes only the keys it changed, in update mode.
    """
    updates = bid_totals_updates(file_stream(spark, source, schemas.PROPOSTA, max_files))
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _write_batch(df, batch_id, target)
    )
    return _run(writer, checkpoint)


def read_bid_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: for each key, the row of the latest batch that changed it."""
    rows = spark.read.parquet(target)
    cols = ["n_propostas", "valor_total", "n_ganhadoras", "data_ultima"]
    latest = rows.groupBy(*BID_TOTAL_KEY).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("t"))
    return latest.select(
        F.col("id_base").cast("int"),
        F.col("id_fornecedor").cast("long"),
        *[F.col(f"t.{c}").alias(c) for c in cols],
    )


# ------------------------------------------------------- monthly benefit totals

MONTH_KEY = ["id_tipo_beneficio", "ano_referencia", "mes_referencia"]


def run_benefit_months(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
):
    """Consume payment files; keep per-month payments, amounts and distinct recipients.

    Two streams share the source.  One writes per-batch partial counts and
    sums; the other deduplicates (month, NIS) in its state store, so each
    recipient of a month is emitted once, whatever batch brings it.  A late
    month simply adds another partial for that month.
    """
    pays = file_stream(spark, source, schemas.TABLES["beneficios_sociais"], max_files)
    totals = pays.select(*MONTH_KEY, "valor_parcela")

    def partial_totals(df: DataFrame, batch_id: int) -> None:
        agg = df.groupBy(*MONTH_KEY).agg(
            F.count(F.lit(1)).alias("n_pagamentos"),
            F.lit(0).cast("long").alias("n_beneficiarios"),
            F.sum("valor_parcela").alias("valor_total"),
        )
        _write_batch(agg, batch_id, f"{target}/pagamentos")

    def partial_people(df: DataFrame, batch_id: int) -> None:
        agg = df.groupBy(*MONTH_KEY).agg(
            F.lit(0).cast("long").alias("n_pagamentos"),
            F.count(F.lit(1)).alias("n_beneficiarios"),
            F.lit(None).cast("double").alias("valor_total"),
        )
        _write_batch(agg, batch_id, f"{target}/beneficiarios")

    _run(totals.writeStream.foreachBatch(partial_totals), f"{checkpoint}/pagamentos")
    people = pays.where(F.col("nis_beneficiario").isNotNull()).select(*MONTH_KEY, "nis_beneficiario")
    _run(
        people.dropDuplicates([*MONTH_KEY, "nis_beneficiario"]).writeStream.foreachBatch(partial_people),
        f"{checkpoint}/beneficiarios",
    )


def read_benefit_months(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly totals: the per-batch partials of both streams summed per month."""
    parts = spark.read.parquet(f"{target}/pagamentos").unionByName(
        spark.read.parquet(f"{target}/beneficiarios")
    )
    return parts.groupBy(*MONTH_KEY).agg(
        F.sum("n_pagamentos").cast("long").alias("n_pagamentos"),
        F.sum("n_beneficiarios").cast("long").alias("n_beneficiarios"),
        F.sum("valor_total").alias("valor_total"),
    ).where(F.col("n_pagamentos") > 0)


# ------------------------------------------------------------ register tables

COMPANY_COLUMNS = ["cnpj", "razao_social", "uf", "capital_social", "recebido_em"]


def run_register_tables(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
):
    """Append parsed companies and their partners as register documents arrive.

    Each table is a Parquet file sink, whose commit log makes every file of
    input land exactly once, across stops and restarts.  Rows are never
    revised: a re-sent company appends a new row.
    """
    raw = file_stream(spark, source, schemas.TABLES["empresa_documento"], max_files)
    companies = parse_company_documents(raw).select(*COMPANY_COLUMNS)
    partners = parse_partners(raw).drop("data_entrada_texto")
    _run(companies.writeStream.format("parquet").option("path", f"{target}/empresa"), f"{checkpoint}/empresa")
    _run(partners.writeStream.format("parquet").option("path", f"{target}/socio"), f"{checkpoint}/socio")


def read_register_table(spark: SparkSession, target: str, name: str = "empresa") -> DataFrame:
    """A register table written by :func:`run_register_tables` (``empresa`` or ``socio``)."""
    return spark.read.parquet(f"{target}/{name}")


# -------------------------------------------------------- daily warehouse load

BID_COLUMNS = [f.name for f in schemas.PROPOSTA.fields]


def first_day_rows(batch: DataFrame, key: str = "id_proposta", day: str = "data") -> DataFrame:
    """Rows of a multi-day batch that day-by-day loading would insert from it.

    Loading days in ascending order, a key's first day inserts all its rows
    of that day and later days find the key present.  A null key never
    matches, so it always inserts.
    """
    first = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(day).alias("_first"))
    keyed = batch.join(first, key, "left")
    return keyed.where(F.col(key).isNull() | (F.col(day) == F.col("_first"))).select(*batch.columns)


def load_new_bids(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Insert the batch's bids whose id is not yet in the target, by day.

    The target holds one folder per batch, partitioned by ``data`` inside;
    keys already loaded by *earlier* batches are skipped, so a replay
    rewrites the same rows in its own folder.
    """
    rows = first_day_rows(batch.select(*BID_COLUMNS))
    target_schema = StructType([*schemas.PROPOSTA.fields, StructField(BATCH, LongType())])
    try:
        loaded = spark.read.schema(target_schema).parquet(target)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        loaded = None
    if loaded is not None:
        earlier = loaded.where(F.col(BATCH) < batch_id).select("id_proposta").distinct()
        rows = rows.join(earlier, "id_proposta", "left_anti")
    # Each batch owns the folder <target>/lote_carga=<id>, partitioned by day
    # inside; overwriting that folder replaces only this batch's own rows.
    rows.hint("rebalance", "data").write.mode("overwrite").partitionBy("data").parquet(f"{target}/{BATCH}={batch_id}")


def run_daily_catch_up(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
):
    """Load every bid file not yet loaded, then stop.

    Bids are inserted day by day, only when their id is not yet in the
    warehouse; rows repeated within one day all insert.  Within a micro-batch
    the days apply in ascending order; micro-batches apply in arrival order.
    """
    bids = file_stream(spark, source, schemas.PROPOSTA, max_files)
    writer = bids.writeStream.foreachBatch(lambda df, batch_id: load_new_bids(spark, df, batch_id, target))
    return _run(writer, checkpoint)


def read_warehouse_bids(spark: SparkSession, target: str) -> DataFrame:
    """The loaded bids with their declared types, batch tags dropped."""
    return spark.read.schema(schemas.PROPOSTA).parquet(target).select(*BID_COLUMNS)


# --------------------------------------------------- warrants and their details

def warrant_arrivals(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Two streams as one: an entry per listed warrant and day, an entry per detail record.

    ``listings`` are collected files (JSON arrays of entries with an id), ``details``
    detail records by warrant.
    """
    entry = F.explode(F.from_json("conteudo", "array<struct<id: long>>")).alias("e")
    listed = listings.where("fonte = 'mandados'").select("data_coleta", entry).select(
        F.col("e.id").alias("id_mandado"),
        F.col("data_coleta").alias("data_lista"),
        F.lit(None).cast("string").alias("numero_peca"),
        F.lit(False).alias("tem_detalhe"),
    )
    detailed = details.select(
        "id_mandado",
        F.lit(None).cast("date").alias("data_lista"),
        F.get_json_object("dados", "$.numeroPeca").alias("numero_peca"),
        F.lit(True).alias("tem_detalhe"),
    )
    return listed.unionByName(detailed).where(F.col("id_mandado").isNotNull())


def match_warrants(arrivals: DataFrame) -> DataFrame:
    """What is known of each warrant so far; its state waits for whatever comes later."""
    return arrivals.groupBy("id_mandado").agg(
        F.min("data_lista").alias("primeira_lista"),
        F.max("data_lista").alias("ultima_lista"),
        F.size(F.collect_set("data_lista")).cast("long").alias("n_listas"),
        F.max("tem_detalhe").alias("tem_detalhe"),
        F.max("numero_peca").alias("numero_peca"),
    )


def run_warrant_matching(
    spark: SparkSession, listings: str, details: str, target: str, checkpoint: str, max_files: int | None = None
):
    """Match the listings and details that have arrived since the last run, then stop.

    A listed warrant stays in the state store until its detail arrives, and a
    detail until its warrant is listed, in whatever batch that is.
    """
    arrivals = warrant_arrivals(
        file_stream(spark, listings, schemas.TABLES["coleta"], max_files),
        file_stream(spark, details, schemas.TABLES["mandado_detalhe"], max_files),
    )
    writer = match_warrants(arrivals).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _write_batch(df, batch_id, target)
    )
    return _run(writer, checkpoint)


def read_matched_warrants(spark: SparkSession, target: str) -> DataFrame:
    """Every listed warrant, with its detail's number or the mark that it waits for one."""
    known = ["primeira_lista", "ultima_lista", "n_listas", "tem_detalhe", "numero_peca"]
    latest = spark.read.parquet(target).groupBy("id_mandado").agg(F.max_by(F.struct(*known), F.col(BATCH)).alias("w"))
    return latest.where(F.col("w.primeira_lista").isNotNull()).select(
        "id_mandado", "w.primeira_lista", "w.ultima_lista", "w.n_listas",
        (~F.col("w.tem_detalhe")).alias("aguarda_detalhe"), "w.numero_peca",
    )


# ------------------------------------------------------- partners with full IDs


def run_partner_ids(
    spark: SparkSession, source: str, people: DataFrame, target: str, checkpoint: str, max_files: int | None = None
):
    """Append the partners of arriving company documents, with full CPFs where ``people`` has them.

    Each batch meets the person register as it stands then; rows already written
    are never revised.
    """
    raw = file_stream(spark, source, schemas.TABLES["empresa_documento"], max_files)
    found = partners_with_people(parse_partners(raw), people).select(
        "cnpj", "documento_socio", "nome_socio", "n_pessoas", "recebido_em"
    )
    return _run(found.writeStream.format("parquet").option("path", target), checkpoint)
