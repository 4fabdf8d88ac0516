"""Federal spending: daily commitment, settlement and payment files.

Each day's ZIP holds ``<yyyyMMdd>_Despesas_<Kind>.csv`` (semicolon, Latin-1).
Columns are taken by position, because headers change spelling between
releases; the layouts below name them.  A daily catch-up stream lists new
archives, unpacks them on the executors and inserts only entries whose key is
not yet loaded, so a restart or a replayed batch loads nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk import schemas
from procurisk.operators.cleaning import parse_amounts, parse_dates
from procurisk.operators.loads import first_per_key, insert_missing
from procurisk.session import work_path
from procurisk.sources.downloads import delimited_records, feed
from procurisk.sources.raw_lines import archive_lines, placed_records

# Column names of the commitment file, in file order.
COMMITMENT_COLUMNS = [
    "id_empenho", "codigo_empenho", "codigo_empenho_resumido", "data_emissao", "codigo_tipo_documento",
    "tipo_documento", "tipo_empenho", "especie_empenho", "codigo_orgao_superior", "orgao_superior",
    "codigo_orgao", "orgao", "codigo_unidade_gestora", "unidade_gestora", "codigo_gestao", "gestao",
    "codigo_favorecido", "favorecido", "observacao", "codigo_esfera_orcamentaria", "esfera_orcamentaria",
    "codigo_tipo_credito", "tipo_credito", "codigo_grupo_fonte_recurso", "grupo_fonte_recurso",
    "codigo_fonte_recurso", "fonte_recurso", "codigo_unidade_orcamentaria", "unidade_orcamentaria",
    "codigo_funcao", "funcao", "codigo_subfuncao", "subfuncao", "codigo_programa", "programa",
    "codigo_acao", "acao", "linguagem_cidada", "codigo_subtitulo_localizador", "subtitulo_localizador",
    "codigo_plano_orcamentario", "plano_orcamentario", "codigo_programa_governo", "nome_programa_governo",
    "autor_emenda", "codigo_categoria_de_despesa", "categoria_de_despesa", "codigo_grupo_de_despesa",
    "grupo_de_despesa", "codigo_modalidade_de_aplicacao", "modalidade_de_aplicacao",
    "codigo_elemento_de_despesa", "elemento_de_despesa", "processo", "modalidade_de_licitacao", "inciso",
    "amparo", "referencia_de_dispensa_ou_inexigibilidade", "codigo_convenio",
    "contrato_de_repasse_termo_de_parceria_outros", "valor_original_do_empenho",
    "valor_do_empenho_convertido_pra_real", "valor_utilizado_na_conversao",
]

# Column names of the settlement file, in file order.
SETTLEMENT_COLUMNS = [
    "codigo_liquidacao", "codigo_liquidacao_resumido", "data_emissao", "codigo_tipo_documento",
    "tipo_documento", "codigo_orgao_superior", "orgao_superior", "codigo_orgao", "orgao",
    "codigo_unidade_gestora", "unidade_gestora", "codigo_gestao", "gestao", "codigo_favorecido",
    "favorecido", "observacao", "codigo_categoria_de_despesa", "categoria_de_despesa",
    "codigo_grupo_de_despesa", "grupo_de_despesa", "codigo_modalidade_de_aplicacao",
    "modalidade_de_aplicacao", "codigo_elemento_de_despesa", "elemento_de_despesa",
    "codigo_plano_orcamentario", "plano_orcamentario", "codigo_programa_governo", "nome_programa_governo",
]

# Column names of the payment file, in file order.
PAYMENT_COLUMNS = [
    "codigo_pagamento", "codigo_pagamento_resumido", "data_emissao", "codigo_tipo_documento",
    "tipo_documento", "tipo_ob", "extraorçamentario", "codigo_orgao_superior", "orgao_superior",
    "codigo_orgao", "orgao", "codigo_unidade_gestora", "unidade_gestora", "codigo_gestao", "gestao",
    "codigo_favorecido", "favorecido", "observacao", "processo", "codigo_categoria_de_despesa",
    "categoria_de_despesa", "codigo_grupo_de_despesa", "grupo_de_despesa", "codigo_modalidade_de_aplicacao",
    "modalidade_de_aplicacao", "codigo_elemento_de_despesa", "elemento_de_despesa",
    "codigo_plano_orcamentario", "plano_orcamentario", "codigo_programa_governo", "nome_programa_governo",
    "valor_original_do_pagamento", "valor_do_pagamento_convertido_pra_real", "valor_utilizado_na_conversao",
]

# kind -> (member name suffix, columns, amount columns, load key)
SPENDING_LAYOUTS = {
    "empenho": (
        "Despesas_Empenho.csv",
        COMMITMENT_COLUMNS,
        ["valor_original_do_empenho", "valor_do_empenho_convertido_pra_real", "valor_utilizado_na_conversao"],
        "id_empenho",
    ),
    "liquidacao": ("Despesas_Liquidacao.csv", SETTLEMENT_COLUMNS, [], "codigo_liquidacao"),
    "pagamento": (
        "Despesas_Pagamento.csv",
        PAYMENT_COLUMNS,
        ["valor_original_do_pagamento", "valor_do_pagamento_convertido_pra_real", "valor_utilizado_na_conversao"],
        "codigo_pagamento",
    ),
}

BATCH, PART = "lote_carga", "parte"
PARTS = 64
"""Parts of the key index, by the key's hash."""

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
"""The fixed schema of Spark's ``binaryFile`` source; only ``path`` is ever read."""


def spending_rows(raw: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of one kind: the issue date parsed strictly, amounts from decimal-comma text.

    Columns ``keep`` of ``raw`` follow those of the layout.
    """
    _, columns, amounts, _ = SPENDING_LAYOUTS[kind]
    rows = parse_dates(raw.select(*columns, *(keep or [])), ["data_emissao"], "dd/MM/yyyy", strict=True)
    return parse_amounts(rows, amounts)


COMMON_COLUMNS = [
    "data_emissao", "codigo_orgao_superior", "orgao_superior", "codigo_orgao", "orgao", "codigo_unidade_gestora",
    "unidade_gestora", "codigo_gestao", "gestao", "codigo_favorecido", "favorecido", "observacao",
]
"""What commitments, settlements and payments have in common."""


def common_layout(rows: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of any kind as (tipo, codigo, common columns, original value, value in reais).

    Settlements carry no values of their own, so theirs are null.  Columns ``keep``
    of ``rows`` follow.
    """
    _, _, amounts, key = SPENDING_LAYOUTS[kind]
    original, reais = [F.col(c) for c in amounts[:2]] or [F.lit(None).cast("double")] * 2
    return rows.select(
        F.lit(kind).alias("tipo"), F.col(key).alias("codigo"), *COMMON_COLUMNS,
        original.alias("valor_original"), reais.alias("valor_reais"), *(keep or []),
    )


def first_versions(downloads: DataFrame, kind: str) -> DataFrame:
    """Every entry of one kind in ``common_layout``, as the first line of the first file has it.

    One aggregate over all collected files, without a stored table; an entry counts once
    even where its first file repeats it.
    """
    _, columns, _, key = SPENDING_LAYOUTS[kind]
    lines = delimited_records(feed(downloads, kind), columns, place="_line_no")
    rows = common_layout(spending_rows(lines, kind, keep=["data_coleta", "_line_no"]), kind, keep=["data_coleta", "_line_no"])
    values = [c for c in rows.columns if c not in ("data_coleta", "_line_no", "codigo")]
    first = rows.groupBy("codigo").agg(F.min_by(F.struct(*values), F.struct("data_coleta", "_line_no")).alias("r"))
    return first.select("codigo", "r.*")


def _earlier_keys(spark: SparkSession, index: str, key: str, batch_id: int, parts: list[int]) -> DataFrame:
    """(part, key) of all entries that earlier batches loaded, read from ``parts`` of the index only."""
    schema = f"{key} string, {BATCH} long, {PART} int"
    try:
        found = spark.read.schema(schema).parquet(index)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], schema)
    return found.where((F.col(BATCH) < batch_id) & F.col(PART).isin(parts)).select(PART, key)


def load_entries(raw: DataFrame, order: str, batch_id: int, kind: str, target: str) -> None:
    """Insert a batch's entries that no earlier batch loaded.

    Within the batch, an entry is taken from the file that comes first by ``order``.
    Entries lie under ``lancamentos``, and ``chaves`` holds their keys alone, by
    hash: a batch is compared with the parts that its own keys fall into and never
    reads loaded entries.  Both are written to folders of the batch, keys last, so
    a batch that is run again replaces what it left.
    """
    spark = raw.sparkSession
    key = SPENDING_LAYOUTS[kind][3]
    rows = first_per_key(spending_rows(raw, kind, keep=[order]), [key], order).drop(order)
    rows = rows.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")).checkpoint()
    parts = [r[0] for r in rows.select(PART).distinct().collect()]
    loaded = _earlier_keys(spark, f"{target}/chaves", key, batch_id, parts)
    entries = f"{target}/lancamentos/{BATCH}={batch_id}"
    insert_missing(loaded, rows, [PART, key]).write.mode("overwrite").parquet(entries)
    (
        spark.read.schema(f"{key} string, {PART} int").parquet(entries)
        .where(F.col(key).isNotNull())
        .distinct()
        .repartition(PART)
        .write.mode("overwrite")
        .partitionBy(PART)
        .parquet(f"{target}/chaves/{BATCH}={batch_id}")
    )


def read_entries(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """All entries of one kind loaded so far."""
    _, columns, amounts, _ = SPENDING_LAYOUTS[kind]
    types = {"data_emissao": "date", **dict.fromkeys(amounts, "double")}
    schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
    return spark.read.schema(schema).parquet(f"{target}/lancamentos").select(*columns)


def _load_all(arrivals: DataFrame, load, checkpoint: str):
    q = (
        arrivals.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def run_spending_catch_up(spark: SparkSession, landing: str, target: str, checkpoint: str, kind: str, max_files: int | None = None):
    """Load every daily archive under ``landing`` not yet loaded, then stop.

    Archives are named by day and arrive in that order.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", "*.zip")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    member, columns, _, _ = SPENDING_LAYOUTS[kind]

    def load(files: DataFrame, batch_id: int) -> None:
        lines = archive_lines(files, work_path(files.sparkSession, "spending-lines"), f"*_{member}")
        load_entries(placed_records(lines, columns), "arquivo", batch_id, kind, target)

    return _load_all(reader.load(landing).select("path"), load, checkpoint)


def run_collected_catch_up(spark: SparkSession, source: str, target: str, checkpoint: str, kind: str, max_files: int | None = None):
    """Load every collected file of ``kind`` not yet loaded, then stop; ``source`` holds ``coleta`` rows."""
    reader = spark.readStream.schema(schemas.TABLES["coleta"]).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def load(files: DataFrame, batch_id: int) -> None:
        load_entries(delimited_records(files, SPENDING_LAYOUTS[kind][1]), "data_coleta", batch_id, kind, target)

    return _load_all(feed(reader.parquet(source), kind), load, checkpoint)
