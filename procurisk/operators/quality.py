"""Data-quality checks.  Each returns a small report; the caller decides whether to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.session import work_path

BAD_BID_RULES = [
    "fornecedor_desconhecido",
    "lote_desconhecido",
    "base_divergente",
    "valor_invalido",
    "ganhadora_nula",
]


def donation_rows_check(donations: DataFrame) -> DataFrame:
    """Per election year: rows, rows without donor ID, IDs with a leading zero, ok flag."""
    doc = F.col("documento_doador")
    g = donations.groupBy("ano").agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.count_if(doc.isNull() | (F.trim(doc) == "")).alias("n_sem_documento"),
        F.count_if(doc.startswith("0")).alias("n_zero_inicial"),
    )
    return g.withColumn("ok", (F.col("n_sem_documento") == 0) & (F.col("n_zero_inicial") > 0))


def check_many_to_one(lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur in more than one lookup row (empty means many-to-one)."""
    nonnull = lookup
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    return nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_linhas")).where(F.col("n_linhas") > 1)


def candidacy_lookup_unique(candidacies: DataFrame) -> DataFrame:
    """(cpf, ano) pairs that occur in more than one candidacy row."""
    return check_many_to_one(candidacies.select("cpf", "ano"), ["cpf", "ano"])


def match_coverage(rows: DataFrame, lookup_keys: DataFrame, on: list[str], example: str, n: int = 5):
    """Matched and unmatched row counts, a status and up to ``n`` smallest unmatched examples.

    Status is ``falha`` if either count is 0, ``aviso`` if some rows are
    unmatched, else ``ok``.  The examples are a distributed top-n; only ``n``
    values reach the single output row.
    """
    keys = lookup_keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    flagged = rows.join(keys, on, "left").withColumn("_hit", F.coalesce("_hit", F.lit(False)))
    counts = flagged.agg(
        F.count_if(F.col("_hit")).alias("n_casados"), F.count_if(~F.col("_hit")).alias("n_sem_par")
    ).withColumn("_one", F.lit(1))
    examples = (
        flagged.where(~F.col("_hit") & F.col(example).isNotNull())
        .select(example)
        .distinct()
        .orderBy(example)
        .limit(n)
        .agg(F.array_sort(F.collect_list(example)).alias("exemplos"))
        .withColumn("_one", F.lit(1))
    )
    status = (
        F.when((F.col("n_casados") == 0) | (F.col("n_sem_par") == 0), F.lit("falha"))
        .when(F.col("n_sem_par") > 0, F.lit("aviso"))
        .otherwise(F.lit("ok"))
    )
    return counts.join(examples, "_one").select(
        "n_casados", "n_sem_par", status.alias("status"), "exemplos"
    )


def donation_candidate_coverage(donations: DataFrame, candidacies: DataFrame) -> DataFrame:
    """How many donations find their candidate (same CPF and year)."""
    rows = donations.select(F.col("cpf_candidato").alias("cpf"), "ano")
    keys = candidacies.where(F.col("cpf").isNotNull()).select("cpf", "ano")
    return match_coverage(rows, keys, ["cpf", "ano"], "cpf").withColumnRenamed("exemplos", "exemplos")


def flag_bad_bids(bids: DataFrame, lots: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every bid row with ``motivo``: the first broken rule, or null when clean.

    Rules in order: unknown supplier, unknown lot, base differs from the lot's,
    value null or not positive, winner flag null.
    """
    sup = suppliers.select("id_fornecedor").distinct().withColumn("_sup", F.lit(True))
    lot = lots.select("id_lote", F.col("id_base").alias("_lot_base"))
    j = bids.join(sup, "id_fornecedor", "left").join(lot, "id_lote", "left")
    motivo = (
        F.when(F.col("id_fornecedor").isNull() | F.col("_sup").isNull(), F.lit(BAD_BID_RULES[0]))
        .when(F.col("_lot_base").isNull(), F.lit(BAD_BID_RULES[1]))
        .when(F.col("id_base") != F.col("_lot_base"), F.lit(BAD_BID_RULES[2]))
        .when(F.col("valor").isNull() | (F.col("valor") <= 0), F.lit(BAD_BID_RULES[3]))
        .when(F.col("proposta_ganhadora").isNull(), F.lit(BAD_BID_RULES[4]))
    )
    return j.withColumn("motivo", motivo).drop("_sup", "_lot_base")


def bid_table_validation(
    spark: SparkSession, bids: DataFrame, lots: DataFrame, suppliers: DataFrame, output: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write bids apart as clean and set aside; return (set aside, clean, rows per broken rule).

    One pass writes ``<output>/propostas``, parted by ``limpa``, and the counts
    go to ``<output>/contagens``.  Rows set aside carry ``motivo``.
    """
    out = (output or work_path(spark, "propostas-validadas")).rstrip("/")
    flagged = flag_bad_bids(bids, lots, suppliers).withColumn("limpa", F.col("motivo").isNull())
    flagged.write.partitionBy("limpa").parquet(f"{out}/propostas")
    stored = spark.read.schema(flagged.schema).parquet(f"{out}/propostas")
    rule_counts(stored).write.parquet(f"{out}/contagens")
    return (
        stored.where(~F.col("limpa")).drop("limpa"),
        stored.where("limpa").select(*bids.columns),
        spark.read.parquet(f"{out}/contagens"),
    )


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Rows per broken rule (``motivo``), for the quarantine report."""
    return flagged.where(F.col("motivo").isNotNull()).groupBy("motivo").agg(
        F.count(F.lit(1)).alias("n_linhas")
    )
