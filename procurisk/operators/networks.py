"""Company networks: companies joined by a shared person partner or phone.

The graph is kept *bipartite*: an edge links a company to one of its link
attributes (a person partner, a phone), never company to company.  A phone
listed by thousands of firms is one node with thousands of edges instead of
millions of company pairs.  Components come from min-label propagation with
pointer jumping; the label table is checkpointed each round, so lineage stays
short and a lost executor costs at most one round.  Joins by attribute or by
label split the one that holds most companies over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.operators.joins import attach_per_key
from procurisk.sources.registers import as_documents


def company_link_edges(raw: DataFrame) -> DataFrame:
    """Distinct (cnpj, elo) edges from every register document.

    ``elo`` is a struct (tipo, valor, nome): a person partner
    (``identificador_de_socio`` 2) by ID and exact name, or a phone
    (``ddd_telefone_1``, not blank).  Attributes held by one company only
    link nothing and are dropped.
    """
    doc = as_documents(raw)
    people = (
        doc.select("cnpj", F.explode("doc.qsa").alias("p"))
        .where(
            (F.col("p.identificador_de_socio") == 2)
            & F.col("p.cnpj_cpf_do_socio").isNotNull()
            & F.col("p.nome_socio").isNotNull()
        )
        .select(
            "cnpj",
            F.struct(
                F.lit("socio").alias("tipo"),
                F.col("p.cnpj_cpf_do_socio").alias("valor"),
                F.col("p.nome_socio").alias("nome"),
            ).alias("elo"),
        )
    )
    phone = F.col("doc.ddd_telefone_1")
    phones = doc.where(phone.isNotNull() & (phone != "")).select(
        "cnpj",
        F.struct(
            F.lit("telefone").alias("tipo"), phone.alias("valor"), F.lit(None).cast("string").alias("nome")
        ).alias("elo"),
    )
    edges = people.unionByName(phones).distinct()
    shared = edges.groupBy("elo").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return attach_per_key(edges, shared.select("elo"), "elo", "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """(cnpj, componente): the smallest cnpj reachable through shared attributes.

    Each round gives every attribute the smallest label of its companies and
    every company the smallest label of its attributes, then jumps each label
    to its own label.  Rounds stop when no label changes.
    """
    edges = edges.checkpoint()
    label = edges.select("cnpj").distinct().withColumn("componente", F.col("cnpj")).checkpoint()
    while True:
        at_elo = edges.join(label, "cnpj").groupBy("elo").agg(F.min("componente").alias("m"))
        offered = attach_per_key(edges, at_elo, "elo").groupBy("cnpj").agg(F.min("m").alias("m"))
        step = label.join(offered, "cnpj", "left").select(
            "cnpj", F.least("componente", F.coalesce("m", "componente")).alias("componente")
        )
        hop = step.select(F.col("cnpj").alias("componente"), F.col("componente").alias("hop"))
        nxt = attach_per_key(step, hop, "componente").select("cnpj", F.least("componente", "hop").alias("componente"))
        nxt = nxt.checkpoint()
        changed = (
            nxt.join(label.withColumnRenamed("componente", "antes"), "cnpj")
            .where(F.col("componente") != F.col("antes"))
            .limit(1)
            .count()
        )
        label = nxt
        if changed == 0:
            return label


def company_link_components(raw: DataFrame) -> DataFrame:
    """Per linked company: its network's smallest cnpj and the network's size."""
    comp = connected_components(company_link_edges(raw))
    size = comp.groupBy("componente").agg(F.count(F.lit(1)).alias("tamanho"))
    return attach_per_key(comp, size, "componente").select("cnpj", "componente", "tamanho")
