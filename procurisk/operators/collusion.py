"""Collusion detectors over co-bidding in small lots.

Each detector starts from pairs of suppliers that meet in lots with few bids,
where bid rotation and cover bidding are easiest to arrange, and keeps pairs
that also share a company group, a phone, a partner or a fixed price
relation.  Attribute joins run after the pairs are aggregated, so a phone or
group root shared by many firms never multiplies raw bid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurisk.functions.numbers import (
    decimal_share,
    exact_difference,
    exact_ratio,
    ratio,
    sum_or_zero,
)
from procurisk.operators.features import PAIR, cobid_stats, meetings, other_supplier, qualifying_bids, valid
from procurisk.operators.joins import deal

STAT_COLUMNS = [
    "n_lotes_juntos",
    "n_x_ganhou",
    "n_y_ganhou",
    "frequencia_vitorias_x",
    "frequencia_vitorias_y",
    "significancia_vitorias_x",
    "significancia_vitorias_y",
    "valor_total_propostas_x",
    "valor_total_propostas_y",
]


def frequent_pairs(
    bids: DataFrame, lots: DataFrame, max_bids: int = 7, min_lots: int = 2, min_win_rate: float = 0.3
) -> DataFrame:
    """Statistics of the pairs that keep meeting in small lots, one side winning often."""
    return cobid_stats(bids, lots, 2, max_bids).where(
        (F.col("n_lotes_juntos") >= min_lots)
        & (
            (F.col("frequencia_vitorias_x") > min_win_rate)
            | (F.col("frequencia_vitorias_y") > min_win_rate)
        )
    )


def _side(suppliers: DataFrame, side: str) -> DataFrame:
    return suppliers.select(
        F.col("id_fornecedor").alias(f"id_fornecedor_{side}"),
        F.col("documento").alias(f"cnpj_empresa_{side}"),
        F.col("nome").alias(f"nome_empresa_{side}"),
    )


def with_supplier_names(pairs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Attach documento and nome of both sides (inner joins by supplier id)."""
    return pairs.join(_side(suppliers, "x"), "id_fornecedor_x").join(
        _side(suppliers, "y"), "id_fornecedor_y"
    )


def collusion_same_group(
    bids: DataFrame,
    lots: DataFrame,
    suppliers: DataFrame,
    max_bids: int = 7,
    min_lots: int = 2,
    min_win_rate: float = 0.3,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Pairs of distinct CNPJs with the same 8-digit root that keep meeting.

    x's document must have 14 characters; documents are compared as stored.
    ``pairs`` are the :func:`frequent_pairs`, where they are stored already.
    """
    if pairs is None:
        pairs = frequent_pairs(bids, lots, max_bids, min_lots, min_win_rate)
    named = with_supplier_names(pairs, suppliers)
    x, y = F.col("cnpj_empresa_x"), F.col("cnpj_empresa_y")
    same_root = (
        (F.length(x) == 14) & (x != y) & (F.substring(x, 1, 8) == F.substring(y, 1, 8))
    )
    return named.where(same_root).select(
        F.substring(x, 1, 8).alias("grupo_economico"),
        "id_base",
        "cnpj_empresa_x",
        "nome_empresa_x",
        "cnpj_empresa_y",
        "nome_empresa_y",
        *STAT_COLUMNS,
    )


def collusion_same_phone(
    bids: DataFrame,
    lots: DataFrame,
    suppliers: DataFrame,
    phones: DataFrame,
    max_bids: int = 7,
    min_lots: int = 2,
    min_win_rate: float = 0.3,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Pairs whose companies share a non-empty registered phone and keep meeting.

    ``phones`` holds distinct (cnpj, telefone).  Same-group pairs are kept.
    ``pairs`` are the :func:`frequent_pairs`, where they are stored already.
    """
    if pairs is None:
        pairs = frequent_pairs(bids, lots, max_bids, min_lots, min_win_rate)
    named = with_supplier_names(pairs, suppliers)
    px = phones.select(F.col("cnpj").alias("cnpj_empresa_x"), "telefone")
    py = phones.select(F.col("cnpj").alias("cnpj_empresa_y"), "telefone")
    return (
        named.join(px, "cnpj_empresa_x")
        .join(py, ["cnpj_empresa_y", "telefone"])
        .select(
            "telefone",
            "id_base",
            "cnpj_empresa_x",
            "nome_empresa_x",
            "cnpj_empresa_y",
            "nome_empresa_y",
            *STAT_COLUMNS,
        )
        .distinct()
    )


def _symmetric_pairs(bids: DataFrame, lots: DataFrame, max_bids: int) -> DataFrame:
    """Bid-row pairs of small lots with tender id, pre-collapsed on exact copies.

    Rows equal in (lot, base, supplier, value, flag) are counted once with a
    multiplicity, so repeated rows weigh in without being paired one by one.
    """
    size = bids.count()
    parts = qualifying_bids(deal(bids, size, "id_lote"), lots, 2, max_bids).groupBy(
        "id_lote", "id_licitacao", "id_base", "id_fornecedor", "valor", "proposta_ganhadora"
    ).agg(F.count(F.lit(1)).alias("c"))
    return meetings(parts, size).select(
        *PAIR,
        "id_lote",
        "x.id_licitacao",
        "x.id_base",
        F.col("x.valor").alias("valor_x"),
        F.col("y.valor").alias("valor_y"),
        F.col("x.proposta_ganhadora").alias("ganhou_x"),
        F.col("y.proposta_ganhadora").alias("ganhou_y"),
        (F.col("x.c") * F.col("y.c")).alias("mult"),
    )


def _symmetry_groups(pairs: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: distinct tenders and lots, and winning rows and values of each side.

    A lot belongs to one tender, so distinct counts come from nested groups
    (pairs -> lot -> tender -> key) instead of ``countDistinct``, which would
    expand every pair row once per distinct column.
    """
    wx = F.coalesce(F.col("ganhou_x"), F.lit(False))
    wy = F.coalesce(F.col("ganhou_y"), F.lit(False))
    per_lot = pairs.groupBy(*key, "id_licitacao", "id_lote").agg(
        F.sum(F.when(wx, F.col("mult")).otherwise(F.lit(0))).alias("nx"),
        F.sum(F.when(wy, F.col("mult")).otherwise(F.lit(0))).alias("ny"),
        F.sum(F.when(wx, F.col("valor_x") * F.col("mult"))).alias("vx"),
        F.sum(F.when(wy, F.col("valor_y") * F.col("mult"))).alias("vy"),
    )
    sums = [F.sum(c).alias(c) for c in ("nx", "ny", "vx", "vy")]
    per_tender = per_lot.groupBy(*key, "id_licitacao").agg(F.count(F.lit(1)).alias("nl"), *sums)
    return per_tender.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_licitacoes_mesma_simetria"),
        F.sum("nl").alias("n_lotes_mesma_simetria"),
        F.sum("nx").alias("n_lotes_x_ganhou_simetria"),
        F.sum("ny").alias("n_lotes_y_ganhou_simetria"),
        sum_or_zero(F.col("vx")).alias("valor_total_x_ganhou_simetria"),
        sum_or_zero(F.col("vy")).alias("valor_total_y_ganhou_simetria"),
    )


def collusion_price_difference(
    bids: DataFrame,
    lots: DataFrame,
    suppliers: DataFrame,
    max_bids: int = 7,
    min_tenders: int = 1,
    min_lots: int = 2,
    min_won: float = 1e5,
) -> DataFrame:
    """Pairs whose bids differ by the same rounded amount in several small lots.

    The difference ``valor_x - valor_y`` is rounded half away from zero to a
    whole amount in decimal arithmetic; 0 means identical bids.
    """
    p = _symmetric_pairs(bids, lots, max_bids).withColumn(
        "diferenca_valor_xy", exact_difference(F.col("valor_x"), F.col("valor_y"), 0)
    )
    g = _symmetry_groups(p, [*PAIR, "id_base", "diferenca_valor_xy"])
    kept = g.where(
        (F.col("n_licitacoes_mesma_simetria") >= min_tenders)
        & (F.col("n_lotes_mesma_simetria") >= min_lots)
        & (
            (F.col("valor_total_x_ganhou_simetria") >= min_won)
            | (F.col("valor_total_y_ganhou_simetria") >= min_won)
        )
    )
    named = with_supplier_names(kept.withColumn("id_fornecedor_y", other_supplier()), suppliers)
    return named.select(
        "id_base",
        "cnpj_empresa_x",
        "nome_empresa_x",
        "cnpj_empresa_y",
        "nome_empresa_y",
        "diferenca_valor_xy",
        "n_licitacoes_mesma_simetria",
        "n_lotes_mesma_simetria",
        "n_lotes_x_ganhou_simetria",
        "n_lotes_y_ganhou_simetria",
        "valor_total_x_ganhou_simetria",
        "valor_total_y_ganhou_simetria",
    )


def _took_part(bids: DataFrame, who: str, size: int) -> DataFrame:
    """Per (lot, base, ``who``) with a valid bid: whether it won, its value bid and its value won.

    Copies of a bid count once.  ``size`` is about the number of bids.
    """
    won = F.coalesce("proposta_ganhadora", F.lit(False))
    columns = ["id_proposta", "id_lote", "id_base", who, "valor", "proposta_ganhadora"]
    some = bids.where(valid() & F.col(who).isNotNull()).select(*columns)
    one_each = deal(some, size, "id_lote", "id_base").distinct()
    return one_each.groupBy("id_lote", "id_base", who).agg(
        F.bool_or(won).alias("venceu"),
        sum_or_zero(F.col("valor")).alias("ofertado"),
        sum_or_zero(F.when(won, F.col("valor"))).alias("ganho"),
    )


def collusion_shared_partner(
    bids: DataFrame,
    lots: DataFrame,
    suppliers: DataFrame,
    partners: DataFrame,
    max_bids: int = 4,
    min_lots: int = 10,
    min_won: float = 1e6,
) -> DataFrame:
    """Big winners of small lots that keep meeting a firm of another group sharing a partner.

    A company is a *big winner* when it won more than ``min_won`` in lots of at
    most ``max_bids`` bids, over at least ``min_lots`` lots.  It is company x;
    company y is any other bidder of a different 8-digit root that lists a
    partner with the same 11-character ID and the same name.  Per (base, x, y,
    partner ID), over small lots where both bid, x must have won at least
    ``min_won`` and the lots must number at least ``min_lots``.

    Each bid counts once, however often the register document was sent and
    however many supplier ids the company has.  Partner matches start from big
    winners only, so a person who is partner in many firms never pairs all of
    them.
    """
    small = lots.where(F.col("num_propostas") <= max_bids).select("id_lote")
    docs = suppliers.where(F.col("documento").isNotNull()).select("id_fornecedor", "documento")
    size = bids.count()
    parts = _took_part(deal(bids, size, "id_lote").join(small, "id_lote").join(docs, "id_fornecedor"), "documento", size)
    big = (
        parts.where("venceu")
        .groupBy("documento")
        .agg(F.sum("ganho").alias("v"), F.countDistinct("id_lote").alias("n"))
        .where((F.col("v") > min_won) & (F.col("n") >= min_lots))
        .select(F.col("documento").alias("cnpj_empresa_x"))
    )

    def side(which: str) -> DataFrame:
        names = {c: f"{c}_{which}" for c in ("venceu", "ofertado", "ganho")}
        return parts.withColumnsRenamed({**names, "documento": f"cnpj_empresa_{which}"})

    other_group = F.substring("cnpj_empresa_x", 1, 8) != F.substring("cnpj_empresa_y", 1, 8)
    pair_key = ["id_base", "cnpj_empresa_x", "cnpj_empresa_y"]
    met = (
        side("x")
        .join(big, "cnpj_empresa_x", "left_semi")
        .join(side("y"), ["id_lote", "id_base"])
        .where(other_group)
    )
    stats = (
        deal(met, 2 * size, *pair_key[1:])
        .groupBy(*pair_key)
        .agg(
            F.sum("ganho_x").alias("valor_propostas_ganhadoras_x"),
            F.sum("ganho_y").alias("valor_propostas_ganhadoras_y"),
            F.count(F.lit(1)).alias("n_lotes_juntos"),
            F.count_if("venceu_x").alias("n_x_ganhou"),
            F.count_if("venceu_y").alias("n_y_ganhou"),
            F.sum("ofertado_x").alias("valor_total_propostas_x"),
            F.sum("ofertado_y").alias("valor_total_propostas_y"),
        )
        .where((F.col("valor_propostas_ganhadoras_x") >= min_won) & (F.col("n_lotes_juntos") >= min_lots))
    )
    people = partners.where(F.length("documento_socio") == 11).select(
        "cnpj", F.col("documento_socio").alias("cpf_socio"), "nome_socio"
    ).distinct()
    px = people.withColumnRenamed("cnpj", "cnpj_empresa_x").join(big, "cnpj_empresa_x", "left_semi")
    py = people.withColumnRenamed("cnpj", "cnpj_empresa_y")
    shared = px.join(py, ["cpf_socio", "nome_socio"]).where(other_group).select(*pair_key[1:], "cpf_socio").distinct()
    return stats.join(shared, pair_key[1:]).select(
        *pair_key,
        "cpf_socio",
        *stats.columns[3:],
        ratio(F.col("n_x_ganhou"), F.col("n_lotes_juntos")).alias("frequencia_vitorias_x"),
        ratio(F.col("n_y_ganhou"), F.col("n_lotes_juntos")).alias("frequencia_vitorias_y"),
        F.try_divide("valor_propostas_ganhadoras_x", "valor_total_propostas_x").alias("significancia_vitorias_x"),
        F.try_divide("valor_propostas_ganhadoras_y", "valor_total_propostas_y").alias("significancia_vitorias_y"),
    )


def collusion_price_ratio(
    bids: DataFrame,
    lots: DataFrame,
    suppliers: DataFrame,
    max_bids: int = 7,
    min_tenders: int = 2,
    min_lots: int = 2,
    min_win_rate: float = 0.6,
    min_won: float = 1e5,
) -> DataFrame:
    """Pairs whose small-lot bids keep one rounded price ratio, across source systems.

    The ratio ``valor_x / valor_y`` is rounded to one decimal; ratio 1.0 and
    ``valor_y = 0`` form no group.  A (x, y, ratio) group needs ``min_tenders``
    tenders and ``min_lots`` lots.  It is kept when either side won more than
    ``min_win_rate`` (rounded to 2 places) of all small lots where both bid, in
    lots of the group, and its winning bids there reach ``min_won``.  All
    counts are of lots, over every system; ``n_bases`` says how many systems
    the group spans.
    """
    ratio_xy = exact_ratio(F.col("valor_x"), F.col("valor_y"), 1).alias("proporcao_valor_xy")
    per_lot = _symmetric_pairs(bids, lots, max_bids).groupBy(*PAIR, ratio_xy, "id_licitacao", "id_lote", "id_base").agg(
        F.max(F.when(F.col("ganhou_x"), F.col("valor_x"))).alias("vx"),
        F.max(F.when(F.col("ganhou_y"), F.col("valor_y"))).alias("vy"),
    )
    # A pair's rows lie in one task.  Ranks and nested groups count what is distinct there;
    # countDistinct would shuffle every row once more for each column.
    pair = Window.partitionBy(*PAIR)
    tender = F.asc_nulls_last("id_licitacao")
    common = {
        "n_lotes_comum": F.dense_rank().over(pair.orderBy(tender, "id_lote")),
        "n_licitacoes_comum": F.when(F.col("id_licitacao").isNotNull(), F.dense_rank().over(pair.orderBy(tender))),
    }
    met = per_lot.withColumns(common).withColumns(
        {c: F.coalesce(F.max(c).over(pair), F.lit(0)).cast("long") for c in common}
    )
    key = [*PAIR, "proporcao_valor_xy"]
    most = [F.max(c).alias(c) for c in common]
    sums = [F.sum(c).alias(c) for c in ("vx", "vy")]
    systems = F.array_distinct(F.flatten(F.collect_list("bases")))
    groups = (
        met.where((F.col("n_lotes_comum") >= min_lots) & (F.col("proporcao_valor_xy") != 1.0))
        .groupBy(*key, "id_licitacao", "id_lote")
        .agg(F.collect_set("id_base").alias("bases"), *sums, *most)
        .groupBy(*key, "id_licitacao")
        .agg(
            F.count(F.lit(1)).alias("n"), F.count("vx").alias("nx"), F.count("vy").alias("ny"),
            systems.alias("bases"), *sums, *most,
        )
        .groupBy(*key)
        .agg(
            F.size(systems).cast("long").alias("n_bases"),
            F.count("id_licitacao").alias("n_licitacoes_mesma_simetria"),
            F.sum("n").alias("n_lotes_mesma_simetria"),
            F.sum("nx").alias("n_lotes_x_ganhou_simetria"),
            F.sum("ny").alias("n_lotes_y_ganhou_simetria"),
            sum_or_zero(F.col("vx")).alias("valor_total_x_ganhou_simetria"),
            sum_or_zero(F.col("vy")).alias("valor_total_y_ganhou_simetria"),
            *most,
        )
        .where((F.col("n_licitacoes_mesma_simetria") >= min_tenders) & (F.col("n_lotes_mesma_simetria") >= min_lots))
    )
    share = {
        f"percentual_n_lotes_{w}_ganhou": decimal_share(F.col(f"n_lotes_{w}_ganhou_simetria"), F.col("n_lotes_comum"), 2)
        for w in "xy"
    }
    most_won = F.greatest(*[F.col(c) for c in share]) > min_win_rate
    worth = F.greatest("valor_total_x_ganhou_simetria", "valor_total_y_ganhou_simetria") >= min_won
    kept = groups.withColumns(share).where(most_won & worth)
    kept = kept.withColumn("id_fornecedor_y", other_supplier())
    return with_supplier_names(kept, suppliers).select(
        "cnpj_empresa_x",
        "nome_empresa_x",
        "cnpj_empresa_y",
        "nome_empresa_y",
        "proporcao_valor_xy",
        "n_bases",
        "n_licitacoes_comum",
        "n_lotes_comum",
        "n_licitacoes_mesma_simetria",
        "n_lotes_mesma_simetria",
        "n_lotes_x_ganhou_simetria",
        "n_lotes_y_ganhou_simetria",
        "percentual_n_lotes_x_ganhou",
        "percentual_n_lotes_y_ganhou",
        "valor_total_x_ganhou_simetria",
        "valor_total_y_ganhou_simetria",
    )


def _dec(value: float) -> Column:
    return F.lit(str(value)).cast("decimal(20,6)")


def collusion_top_loser(
    bids: DataFrame,
    lots: DataFrame,
    contracts: DataFrame,
    suppliers: DataFrame,
    max_bids: int = 5,
    max_contract_share: float = 0.03,
    max_contract_value: float = 1e6,
    max_loser_won: float = 3e6,
    max_loser_win_rate: float = 0.03,
    min_win_share: float = 0.4,
    min_value_share: float = 0.4,
    min_lots: int = 2,
    min_wins: int = 3,
    cut_lineage: bool = True,
) -> DataFrame:
    """Per source system and year, a firm that almost never wins and the firm that keeps beating it.

    A *small lot* has 2 to ``max_bids`` bids; its year is that of its date.
    Valid bids count, copies once, and every step stays within one system and
    year.

    1. Suppliers whose valid contracts exceed ``max_contract_share`` of their
       valid bids, or ``max_contract_value``, are never losers.
    2. A *loser* bid in at least ``min_lots`` small lots, won less than
       ``max_loser_won`` and won at most ``max_loser_win_rate`` of the lots.
    3. A *winner* is no loser, and more than ``min_win_share`` of its small lots
       won, and ``min_value_share`` of their value, had a loser among the bidders.
    4. A pair met in at least ``min_lots`` small lots, of which the winner won at
       least ``min_wins``, for more than nothing.
    5. The mean bidder count over every lot where both bid, of any size, is
       added.

    Bids are reduced to one row per lot and supplier, which every step reads;
    with ``cut_lineage`` those rows and the losers are checkpointed once.
    """
    keep = (lambda df: df.checkpoint()) if cut_lineage else (lambda df: df)
    when = ["id_base", "ano"]
    lot = lots.where(F.col("data").isNotNull()).select(
        "id_lote", "id_base", F.year("data").cast("int").alias("ano"), "num_propostas"
    )
    every = keep(_took_part(bids, "id_fornecedor", bids.count()).join(lot, ["id_lote", "id_base"]))
    small = every.where(F.col("num_propostas").between(2, max_bids))
    per_year = small.groupBy(*when, "id_fornecedor").agg(
        F.count(F.lit(1)).alias("n_lotes"),
        F.count_if("venceu").alias("n_vitorias"),
        F.sum("ganho").alias("ganho"),
        F.avg("num_propostas").alias("media"),
    )

    who = ["id_base", "id_fornecedor"]
    offered = bids.where(valid()).select("id_proposta", *who, "valor").distinct().groupBy(*who).agg(F.sum("valor").alias("vp"))
    busy = (
        contracts.where(valid())
        .groupBy(*who)
        .agg(F.sum("valor").alias("vc"))
        .join(offered, who)
        .where((F.col("vc") > F.col("vp") * max_contract_share) | (F.col("vc") > max_contract_value))
    )
    losers = keep(
        per_year.where(
            (F.col("n_lotes") >= min_lots)
            & (F.col("ganho") < max_loser_won)
            & (F.col("n_vitorias").cast("decimal(20,6)") <= _dec(max_loser_win_rate) * F.col("n_lotes"))
        ).join(busy, who, "left_anti")
    )

    lost = small.join(losers.select(*when, "id_fornecedor"), [*when, "id_fornecedor"], "left_semi")
    winners = (
        small.where("venceu")
        .join(lost.select("id_lote"), "id_lote", "left_semi")
        .join(losers, [*when, "id_fornecedor"], "left_anti")
        .groupBy(*when, "id_fornecedor")
        .agg(F.count(F.lit(1)).alias("n_sobre"), F.sum("ganho").alias("v_sobre"))
        .join(per_year, [*when, "id_fornecedor"])
        .where(
            (F.col("n_sobre").cast("decimal(20,6)") > F.col("n_vitorias") * _dec(min_win_share))
            & (F.col("v_sobre") > F.col("ganho") * min_value_share)
        )
    )

    def named(df: DataFrame, role: str, stats: str) -> DataFrame:
        return df.join(suppliers.select("id_fornecedor", "documento", "nome"), "id_fornecedor").select(
            *when,
            F.col("id_fornecedor").alias(role),
            F.col("documento").alias(f"cnpj_empresa_{role}"),
            F.col("nome").alias(f"nome_empresa_{role}"),
            F.col("n_lotes").alias(f"n_lotes_nao_competitivos_{stats}"),
            F.col("media").alias(f"n_medio_licitantes_{stats}_todos_lotes"),
        )

    # Winners and losers that met, over lots of any size; small ones decide.
    is_small = F.col("num_propostas").between(2, max_bids)
    w = named(winners, "vencedora", "vencedora")
    lo = named(losers, "top_loser", "loser")
    bid_w = every.withColumnRenamed("id_fornecedor", "vencedora").join(w.select(*when, "vencedora"), [*when, "vencedora"])
    bid_l = every.withColumnRenamed("id_fornecedor", "top_loser").join(lo.select(*when, "top_loser"), [*when, "top_loser"])
    pairs = (
        bid_w.join(bid_l.select("id_lote", "top_loser"), "id_lote")
        .groupBy(*when, "vencedora", "top_loser")
        .agg(
            F.count_if(is_small).alias("n_lotes_nao_competitivos_juntas"),
            F.count_if(is_small & F.col("venceu")).alias("n_vitorias_sobre_esta_top_loser_nao_competitivo"),
            sum_or_zero(F.when(is_small, F.col("ganho"))).alias("valor_total_vencido_sobre_esta_top_loser_nao_competitivo"),
            F.avg("num_propostas").alias("n_medio_licitantes_juntas_todos_lotes"),
        )
        .where(
            (F.col("n_lotes_nao_competitivos_juntas") >= min_lots)
            & (F.col("n_vitorias_sobre_esta_top_loser_nao_competitivo") >= min_wins)
            & (F.col("valor_total_vencido_sobre_esta_top_loser_nao_competitivo") > 0)
        )
    )
    return pairs.join(w, [*when, "vencedora"]).join(lo, [*when, "top_loser"]).select(
        "id_base",
        "ano",
        "cnpj_empresa_vencedora",
        "cnpj_empresa_top_loser",
        "nome_empresa_vencedora",
        "nome_empresa_top_loser",
        "n_lotes_nao_competitivos_juntas",
        "n_vitorias_sobre_esta_top_loser_nao_competitivo",
        "valor_total_vencido_sobre_esta_top_loser_nao_competitivo",
        "n_lotes_nao_competitivos_vencedora",
        "n_lotes_nao_competitivos_loser",
        "n_medio_licitantes_juntas_todos_lotes",
        "n_medio_licitantes_vencedora_todos_lotes",
        "n_medio_licitantes_loser_todos_lotes",
    )
