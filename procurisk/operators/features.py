"""Shared features of the bidding data.

Co-bid pairs
    Two suppliers *meet* when both place a valid bid in the same small lot
    (stored ``num_propostas`` between 2 and 7).  Small lots bound the pair count
    per lot, and the per-pair statistics are computed from per-(lot, supplier)
    partial aggregates, so repeated bid rows multiply counts without ever
    being paired one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.functions.numbers import count_true, ratio
from procurisk.operators.joins import deal


def valid():
    """Rows not excluded by the source (``id_avoid = 0``)."""
    return F.col("id_avoid") == 0


def small_lots(lots: DataFrame, min_bids: int | None = 2, max_bids: int = 7) -> DataFrame:
    """Ids of lots whose stored bid count lies in [min_bids, max_bids]."""
    cond = F.col("num_propostas") <= max_bids
    if min_bids is not None:
        cond = cond & (F.col("num_propostas") >= min_bids)
    return lots.where(cond).select("id_lote", "id_licitacao")


def qualifying_bids(bids: DataFrame, lots: DataFrame, min_bids: int | None = 2, max_bids: int = 7):
    """Valid bids with a value and a supplier, in small lots (tender id attached)."""
    b = bids.where(valid() & F.col("valor").isNotNull() & F.col("id_fornecedor").isNotNull())
    return b.join(small_lots(lots, min_bids, max_bids), "id_lote")


def cobid_pairs(bids: DataFrame, lots: DataFrame, min_bids: int = 2, max_bids: int = 7) -> DataFrame:
    """Ordered pairs (x, y) of valid bids by different suppliers in one small lot.

    One row per pair of bid rows, so repeated rows give repeated pairs.
    """
    q = qualifying_bids(bids, lots, min_bids, max_bids).select(
        "id_lote", "id_base", "id_fornecedor", "valor", "proposta_ganhadora"
    )
    x = q.select(
        "id_lote",
        "id_base",
        F.col("id_fornecedor").alias("id_fornecedor_x"),
        F.col("valor").alias("valor_x"),
        F.col("proposta_ganhadora").alias("ganhou_x"),
    )
    y = q.select(
        "id_lote",
        F.col("id_fornecedor").alias("id_fornecedor_y"),
        F.col("valor").alias("valor_y"),
        F.col("proposta_ganhadora").alias("ganhou_y"),
    )
    return (
        x.join(y, "id_lote")
        .where(F.col("id_fornecedor_x") != F.col("id_fornecedor_y"))
        .select(
            "id_base",
            "id_lote",
            "id_fornecedor_x",
            "id_fornecedor_y",
            "valor_x",
            "valor_y",
            "ganhou_x",
            "ganhou_y",
        )
    )


def lot_supplier_partials(q: DataFrame) -> DataFrame:
    """Per (lot, base, supplier): bid rows, wins, value bid and value won."""
    won = F.coalesce(F.col("proposta_ganhadora"), F.lit(False))
    return q.groupBy("id_lote", "id_base", "id_fornecedor").agg(
        F.count(F.lit(1)).alias("c"),
        count_true(F.col("proposta_ganhadora")).alias("w"),
        F.sum("valor").alias("s"),
        F.sum(F.when(won, F.col("valor")).otherwise(F.lit(0.0))).alias("sw"),
    )


def meetings(parts: DataFrame, size: int) -> DataFrame:
    """Pairs (x, y) of rows of ``parts`` from different suppliers in one lot, both ways round.

    ``parts`` holds id_lote, id_fornecedor and more.  ``a`` and ``b`` are the two
    suppliers, the smaller id first.  A pair is shuffled once, by these two, and
    turned round after that: groupings by :data:`PAIR` and more stay in place.
    """
    more = [c for c in parts.columns if c not in ("id_lote", "id_fornecedor")]
    # Plain columns take half the space of rows within rows when they are shuffled.
    x, y = (
        parts.select("id_lote", F.col("id_fornecedor").alias(who), *[F.col(c).alias(f"{c}_{who}") for c in more])
        for who in "ab"
    )
    once = deal(x.join(y, "id_lote").where("a < b"), 2 * size, "a", "b")
    a, b = (
        F.struct(F.col(who).alias("id_fornecedor"), *[F.col(f"{c}_{who}").alias(c) for c in more]) for who in "ab"
    )
    ways = F.array(F.struct(a.alias("x"), b.alias("y")), F.struct(b.alias("x"), a.alias("y")))
    both = once.select("id_lote", "a", "b", F.explode(ways).alias("way"))
    return both.select("id_lote", "a", "b", F.col("way.x.id_fornecedor").alias("id_fornecedor_x"), "way.x", "way.y")


PAIR = ["a", "b", "id_fornecedor_x"]


def other_supplier():
    """The supplier of a :data:`PAIR` that isn't x."""
    return F.when(F.col("id_fornecedor_x") == F.col("a"), F.col("b")).otherwise(F.col("a"))


def cobid_stats(bids: DataFrame, lots: DataFrame, min_bids: int = 2, max_bids: int = 7) -> DataFrame:
    """How often two suppliers meet in small lots and how each fares.

    Equal to aggregating :func:`cobid_pairs` per (base of x, x, y): a lot where
    x has ``cx`` rows and y ``cy`` rows contributes ``cx * cy`` pairs, ``wx * cy``
    of them won by x, and ``sx * cy`` to x's value total.
    """
    size = bids.count()
    parts = lot_supplier_partials(qualifying_bids(deal(bids, size, "id_lote"), lots, min_bids, max_bids))
    met = meetings(parts, size)
    agg = met.groupBy(*PAIR, F.col("x.id_base").alias("id_base")).agg(
        F.sum(F.col("x.c") * F.col("y.c")).alias("n_lotes_juntos"),
        F.sum(F.col("x.w") * F.col("y.c")).alias("n_x_ganhou"),
        F.sum(F.col("y.w") * F.col("x.c")).alias("n_y_ganhou"),
        F.sum(F.col("x.sw") * F.col("y.c")).alias("won_x"),
        F.sum(F.col("y.sw") * F.col("x.c")).alias("won_y"),
        F.sum(F.col("x.s") * F.col("y.c")).alias("valor_total_propostas_x"),
        F.sum(F.col("y.s") * F.col("x.c")).alias("valor_total_propostas_y"),
    )
    return agg.select(
        "id_base",
        "id_fornecedor_x",
        other_supplier().alias("id_fornecedor_y"),
        "n_lotes_juntos",
        "n_x_ganhou",
        "n_y_ganhou",
        ratio(F.col("n_x_ganhou"), F.col("n_lotes_juntos")).alias("frequencia_vitorias_x"),
        ratio(F.col("n_y_ganhou"), F.col("n_lotes_juntos")).alias("frequencia_vitorias_y"),
        ratio(F.col("won_x"), F.col("valor_total_propostas_x")).alias("significancia_vitorias_x"),
        ratio(F.col("won_y"), F.col("valor_total_propostas_y")).alias("significancia_vitorias_y"),
        "valor_total_propostas_x",
        "valor_total_propostas_y",
    )


def activity_diversity(activity_codes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct activity codes, divisions, groups and classes per supplier company.

    ``activity_codes`` holds (cnpj, cnae) with 7-character codes; companies are
    kept when their CNPJ equals some supplier document as stored.
    """
    docs = suppliers.select(F.col("documento").alias("cnpj")).where(F.col("cnpj").isNotNull())
    codes = activity_codes.join(docs.distinct(), "cnpj", "left_semi")
    return codes.groupBy("cnpj").agg(
        F.countDistinct("cnae").alias("n_cnaes"),
        F.countDistinct(F.substring("cnae", 1, 2)).alias("n_cnaes_divisoes"),
        F.countDistinct(F.substring("cnae", 1, 3)).alias("n_cnaes_grupos"),
        F.countDistinct(F.substring("cnae", 1, 5)).alias("n_cnaes_classes"),
    )


def supplier_lots(bids: DataFrame) -> DataFrame:
    """Distinct (lot, base, supplier) of every bid row with a supplier, any validity."""
    return (
        bids.where(F.col("id_fornecedor").isNotNull())
        .select("id_lote", "id_base", "id_fornecedor")
        .distinct()
    )


def _met_in_crowds(me: DataFrame, crowds: DataFrame) -> DataFrame:
    """(id_base, id_fornecedor, lotados, n): each supplier's crowded lots, and how many bid in any of them.

    A lot's bidders are one bit each.  Suppliers with the same crowded lots share
    one union of bitmaps, so 100,000 bidders of a lot cost 100,000 rows, not pairs.
    """
    inside = me.join(crowds, "id_lote")
    bits = inside.groupBy("id_lote", F.bitmap_bucket_number("id_fornecedor").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id_fornecedor")).alias("bits")
    )
    own = inside.groupBy("id_base", "id_fornecedor").agg(F.sort_array(F.collect_set("id_lote")).alias("lotados"))
    sets = own.select("lotados").distinct().select("lotados", F.explode("lotados").alias("id_lote"))
    sizes = (
        sets.join(bits, "id_lote")
        .groupBy("lotados", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
        .groupBy("lotados")
        .agg(F.sum("n").alias("n"))
    )
    return own.join(sizes, "lotados")


def competitor_counts(bids: DataFrame, crowded: int = 1000) -> DataFrame:
    """Distinct rival suppliers each supplier met in any lot, invalid bids included.

    Bids collapse to distinct (lot, supplier) first, so a supplier's repeated rows
    in one lot do not multiply pairs.  Pairs are formed in lots of at most
    ``crowded`` bidders; larger ones are counted by bitmaps.  A rival met in both
    counts once: two suppliers that share a crowded lot are told by their lists of
    such lots.
    """
    key = ["id_base", "id_fornecedor"]
    me = supplier_lots(bids)
    bidders = me.groupBy("id_lote").agg(F.count_distinct("id_fornecedor").alias("n"))
    crowds = bidders.where(F.col("n") > crowded).select("id_lote").checkpoint()
    any_crowds = not crowds.isEmpty()
    small = me.join(crowds, "id_lote", "left_anti") if any_crowds else me
    size = bids.count()
    met = meetings(deal(small, size, "id_lote"), size).select(*PAIR, "x.id_base").distinct()
    pairs = met.select("id_base", F.col("id_fornecedor_x").alias("id_fornecedor"), other_supplier().alias("rival"))
    if not any_crowds:
        return pairs.groupBy(*key).agg(F.count("rival").alias("n_licitantes_contra"))
    met = _met_in_crowds(me, crowds).checkpoint()
    theirs = met.groupBy(F.col("id_fornecedor").alias("rival")).agg(
        F.flatten(F.collect_list("lotados")).alias("_theirs")
    )
    elsewhere = (
        pairs.join(met.select(*key, "lotados"), key, "left")
        .join(theirs, "rival", "left")
        .where(~F.coalesce(F.arrays_overlap("lotados", "_theirs"), F.lit(False)))
        .select(*key, F.lit(1).cast("long").alias("n"))
    )
    # A supplier is itself among the bidders of its crowded lots.
    counts = elsewhere.unionByName(met.select(*key, (F.col("n") - 1).alias("n")))
    return counts.groupBy(*key).agg(F.sum("n").alias("n_licitantes_contra"))


def supplier_bid_profile(bids: DataFrame, lots: DataFrame) -> DataFrame:
    """Per (base, supplier): bidding volume, wins, values, dates and single-bidder lots."""
    b = bids.where(valid()).select(
        "id_proposta", "id_base", "id_lote", "id_fornecedor", "valor", "data", "proposta_ganhadora"
    )
    lot = lots.select("id_lote", "id_base", "id_licitacao", "num_propostas")
    key, size = ["id_base", "id_fornecedor"], bids.count()
    j = deal(b, size, "id_lote", "id_base").join(lot, ["id_lote", "id_base"])

    def distinct(column: str, name: str) -> DataFrame:
        """Each supplier's distinct values, counted without gathering a supplier's bids in one task."""
        values = deal(j.select(*key, column), size, column, "id_fornecedor").distinct()
        return values.groupBy(*key).agg(F.count(column).alias(name))

    won = F.col("proposta_ganhadora") == F.lit(True)
    lost = F.col("proposta_ganhadora") == F.lit(False)
    single = F.col("num_propostas") == 1
    totals = j.groupBy(*key).agg(
        F.sum("valor").alias("valor_total_propostas"),
        F.count_if(won).alias("n_propostas_ganhadoras"),
        F.count_if(lost).alias("n_propostas_perdedoras"),
        F.sum(F.when(won, F.col("valor"))).alias("valor_total_propostas_ganhadoras"),
        F.avg("num_propostas").alias("n_medio_licitantes"),
        F.min("data").alias("data_primeira_proposta"),
        F.max("data").alias("data_ultima_proposta"),
        F.count_if(single).alias("n_propostas_um_licitante"),
        F.sum(F.when(single, F.col("valor"))).alias("valor_total_propostas_um_licitante"),
        F.count_if(single & won).alias("n_propostas_ganhadoras_um_licitante"),
        F.sum(F.when(single & won, F.col("valor"))).alias(
            "valor_total_propostas_ganhadoras_um_licitante"
        ),
    )
    # One row per supplier from each; null suppliers are a group, which a join would lose.
    parts = totals
    for counted in (distinct("id_proposta", "n_propostas"), distinct("id_licitacao", "n_licitacoes")):
        parts = parts.unionByName(counted, allowMissingColumns=True)
    g = parts.groupBy(*key).agg(*[F.max(c).alias(c) for c in parts.columns if c not in key])
    w, lo = F.col("n_propostas_ganhadoras"), F.col("n_propostas_perdedoras")
    taxa = F.when(
        (w + lo) > 0,
        F.round(w.cast("decimal(20,0)") / (w + lo).cast("decimal(20,0)"), 3).cast("double"),
    ).otherwise(F.lit(0.0))
    zero = F.lit(0.0)
    return g.select(
        "id_base",
        "id_fornecedor",
        "n_propostas",
        "n_licitacoes",
        F.coalesce("valor_total_propostas", zero).alias("valor_total_propostas"),
        "n_propostas_ganhadoras",
        "n_propostas_perdedoras",
        F.coalesce("valor_total_propostas_ganhadoras", zero).alias("valor_total_propostas_ganhadoras"),
        "n_medio_licitantes",
        taxa.alias("taxa_vitorias"),
        "data_primeira_proposta",
        "data_ultima_proposta",
        "n_propostas_um_licitante",
        F.coalesce("valor_total_propostas_um_licitante", zero).alias(
            "valor_total_propostas_um_licitante"
        ),
        "n_propostas_ganhadoras_um_licitante",
        F.coalesce("valor_total_propostas_ganhadoras_um_licitante", zero).alias(
            "valor_total_propostas_ganhadoras_um_licitante"
        ),
    )


def supplier_contract_profile(contracts: DataFrame, amendments: DataFrame) -> DataFrame:
    """Per (base, supplier): valid contracts, valid amendments and their ratio."""
    key = ["id_base", "id_fornecedor"]
    c = contracts.where(valid()).groupBy(*key).agg(
        F.countDistinct("id_contrato").alias("n_contratos"),
        F.sum("valor").alias("valor_total_contratos"),
        F.min("data").alias("data_primeiro_contrato"),
        F.max("data").alias("data_ultimo_contrato"),
    )
    a = amendments.where(valid() & F.col("valor").isNotNull()).select(
        "id_aditivo", "id_contrato", "id_base", "valor"
    )
    owner = contracts.select("id_contrato", "id_base", "id_fornecedor")
    at = a.join(owner, ["id_contrato", "id_base"]).groupBy(*key).agg(
        F.countDistinct("id_aditivo").alias("n_aditivos"), F.sum("valor").alias("valor_total_aditivos")
    )
    j = c.join(at, key, "full")
    ct = F.coalesce("valor_total_contratos", F.lit(0.0))
    at_ = F.coalesce("valor_total_aditivos", F.lit(0.0))
    return j.select(
        *key,
        F.coalesce("n_contratos", F.lit(0)).cast("long").alias("n_contratos"),
        ct.alias("valor_total_contratos"),
        "data_primeiro_contrato",
        "data_ultimo_contrato",
        F.coalesce("n_aditivos", F.lit(0)).cast("long").alias("n_aditivos"),
        at_.alias("valor_total_aditivos"),
        F.when(ct == 0, F.lit(0.0)).otherwise(F.try_divide(at_, ct)).alias(
            "majoracao_contratual_via_aditivos"
        ),
    )
