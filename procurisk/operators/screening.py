"""Approximate screens for very large bid tables.

Both screens use mergeable sketches, so every task summarises its own rows
and only small sketches cross the shuffle; a supplier or buyer holding a
third of all bids costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.operators.features import supplier_lots, valid

HLL_LG_K = 14
"""Sketch size (2^14 buckets): about 0.8% relative standard error."""


def competitor_counts_approx(bids: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct rivals per (base, supplier), all bids counted.

    Each lot gets one HyperLogLog sketch of the suppliers bidding in it.  A
    supplier's rivals are the union of the sketches of its lots, minus
    itself.  This never forms supplier pairs, so a lot with thousands of
    bidders costs one sketch instead of millions of pairs.  Which suppliers
    have a rival at all is decided exactly (some lot of theirs has two
    suppliers), so the rows equal the exact count's rows.
    """
    me = supplier_lots(bids)
    per_lot = me.groupBy("id_lote").agg(
        F.hll_sketch_agg("id_fornecedor", lg_k).alias("sk"),
        F.countDistinct("id_fornecedor").alias("n_lot"),
    )
    j = me.join(per_lot, "id_lote")
    g = j.groupBy("id_base", "id_fornecedor").agg(
        F.hll_union_agg("sk").alias("sk"), F.max("n_lot").alias("max_lot")
    )
    return g.where(F.col("max_lot") >= 2).select(
        "id_base",
        "id_fornecedor",
        F.greatest(F.hll_sketch_estimate("sk") - 1, F.lit(1)).cast("double").alias(
            "n_licitantes_contra_aprox"
        ),
    )


def normalized_unit(col: str = "unidade"):
    """Unit of measure trimmed and upper-cased (``un`` and ``UN `` meet)."""
    return F.upper(F.trim(F.col(col)))


def unit_price_quantiles_approx(bids: DataFrame, lots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile unit price of valid bids per buyer and unit.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; with
    ``accuracy`` 10,000 the returned values lie within n/10,000 ranks of the
    exact percentiles, and they are always actual prices of the group.
    """
    b = bids.where(valid() & F.col("valor_unitario").isNotNull()).select(
        "id_base", "id_lote", "unidade", "valor_unitario"
    )
    j = b.join(lots.select("id_lote", "id_entidade"), "id_lote")
    g = j.groupBy("id_base", "id_entidade", normalized_unit().alias("unidade")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valor_unitario", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select(
        "id_base", "id_entidade", "unidade", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
