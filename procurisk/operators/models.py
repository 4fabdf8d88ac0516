"""Bid-level scoring: which bids should win, and which prices are unusual.

Lot-level statistics come from one ``groupBy('id_lote')`` joined back to the
bids, not from windows, and every model is fitted with Spark ML, whose
optimiser aggregates gradients across executors; no bid leaves the cluster.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.operators.features import valid

FEATURES = [
    "preco_relativo_minimo",
    "preco_relativo_media",
    "eh_menor_preco",
    "log_n_propostas_lote",
    "log_preco_relativo_estimado",
]


def bid_price_features(bids: DataFrame, lots: DataFrame) -> DataFrame:
    """Valid priced bids with features that place each price among its lot's prices.

    The features never read the winner flag: price relative to the lot's
    lowest and mean bid, whether it is the lowest, the number of bids, and
    price against the lot's estimate.  All come from map-side aggregates per
    lot, so even a lot with millions of bids is never gathered in one task.
    """
    b = bids.where(valid() & F.col("valor").isNotNull())
    positive = F.when(F.col("valor") > 0, F.col("valor"))
    per_lot = b.groupBy("id_lote").agg(
        F.min(positive).alias("minimo"),
        F.avg(positive).alias("media"),
        F.count(F.lit(1)).alias("n"),
    )
    j = b.join(per_lot, "id_lote").join(lots.select("id_lote", "valor_estimado"), "id_lote", "left")
    estimate = F.when(
        (F.col("valor_estimado") > 0) & (F.col("valor") > 0), F.log(F.col("valor") / F.col("valor_estimado"))
    )
    # A zero or unmatched price gets neutral values rather than a division by zero.
    return j.select(
        "id_proposta",
        "id_lote",
        "proposta_ganhadora",
        F.coalesce(F.try_divide("valor", "minimo"), F.lit(1.0)).alias("preco_relativo_minimo"),
        F.coalesce(F.try_divide("valor", "media"), F.lit(1.0)).alias("preco_relativo_media"),
        (F.col("valor") <= F.coalesce("minimo", "valor")).cast("double").alias("eh_menor_preco"),
        F.log1p(F.col("n")).alias("log_n_propostas_lote"),
        F.coalesce(estimate, F.lit(0.0)).alias("log_preco_relativo_estimado"),
    )


def winning_bid_model(bids: DataFrame, lots: DataFrame, train_lots=None, score_lots=None) -> DataFrame:
    """Probability that each scored bid wins, from a logistic regression on price features.

    Bids with a known winner flag are labelled.  By default the model trains
    on lots with an even id and scores every labelled bid of lots with an odd
    id, so no scored lot is seen in training.  A low probability on an
    actual winner marks a lot whose winner is unexpected.
    """
    train_lots = train_lots if train_lots is not None else (F.col("id_lote") % 2 == 0)
    score_lots = score_lots if score_lots is not None else (F.col("id_lote") % 2 == 1)
    feats = bid_price_features(bids, lots).where(F.col("proposta_ganhadora").isNotNull()).withColumn(
        "label", F.col("proposta_ganhadora").cast("double")
    )
    train = feats.where(train_lots).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=1e-4, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    train.unpersist()
    scored = model.transform(feats.where(score_lots))
    return scored.select(
        "id_proposta",
        "id_lote",
        vector_to_array("probability")[1].alias("probabilidade"),
    )


def bid_price_anomaly_score(
    bids: DataFrame, lots: DataFrame, min_scale: float = 0.05, min_peers: int = 3
) -> DataFrame:
    """How unusual each valid bid's unit price is among the bids of the same lot.

    Bids of one lot quote the same item and quantity, so they are the
    comparable bids.  The score is a robust z-score on the log scale:
    ``|ln(p / median)| / (1.4826 * MAD)``, where the median and the median
    absolute log deviation are the lot's, and the MAD is floored at
    ``min_scale`` (5%) so that lots of near-identical prices do not turn a
    small gap into a huge score.  ``anomala`` marks scores above 3.5 in
    lots of at least ``min_peers`` bids, where a median means something.
    Medians are approximate percentiles, computed map-side per lot.
    """
    b = bids.where(valid() & (F.col("valor_unitario") > 0)).select(
        "id_proposta", "id_base", "id_lote", "id_fornecedor", "valor_unitario"
    )
    med = b.groupBy("id_lote").agg(
        F.percentile_approx("valor_unitario", 0.5, 10000).alias("mediana_lote"),
        F.count(F.lit(1)).alias("n_comparaveis"),
    )
    d = b.join(med, "id_lote").withColumn(
        "desvio_log", F.log(F.col("valor_unitario") / F.col("mediana_lote"))
    )
    mad = d.groupBy("id_lote").agg(
        F.percentile_approx(F.abs("desvio_log"), 0.5, 10000).alias("mad_log")
    )
    scale = F.greatest(F.col("mad_log"), F.lit(min_scale)) * 1.4826
    s = d.join(mad, "id_lote").withColumn("escore", F.abs("desvio_log") / scale)
    return s.select(
        "id_proposta",
        "id_base",
        "id_lote",
        "id_fornecedor",
        "valor_unitario",
        "mediana_lote",
        "n_comparaveis",
        "desvio_log",
        "escore",
        ((F.col("escore") > 3.5) & (F.col("n_comparaveis") >= min_peers)).alias("anomala"),
    )
