"""Rival counts in ordinary and crowded lots; all bids are made up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from procurisk.operators.features import competitor_counts


@pytest.mark.parametrize("crowded", [2, 6, 1000])
def test_rivals_count_once_wherever_they_meet(spark, crowded):
    rng = random.Random(5)
    bids = [(rng.randint(1, 25), rng.choice([1, 1, 2]), rng.choice([None, *range(1, 40), 40_000, 90_000])) for _ in range(220)]
    met = defaultdict(set)
    for lot, base, who in bids:
        met[base, who] |= {other for l, _, other in bids if l == lot and None not in (who, other) and other != who}
    got = competitor_counts(spark.createDataFrame(bids, "id_lote long, id_base int, id_fornecedor long"), crowded)
    want = sorted((*key, len(rivals)) for key, rivals in met.items() if rivals)
    assert sorted(map(tuple, got.select("id_base", "id_fornecedor", "n_licitantes_contra").collect())) == want


def test_a_lot_of_a_hundred_thousand_bidders(spark):
    crowd = spark.range(1, 100_001).select(F.lit(1).alias("id_lote"), F.lit(1).alias("id_base"), F.col("id").alias("id_fornecedor"))
    pair = spark.createDataFrame([(2, 1, 7), (2, 1, 8), (2, 1, 500_000)], crowd.schema)
    rows = competitor_counts(crowd.unionByName(pair)).groupBy("n_licitantes_contra").count().collect()
    assert {(r[0], r[1]) for r in rows} == {(99_999, 99_998), (100_000, 2), (2, 1)}
