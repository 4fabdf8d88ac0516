"""Award patterns against SQL and on a few made-up rows."""

import datetime as dt

import pytest

from procurisk.operators import awards
from procurisk.plans import award_jobs
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["contract_splitting", "winner_rotation", "donor_contract_return"])
def test_matches_sql(spark, sf01, odd, name):
    for d in (sf01, odd):
        assert_matches_sql(getattr(award_jobs, f"{name}_job")(spark, d), name, d)


def test_perfect_turns_across_months(spark):
    day = dt.date(2024, 1, 20)
    lots = spark.createDataFrame(
        [(i, 1, 7, day + dt.timedelta(days=9 * i)) for i in range(6)], "id_lote long, id_base int, id_entidade long, data date"
    )
    bids = spark.createDataFrame(
        [(i, 1, f, f == 10 + i % 2, 0) for i in range(6) for f in (10, 11) for _ in range(2)],
        "id_lote long, id_base int, id_fornecedor long, proposta_ganhadora boolean, id_avoid int",
    )
    [r] = awards.winner_rotation(bids, lots).collect()
    assert (r.n_lotes, r.n_vitorias_x, r.n_vitorias_y, r.n_trocas, r.taxa_troca) == (6, 3, 3, 5, 1.0)


def test_split_purchases(spark):
    first = dt.date(2024, 1, 1)
    rows = [(1, 2, 3, 10000.0, first + dt.timedelta(days=d), 0) for d in (0, 0, 30, 61)]
    contracts = spark.createDataFrame(
        rows, "id_base int, id_entidade long, id_fornecedor long, valor double, data date, id_avoid int"
    )
    [r] = awards.contract_splitting(contracts).collect()
    assert (r.inicio, r.fim, r.n_contratos, r.valor_total) == (first, dt.date(2024, 1, 31), 3, 30000.0)
