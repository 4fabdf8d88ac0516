"""Detectors and matrices on small made-up tables with known answers."""

import datetime as dt

import pytest

from procurisk import schemas
from procurisk.operators import collusion, quality

DAY = dt.date(2023, 5, 1)
A, B, C = "11111111000101", "22222222000102", "33333333000103"


@pytest.fixture
def market(spark):
    """Bids (lot, supplier, value, won) and lots of two bids, one lot a day, in one source system."""
    def build(rows, base=1, repeat=1, day=DAY, n_bids=2):
        bids = [
            (i, base, lot, who, 1.0, "un", value, value, day, won, 0)
            for i, (lot, who, value, won) in enumerate(rows) for _ in range(repeat)
        ]
        lots = [(lot, base, lot, 1, n_bids, 1.0, 1.0, day) for lot in sorted({r[0] for r in rows})]
        return spark.createDataFrame(bids, schemas.PROPOSTA), spark.createDataFrame(lots, schemas.LOTE)

    return build


@pytest.fixture
def suppliers(spark):
    return spark.createDataFrame([(1, A, "A"), (2, B, "B"), (3, C, "C"), (4, A, "A again")], schemas.FORNECEDOR)


def test_shared_partner_counts_each_bid_once(spark, market, suppliers):
    rows = [r for lot in range(12) for r in ((lot, 1, 2e5, lot < 11), (lot, 2, 3e5, lot == 11))]
    partners = spark.createDataFrame(
        [(A, "12345678901", "ANA")] * 3 + [(B, "12345678901", "ANA"), (C, "12345678901", "EVA")],
        "cnpj string, documento_socio string, nome_socio string",
    )
    bids, lots = market(rows, repeat=2)
    [r] = collusion.collusion_shared_partner(bids, lots, suppliers, partners).collect()
    assert (r.cnpj_empresa_x, r.cnpj_empresa_y, r.n_lotes_juntos, r.n_x_ganhou, r.n_y_ganhou) == (A, B, 12, 11, 1)
    assert (r.valor_propostas_ganhadoras_x, r.valor_propostas_ganhadoras_y) == (2.2e6, 3e5)
    assert r.frequencia_vitorias_x == pytest.approx(11 / 12)


def test_price_ratio_shares_are_of_the_same_lots(spark, market, suppliers):
    here, there = ([r for lot in lots for r in ((lot, 1, 1e5, True), (lot, 2, 2e5, False))] for lots in ((1, 2), (3, 4, 5)))
    (b1, l1), (b2, l2) = market(here, base=1, repeat=3), market(there + [(6, 1, 1e5, False), (6, 2, 1e5, True)], base=2)
    got = collusion.collusion_price_ratio(b1.union(b2), l1.union(l2), suppliers).collect()
    assert {(r.cnpj_empresa_x, r.proporcao_valor_xy) for r in got} == {(A, 0.5), (B, 2.0)}
    for r in got:
        assert (r.n_bases, r.n_lotes_comum, r.n_lotes_mesma_simetria) == (2, 6, 5)
        assert {r.percentual_n_lotes_x_ganhou, r.percentual_n_lotes_y_ganhou} == {0.83, 0.0}
        assert max(r.valor_total_x_ganhou_simetria, r.valor_total_y_ganhou_simetria) == 5e5


@pytest.mark.parametrize("base", [1, 2])
def test_serial_loser_in_any_system(spark, market, suppliers, base):
    rows = [r for lot in range(4) for r in ((lot, 1, 10.0, True), (lot, 2, 20.0, False))]
    bids, lots = market(rows, base=base, repeat=2)
    # Many wins of another year don't hide those of this one.
    more, more_lots = market([(100 + i, 1, 1e6, True) for i in range(40)], base=base, day=dt.date(2022, 1, 1))
    none = spark.createDataFrame([], schemas.CONTRATO)
    [r] = collusion.collusion_top_loser(bids.union(more), lots.union(more_lots), none, suppliers).collect()
    assert (r.id_base, r.ano, r.cnpj_empresa_vencedora, r.cnpj_empresa_top_loser) == (base, 2023, A, B)
    assert (r.n_lotes_nao_competitivos_juntas, r.n_vitorias_sobre_esta_top_loser_nao_competitivo) == (4, 4)
    assert r.valor_total_vencido_sobre_esta_top_loser_nao_competitivo == 40.0


def test_validated_bids_are_all_kept(spark, market, suppliers):
    bids, lots = market([(1, 1, 5.0, True), (1, 9, 5.0, True), (2, 2, 0.0, False), (2, 3, 1.0, None)], repeat=2)
    aside, clean, counts = quality.bid_table_validation(spark, bids, lots, suppliers)
    assert aside.count() == 6 and clean.count() == 2 and clean.columns == bids.columns
    assert sorted(clean.union(aside.drop("motivo").select(*bids.columns)).collect(), key=str) == sorted(bids.collect(), key=str)
    assert {r.motivo: r.n_linhas for r in counts.collect()} == {
        "fornecedor_desconhecido": 2, "valor_invalido": 2, "ganhadora_nula": 2
    }
