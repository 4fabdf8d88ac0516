"""Risk matrices against DuckDB oracles and against the upstream models they summarise."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from procurisk.operators import features
from procurisk.plans import matrix_jobs
from procurisk.plans.matrix_jobs import RiskModels
from tests.oracle import assert_matches_sql, duckdb_frame, rows_of


def assert_same_frames(got, expected):
    cols = list(expected.columns)
    assert list(got.columns) == cols and rows_of(got, cols) == rows_of(expected, cols)


def test_party_ties_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_matches_sql(matrix_jobs.party_ties_job(spark, d), "party_ties", d)


@pytest.fixture(scope="module")
def models(spark, sf01):
    return RiskModels(spark, sf01)


def _cnpjs(df, col="cnpj", where=None):
    if where is not None:
        df = df.where(where)
    return {r[0] for r in df.select(col).distinct().collect()} - {None}


def test_supplier_matrix_keys_and_measures(spark, sf01, models):
    m = models.supplier_matrix.toPandas()
    assert len(m.columns) == 78
    keys = duckdb_frame(
        "SELECT DISTINCT k.id_base, k.id_fornecedor FROM (SELECT id_base, id_fornecedor FROM contrato "
        "UNION SELECT id_base, id_fornecedor FROM proposta) k JOIN fornecedor f USING (id_fornecedor)",
        sf01,
    )
    assert len(m) == len(keys) and not m.duplicated(["id_base", "id_fornecedor"]).any()
    prof = features.supplier_bid_profile(models.t.proposta, models.t.lote).toPandas()
    j = m.merge(prof, on=["id_base", "id_fornecedor"], suffixes=("", "_p"))
    assert len(j) > 0
    for c in ["n_propostas", "n_propostas_ganhadoras", "valor_total_propostas", "taxa_vitorias"]:
        assert ((j[c] - j[f"{c}_p"]).abs() < 1e-6).all(), c
    assert (m.loc[~m.set_index(["id_base", "id_fornecedor"]).index.isin(prof.set_index(["id_base", "id_fornecedor"]).index), "n_propostas"] == 0).all()
    assert set(m["data_primeira_proposta"].map(len)) <= {0, 10}


def test_idle_companies_reach_the_network(spark, sf01):
    """Companies that never declared an employee are a risk of their politicians."""
    m = RiskModels(spark, sf01)
    idle = m.headcount.where("greatest(" + ", ".join(m.headcount.columns[1:]) + ") = 0")
    marked = m.network.where("riscos like '%sem_funcionario%'").select("cnpj").distinct()
    assert marked.count() > 0 and marked.join(idle, "cnpj", "left_anti").count() == 0
    staffed = m.supplier_matrix.join(m.headcount.select("cnpj", F.col("n_funcionarios_2014").alias("n")), "cnpj")
    assert staffed.where("n is not null").count() > 0 and staffed.where("n_funcionarios_2014 <> n").count() == 0


def test_lot_matrix_counts_from_supplier_matrix(spark, odd):
    m = RiskModels(spark, odd)
    lots = matrix_jobs.lot_matrix_job(spark, odd).toPandas()
    sm = m.supplier_matrix.select("id_base", "id_fornecedor", "socio_politico", "empresa_top_loser").toPandas()
    bids = m.t.proposta.where("id_avoid = 0").toPandas().merge(sm, on=["id_base", "id_fornecedor"], how="left")
    exp = bids.groupby("id_lote").agg(
        n=("socio_politico", "sum"), t=("empresa_top_loser", "sum"), mx=("valor_unitario", "max")
    )
    got = lots.set_index("id_lote").loc[exp.index]
    assert len(lots) == len(exp)
    assert (got["n_empresas_socio_politico"] == exp["n"]).all()
    assert (got["n_empresas_top_losers"] == exp["t"]).all()
    assert ((got["proposta_unit_max"] - exp["mx"]).abs() < 1e-9).all()
    zero = lots["num_propostas"].fillna(0) == 0
    assert lots.loc[zero, "proporcao_empresas_socio_politico"].isna().all()


def test_politician_matrix_numbering_and_network(spark, sf01):
    pm = matrix_jobs.politician_matrix_job(spark, sf01).toPandas()
    assert len(pm) > 0
    ordered = pm.sort_values(["id_base", "cpf_politico"])
    assert list(ordered["id_politico"]) == list(range(1, len(pm) + 1))
    assert ((pm["valor_total_contratos"] > 0) <= (pm["n_empresas_contratadas"] > 0)).all()
    net = matrix_jobs.political_risk_network_job(spark, sf01).toPandas()
    assert len(net) > 0 and not net.duplicated(["id_base", "cpf_politico", "cnpj"]).any()
    assert net["riscos"].str.len().gt(0).all() and net["conexoes"].str.len().gt(0).all()
