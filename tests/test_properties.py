"""Plan shape and properties: no Cartesian products or Python evaluation in the risk
jobs, symmetric detectors, and results that do not depend on partitioning."""

import pytest

from procurisk.plans import collusion_jobs, matrix_jobs, risk_jobs
from tests.oracle import assert_same

RISK_JOBS = {
    "collusion_same_group": collusion_jobs.collusion_same_group_job,
    "collusion_same_phone": collusion_jobs.collusion_same_phone_job,
    "collusion_shared_partner": collusion_jobs.collusion_shared_partner_job,
    "collusion_price_difference": collusion_jobs.collusion_price_difference_job,
    "collusion_price_ratio": collusion_jobs.collusion_price_ratio_job,
    "partner_beneficiary": risk_jobs.partner_beneficiary_job,
    "contracts_during_sanction": risk_jobs.contracts_during_sanction_job,
    "supplier_matrix": matrix_jobs.supplier_matrix_job,
    "lot_matrix": matrix_jobs.lot_matrix_job,
    "buyer_supplier_matrix": matrix_jobs.buyer_supplier_matrix_job,
    "political_risk_network": matrix_jobs.political_risk_network_job,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", sorted(RISK_JOBS))
def test_no_cartesian_or_python(spark, sf001, name):
    plan = RISK_JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], name


@pytest.mark.parametrize("job", [collusion_jobs.collusion_same_group_job, collusion_jobs.collusion_same_phone_job])
def test_pair_detectors_are_symmetric(spark, sf01, job):
    # The same-group rule asks only x's document to have 14 characters, so the
    # property holds for pairs of clean documents.
    rows = job(spark, sf01).collect()
    assert rows
    pairs = {
        (r.id_base, r.cnpj_empresa_x, r.cnpj_empresa_y)
        for r in rows
        if len(r.cnpj_empresa_x) == 14 and len(r.cnpj_empresa_y) == 14
    }
    assert pairs and pairs == {(b, y, x) for b, x, y in pairs}


def test_price_difference_negates_when_sides_swap(spark, sf01):
    rows = collusion_jobs.collusion_price_difference_job(spark, sf01).collect()
    assert rows
    got = {(r.id_base, r.cnpj_empresa_x, r.cnpj_empresa_y, r.diferenca_valor_xy): r.n_lotes_mesma_simetria for r in rows}
    for (b, x, y, d), n in got.items():
        assert got.get((b, y, x, -d if d else 0.0)) == n


def test_matrix_does_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = matrix_jobs.supplier_matrix_job(spark, odd).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert_same(matrix_jobs.supplier_matrix_job(spark, odd), few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _rows(df):
    return sorted((tuple("" if v is None else v for v in r) for r in df.collect()), key=repr)
