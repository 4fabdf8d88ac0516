"""Approximate screens, company networks and bid scores against brute-force answers."""

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from procurisk import schemas
from procurisk.operators import features, models, networks, screening
from procurisk.operators.joins import attach_per_key
from procurisk.sources.tables import Tables


def test_competitor_counts_approx_within_error(spark, sf01):
    bids = Tables(spark, sf01).proposta
    approx = screening.competitor_counts_approx(bids)
    exact = features.competitor_counts(bids)
    j = approx.join(exact, ["id_base", "id_fornecedor"], "full").toPandas()
    assert j["n_licitantes_contra_aprox"].notna().all() and j["n_licitantes_contra"].notna().all()
    err = (j["n_licitantes_contra_aprox"] - j["n_licitantes_contra"]).abs() / j["n_licitantes_contra"]
    assert (err <= 0.05).mean() >= 0.95
    assert err.max() <= 0.15


def _rank_ok(values, got, q):
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact_rank) <= tol for r in ranks)


def test_unit_price_quantiles_ranks(spark, odd):
    t = Tables(spark, odd)
    got = screening.unit_price_quantiles_approx(t.proposta, t.lote).toPandas()
    b = t.proposta.where("id_avoid = 0 AND valor_unitario IS NOT NULL").join(
        t.lote.select("id_lote", "id_entidade"), "id_lote"
    ).select("id_base", "id_entidade", F.upper(F.trim("unidade")).alias("unidade"), "valor_unitario").toPandas()
    groups = {k: sorted(g["valor_unitario"]) for k, g in b.groupby(["id_base", "id_entidade", "unidade"], dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples():
        unit = r.unidade if r.unidade is not None else np.nan
        key = next(k for k in groups if k[0] == r.id_base and k[1] == r.id_entidade and (k[2] == unit or (k[2] != k[2] and unit != unit)))
        vals = groups[key]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


# Made-up register documents for the test: two phone chains, a shared person, a lone firm.
DOCS = [
    ("1", {"ddd_telefone_1": "111", "qsa": [{"identificador_de_socio": 2, "cnpj_cpf_do_socio": "***1**", "nome_socio": "ANA"}]}),
    ("2", {"ddd_telefone_1": "111", "qsa": []}),
    ("3", {"ddd_telefone_1": "", "qsa": [{"identificador_de_socio": 2, "cnpj_cpf_do_socio": "***1**", "nome_socio": "ANA"}]}),
    ("4", {"ddd_telefone_1": "222", "qsa": [{"identificador_de_socio": 2, "cnpj_cpf_do_socio": "***1**", "nome_socio": "Ana"}]}),
    ("5", {"ddd_telefone_1": "222", "qsa": [{"identificador_de_socio": 1, "cnpj_cpf_do_socio": "9", "nome_socio": "X"}]}),
    ("6", {"ddd_telefone_1": None, "qsa": [{"identificador_de_socio": 1, "cnpj_cpf_do_socio": "9", "nome_socio": "X"}]}),
    ("7", {"ddd_telefone_1": "333", "qsa": None}),
]


def test_company_link_components_small(spark):
    ts = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame(
        [(c, json.dumps(d), ts) for c, d in DOCS], schemas.TABLES["empresa_documento"]
    )
    got = sorted(tuple(r) for r in networks.company_link_components(raw).collect())
    a, b = "00000000000001", "00000000000004"
    assert got == [
        ("00000000000001", a, 3),
        ("00000000000002", a, 3),
        ("00000000000003", a, 3),
        ("00000000000004", b, 2),
        ("00000000000005", b, 2),
    ]


def test_a_phone_of_most_companies_is_spread_over_tasks(spark):
    edges = spark.range(0, 40_000, 1, 8).select(
        F.format_string("%014d", "id").alias("cnpj"),
        F.struct(
            F.lit("telefone").alias("tipo"),
            F.when(F.col("id") % 10 > 0, F.lit("11")).otherwise(F.col("id").cast("string")).alias("valor"),
            F.lit(None).cast("string").alias("nome"),
        ).alias("elo"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50000",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        smallest = edges.groupBy("elo").agg(F.min("cnpj").alias("menor"))
        joined = attach_per_key(edges, smallest, "elo")
        rows = joined.select("cnpj", "elo.valor", "menor", F.spark_partition_id().alias("tarefa")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    hot = [r for r in rows if r.valor == "11"]
    assert len({r.tarefa for r in hot}) > 1
    assert len(hot) == 36_000 and len(rows) == 40_000
    assert {r.menor for r in hot} == {"00000000000001"}


def test_company_link_components_match_union_find(spark, odd):
    raw = Tables(spark, odd).empresa_documento
    got = sorted(tuple(r) for r in networks.company_link_components(raw).collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members = {}
    for r in raw.collect():
        c = r.cnpj.zfill(14)
        d = json.loads(r.dados)
        for p in d.get("qsa") or []:
            if p.get("identificador_de_socio") == 2 and p.get("cnpj_cpf_do_socio") is not None and p.get("nome_socio") is not None:
                members.setdefault(("s", p["cnpj_cpf_do_socio"], p["nome_socio"]), set()).add(c)
        if d.get("ddd_telefone_1"):
            members.setdefault(("t", d["ddd_telefone_1"]), set()).add(c)
    linked = set()
    for cs in members.values():
        cs = sorted(cs)
        if len(cs) > 1:
            linked.update(cs)
            for c in cs[1:]:
                ra, rb = find(cs[0]), find(c)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    roots = {c: find(c) for c in linked}
    size = Counter(roots.values())
    assert got == sorted((c, r, size[r]) for c, r in roots.items())


def test_winning_bid_model_auc(spark, sf01):
    t = Tables(spark, sf01)
    scored = models.winning_bid_model(t.proposta, t.lote)
    labels = t.proposta.where(
        "id_avoid = 0 AND proposta_ganhadora IS NOT NULL AND valor IS NOT NULL AND id_lote % 2 = 1"
    )
    assert scored.count() == labels.count()
    pdf = scored.join(labels.select("id_proposta", "proposta_ganhadora").distinct(), "id_proposta").toPandas()
    assert pdf["probabilidade"].between(0, 1).all()
    pos = pdf["proposta_ganhadora"].astype(bool)
    ranks = pdf["probabilidade"].rank()
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.9


def test_price_anomaly_flags_the_outlier(spark):
    d = dt.date(2020, 1, 1)
    prices = [10.0, 10.5, 9.8, 10.2, 55.0]
    rows = [(i, 1, 7, i, 1.0, "UN", p, p, d, False, 0) for i, p in enumerate(prices)]
    rows.append((99, 1, 7, 99, 1.0, "UN", 500.0, 500.0, d, False, 1))  # invalid row: ignored
    bids = spark.createDataFrame(rows, schemas.PROPOSTA)
    lots = spark.createDataFrame([(7, 1, 1, 1, 5, 1.0, None, d)], schemas.LOTE)
    got = {r.id_proposta: r for r in models.bid_price_anomaly_score(bids, lots).collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    assert got[4].anomala and not any(got[i].anomala for i in range(4))


def test_company_link_components_match_sql(spark, sf01):
    from procurisk.plans import analytics_jobs
    from tests.oracle import assert_matches_sql

    assert_matches_sql(analytics_jobs.company_link_components_job(spark, sf01), "company_link_components", sf01)


def test_price_anomaly_score_matches_sql(spark, sf01):
    # Lots hold a handful of bids, where the approximate percentiles are exact.
    from procurisk.plans import analytics_jobs
    from tests.oracle import assert_matches_sql

    assert_matches_sql(analytics_jobs.bid_price_anomaly_score_job(spark, sf01), "bid_price_anomaly_score", sf01)


def test_unit_price_quantiles_match_sql_on_small_groups(spark, sf01):
    from procurisk.plans import analytics_jobs
    from tests.oracle import assert_matches_sql

    assert_matches_sql(analytics_jobs.unit_price_quantiles_approx_job(spark, sf01), "unit_price_quantiles_approx", sf01)
