"""Loads of collected feeds: parsing, and the state after several collections.

All names, IDs and pages are made up for the tests.
"""

import datetime as dt
import json

import pytest

from procurisk.plans import feed_jobs
from tests.oracle import assert_same, duckdb_frame

D1, D2, D3 = (dt.date(2024, m, 1) for m in (1, 2, 3))


@pytest.fixture
def load(spark, tmp_path):
    def run(job, files, **tables):
        rows = [(i, day, source, url, text) for i, (day, source, url, text) in enumerate(files)]
        schema = "id_coleta long, data_coleta date, fonte string, url string, conteudo string"
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/coleta.parquet")
        for name, (data, ddl) in tables.items():
            spark.createDataFrame(data, ddl).write.parquet(f"{tmp_path}/{name}.parquet")
        return job(spark, str(tmp_path)).collect()

    return run


def _csv(*records):
    return "".join(";".join('"' + f.replace('"', '""') + '"' for f in r) + "\n" for r in records)


def test_newer_bankruptcy_rows_replace_older_ones(load):
    def page(*rows):
        return json.dumps([{"cnpj": c, "processo": p, "ocorrencia": o} for c, p, o in rows])

    rows = load(feed_jobs.bankruptcies_load_job, [
        (D1, "falencias", "u", page(("11.111.111/0001-11", "a", "old"), ("222", "b", "kept"))),
        (D2, "falencias", "u", page(("11.111.111/0001-11", "a", "new"))),
    ])
    assert {(r.cnpj, r.ocorrencia) for r in rows} == {("11111111000111", "new"), ("00000000000222", "kept")}


def test_spending_entry_loads_once_from_its_first_file(load):
    def line(code, payee, note):
        f = [""] * 28
        f[0], f[2], f[14], f[15] = code, "05/01/2024", payee, note
        return f

    rows = load(feed_jobs.spending_daily_load_job, [
        (D2, "liquidacao", "u2", _csv(line("L1", "later", ""), line("L2", "B", ""))),
        (D1, "liquidacao", "u1", _csv(line("L1", "first", 'a; "b"'))),
    ])
    assert {(r.codigo, r.favorecido, r.observacao) for r in rows} == {("L1", "first", 'a; "b"'), ("L2", "B", None)}
    assert {r.data_emissao for r in rows} == {dt.date(2024, 1, 5)}


def test_latest_release_in_any_order(load):
    def page(*days):
        return "".join('arquivos.push({"ano" : "%s", "mes" : "%s", "dia" : "%s", "origem" : "x"});' % d for d in days)

    rows = load(feed_jobs.release_discovery_job, [
        (D1, "lancamentos", "p/day", page(("2023", "12", "31"), ("2024", "02", "01"), ("2024", "01", "30"))),
        (D1, "lancamentos", "p/month", page(("2024", "03", ""), ("2023", "11", ""))),
        (D1, "lancamentos", "p/none", "<html></html>"),
    ])
    assert {r.url_arquivo for r in rows} == {"p/day/20240201", "p/month/202403"}


def test_warrants_keep_first_and_last_listing_and_find_a_cpf(load):
    detail = {"numeroProcesso": "9", "pessoa": {"outrosNomes": [{"nome": "Ána  Lua"}], "dataNascimento": [{"dataNascimento": "02/03/1980"}]}}
    listing = [(D3, [1]), (D1, [1, 2]), (D2, [1, 3])]
    rows = load(
        feed_jobs.warrant_identity_resolution_job,
        [(d, "mandados", "u", json.dumps([{"id": i, "numeroProcesso": "9"} for i in ids])) for d, ids in listing],
        mandado_detalhe=([(1, json.dumps(detail)), (2, json.dumps({**detail, "pessoa": None}))], "id_mandado long, dados string"),
        pessoa=([("123", "ANA LUA", "M", 19800302), ("456", "ANA LUA", "N", 19790101)],
                "cpf string, nome string, nome_mae string, data_nascimento int"),
    )
    got = {r.id: (r.data_raspagem, r.data_visto_em, r.cpf, r.metodo_identificacao_cpf) for r in rows}
    assert got == {"1": (D1, D3, "123", "nome_nascimento"), "2": (D1, D1, None, None)}


def test_known_suspensions_are_left_as_they_are(load):
    heads = ["Número do Processo", "Participante", "Tipo de Decisão", "Data do Julgamento CVM",
             "Data de vigência da penalidade", "Tempo de afastamento", "Decisão"]

    def page(*rows):
        return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in (heads, *rows)) + "</table>"

    old = ["1/2019", "José", "Suspensão", "01/02/2020", "Suspensa", "1 ano", ""]
    rows = load(feed_jobs.market_suspensions_load_job, [
        (D2, "afastamentos", "u", page([*old[:5], "9 anos", ""], ["2/2019", *old[1:]])),
        (D1, "afastamentos", "u", page(old)),
    ])
    assert {(r.numero_processo, r.nome, r.tempo_vigencia) for r in rows} == {("1/2019", "JOSE", "1 ano"), ("2/2019", "JOSE", "1 ano")}


def test_documents_behind_listed_links_are_known_until_collected(load):
    def page(*links):
        return "".join(f'<td class="xl70"><a href="{x}">Decisão</a></td>' for x in links)

    rows = load(feed_jobs.linked_documents_job, [
        (D1, "afastamentos", "https://a.example/list", page("/d/1", "https://b.example/2?x=1&amp;y=2")),
        (D2, "afastamentos", "https://a.example/list", page("/d/1")),
        (D2, "decisoes", "https://a.example/d/1", ""),
        (D3, "decisoes", "https://a.example/d/1", ""),
    ])
    assert {tuple(r) for r in rows} == {
        ("https://a.example/d/1", D1, D2, D2),
        ("https://b.example/2?x=1&y=2", D1, D1, None),
    }


def test_barred_persons_match_sql(spark, sf01):
    sql = """
    WITH r AS (
        SELECT data_coleta, unnest(from_json(conteudo->'value', '["json"]')) AS o FROM coleta WHERE fonte LIKE 'quadro_%'
    ), t AS (SELECT o->>'PAS' AS "PAS", coalesce(o->>'CPF', o->>'CPF_CNPJ') AS "CPF_CNPJ", o->>'Nome' AS "Nome", data_coleta FROM r)
    SELECT * FROM t QUALIFY data_coleta = max(data_coleta) OVER (PARTITION BY "PAS", "CPF_CNPJ")
    """
    got = feed_jobs.barred_persons_load_job(spark, sf01).select("PAS", "CPF_CNPJ", "Nome", "data_coleta")
    assert_same(got, duckdb_frame(sql, sf01))


JOBS = [n for n in dir(feed_jobs) if n.endswith("_job")]


@pytest.mark.parametrize("name", JOBS)
def test_every_feed_loads(spark, sf01, odd, name):
    assert getattr(feed_jobs, name)(spark, sf01).count() > 0
    assert getattr(feed_jobs, name)(spark, odd).count() >= 0
