"""Warrant flattening on a made-up detail record."""

import datetime as dt
import json

from procurisk.sources.warrants import WARRANT_COLUMNS, flatten_warrants


def test_flatten_warrants(spark):
    # invented warrant for the test
    rec = {
        "id": 77, "numeroPeca": "0001", "numeroProcesso": " 123 ", "tipoPeca": {"id": 1}, "status": {"descricao": "Pendente"},
        "pessoa": {"id": 5, "outrosNomes": [{"nome": "josé  d'almeida"}, {"nome": "outro"}], "nomeMae": [{"nome": "Maria"}],
                   "dataNascimento": [{"dataNascimento": "02/03/1980"}],
                   "dadosGeraisPessoa": {"naturalidade": {"nome": "Belém", "uf": {"sigla": "PA"}}}},
        "magistrado": "Dra. Ána", "tempoPenaAno": 4, "sinteseDecisao": "Prisão   \\q preventiva|x",
        "dataExpedicao": "2021-05-06T00:00:00", "tipificacaoPenal": [{"rotulo": "Roubo"}, {"rotulo": "Furto"}],
        "recaptura": "Não",
    }
    big = dict(rec, id=78, sinteseDecisao="a" * 70000, tipificacaoPenal=[])
    raw = spark.createDataFrame(
        [(json.dumps(r), dt.date(2024, 1, 1), dt.date(2024, 1, 2)) for r in (rec, big)],
        ["detalhes", "data_raspagem", "data_visto_em"],
    )
    rows = {r.id: r for r in flatten_warrants(raw).collect()}
    a = rows["77"]
    assert len(a) == len(WARRANT_COLUMNS) == 39
    assert (a.nome, a.nome_mae, a.nome_pai, a.data_nascimento) == ("JOSE D ALMEIDA", "MARIA", None, "1980-03-02")
    assert (a.numero_processo, a.municipio_nascimento, a.uf_nascimento, a.magistrado) == ("123", "Belém", "PA", "DRA. ANA")
    assert (a.tempo_pena_ano, a.tempo_pena_mes, a.sintese_decisao, a.data_expedicao) == ("4", "0", "Prisão q preventiva x", "2021-05-06")
    assert json.loads(a.tipificacoes) == ["Roubo", "Furto"] and a.recaptura == "N"
    b = rows["78"]
    assert b.sintese_decisao == "a" * 70000 and b.tipificacoes is None
