"""Register loads on small hand-built raw rows (all names and IDs are made up)."""

import datetime as dt


from pyspark.sql import functions as F

from procurisk.sources import register_loads as rl
from procurisk.sources.registers import headcount_by_year


def test_sanction_lists_stack_in_one_layout(spark):
    ceis = spark.createDataFrame(
        [("12345678000190", "J", "CGU", "DF", "Lei 1", "01/02/2020", "31/13/2020", "Nacional")],
        ["CPF OU CNPJ DO SANCIONADO", "TIPO DE PESSOA", "ÓRGÃO SANCIONADOR", "UF ÓRGÃO SANCIONADOR",
         "FUNDAMENTAÇÃO LEGAL", "DATA INÍCIO SANÇÃO", "DATA FINAL SANÇÃO", "ABRAGÊNCIA DEFINIDA EM DECISÃO JUDICIAL"],
    )
    cepim = spark.createDataFrame([("11111111000111", "MIN", "contas")], "`CNPJ ENTIDADE` string, `ÓRGÃO CONCEDENTE` string, `MOTIVO DO IMPEDIMENTO` string")
    got = rl.sanctions({"CEIS": ceis, "CEPIM": cepim}, "2024-01-31")
    assert got.columns == rl.SANCTION_COLUMNS
    rows = {r.base_origem: r for r in got.collect()}
    assert rows["CEIS"].inicio_punicao == dt.date(2020, 2, 1) and rows["CEIS"].fim_punicao is None
    assert rows["CEIS"].abrangencia == "Nacional" and rows["CEIS"].tipo_punicao is None
    assert rows["CEPIM"].tipo_documento == "J" and rows["CEPIM"].inicio_punicao is None
    assert rows["CEPIM"].data_coleta == dt.date(2024, 1, 31)


def test_benefit_programmes(spark):
    bpc = spark.createDataFrame(
        [("202301", "12345678901", "***.456.789-**", " josé   da  silva ", "1.412,00".replace(".", "")),
         ("202301", "-1", "***.111.222-**", "X", "10,00"),
         ("202302", None, None, "Ana", "5,50")],
        "`MÊS REFERÊNCIA` string, `NIS BENEFICIÁRIO` string, `CPF BENEFICIÁRIO` string, `NOME BENEFICIÁRIO` string, `VALOR PARCELA` string",
    )
    peti = spark.createDataFrame([("202212", "555", None, "3,00")], "`MÊS REFERÊNCIA` string, `NIS FAVORECIDO` string, `NOME FAVORECIDO` string, `VALOR PARCELA` string")
    got = rl.benefits({"bpc": bpc, "peti": peti}).orderBy("id_tipo_beneficio", "ano_referencia", "mes_referencia").collect()
    assert [(r.id_tipo_beneficio, r.nis_beneficiario, r.ano_referencia, r.mes_referencia, r.cpf_beneficiario_anonimizado, r.nome_beneficiario, r.valor_parcela) for r in got] == [
        ("bpc", "12345678901", 2023, 1, "***456789**", "JOSE DA SILVA", 1412.0),
        ("bpc", None, 2023, 2, None, "ANA", 5.5),
        ("peti", "555", 2022, 12, None, "", 3.0),
    ]


def test_candidacies_group_and_flag(spark):
    raw = spark.createDataFrame(
        [("2018", "SP", "SAO PAULO", "joão", "123", "PATRIOTA", "001", "1", "deputado", "10"),
         ("2018", "SP", "SAO PAULO", "JOAO X", "123", "PATRIOTA", "002", "4", "deputado", "10"),
         ("2018", "RJ", "RIO", "maria", "", "PT", "003", "5", "senador", "13")],
        ["ANO_ELEICAO", "SG_UF", "NM_UE", "NM_CANDIDATO", "NR_CPF_CANDIDATO", "SG_PARTIDO",
         "NR_TITULO_ELEITORAL_CANDIDATO", "CD_SIT_TOT_TURNO", "DS_CARGO", "NR_CANDIDATO"],
    )
    got = sorted(rl.candidacies(raw, 2018).collect(), key=lambda r: r.nome)
    assert all(r.ano == 2018 for r in got)
    assert [(r.cpf, r.nome, r.partido, r.cargo, r.eleito, r.municipio) for r in got] == [
        ("00000000123", "JOAO X", "PATRI", "DEPUTADO", True, ""),
        (None, "MARIA", "PT", "SENADOR", False, ""),
    ]


def test_resolve_identity_first_unique_rule(spark):
    people = spark.createDataFrame(
        [("111", "ANA", "1990-01-01", "BIA"), ("222", "ANA", "1990-01-01", "CAROL"), ("333", "RUI", None, "EVA")],
        "cpf string, nome string, data_nascimento string, nome_mae string",
    )
    records = spark.createDataFrame(
        [(1, None, "ANA", "1990-01-01", "BIA"), (2, "", "ANA", "1990-01-01", None), (3, None, "RUI", "2000-01-01", None),
         (4, "999", "ANA", "1990-01-01", "BIA")],
        "id int, cpf string, nome string, data_nascimento string, nome_mae string",
    )
    got = {r.id: (r.cpf, r.regra_cpf) for r in rl.resolve_identity(records, people).collect()}
    assert got == {1: ("111", "nome_nascimento_mae"), 2: ("", None), 3: ("333", "nome"), 4: ("999", None)}


def test_identity_rules_read_the_register_once(spark, sf001):
    people = spark.read.parquet(f"{sf001}/pessoa.parquet").withColumn("data_nascimento", F.col("data_nascimento").cast("string"))
    records = people.limit(20).withColumn("cpf", F.lit(None).cast("string"))
    found = rl.resolve_identity(records, people)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert found.where("cpf is not null").count() > 10


def test_size_bounded_slices(spark):
    rows = [("SP", "A", "x")] * 5 + [("SP", "B", "y")] * 2 + [("RJ", "C", "z")] * 3 + [("SP", "A", "w")] * 1
    df = spark.createDataFrame(rows, ["uf", "cidade", "orgao"])
    got = sorted((r.uf, r.cidade, r.orgao, r.n, r.primeira_linha) for r in rl.size_bounded_slices(df, ["uf", "cidade", "orgao"], cap=4, desc_above=3).collect())
    assert got == [
        ("RJ", None, None, 3, 1),
        ("SP", "A", "w", 1, 1),
        ("SP", "A", "x", 2, 1),
        ("SP", "A", "x", 3, 3),
        ("SP", "B", None, 2, 1),
    ]


def test_offence_taxonomy_and_headcount(spark):
    raw = spark.createDataFrame([("ROUBO", "CP, 157, caput | CP, 157, §2;"), ("FURTO", "CP,155")], ["id", "regra"])
    got = sorted((r.conjunto, r.alternativa, r.lei, r.artigo, list(r.qualificadores), r.termina_ponto_virgula) for r in rl.offence_taxonomy(raw).collect())
    assert got == [("FURTO", 0, "CP", "155", [], False), ("ROUBO", 0, "CP", "157", ["caput"], True), ("ROUBO", 1, "CP", "157", ["§2"], True)]
    many = spark.createDataFrame([("X", "CP,1," + ",".join(map(str, range(120))))], ["id", "regra"])
    assert len(rl.offence_taxonomy(many).first().qualificadores) == 120
    hc = spark.createDataFrame([("1", 2010, 5), ("1", 2010, 1), ("1", 2018, 0), ("2", 2015, 7)], ["cnpj", "ano", "n_funcionarios"])
    wide = {r.cnpj: r for r in headcount_by_year(rl.headcount_rows(hc)).collect()}
    assert wide["00000000000001"].n_funcionarios_2010 == 5 and wide["00000000000001"].n_funcionarios_2011 is None
    assert wide["00000000000002"].n_funcionarios_2015 == 7 and len(wide["00000000000002"]) == 10


def test_simple_register_loads(spark):
    b = rl.bankruptcies(spark.createDataFrame([("12.345.678/0001-90",), ("345678000190",)], ["cnpj"])).collect()
    assert [r.cnpj for r in b] == ["12345678000190", "00345678000190"]
    bp = rl.barred_persons(spark.createDataFrame([("1", "A")], ["CPF", "NOME"]), spark.createDataFrame([("2", "B", "x")], ["CPF_CNPJ", "NOME", "PAS"]))
    assert sorted(bp.columns) == ["CPF_CNPJ", "NOME", "PAS"] and bp.count() == 2
    ia = rl.irregular_accounts(spark.createDataFrame([("123.456.789-01", "05/06/2021")], ["cpf_cnpj", "data_julgamento"]), "2024-01-01").collect()[0]
    assert (ia.cpf_cnpj, ia.data_julgamento, ia.data_observacao) == ("12345678901", dt.date(2021, 6, 5), dt.date(2024, 1, 1))


def test_exposed_persons_and_market_suspensions(spark):
    from procurisk.sources.files import scan_html_table

    raw = spark.createDataFrame(
        [("***.456.789-**", " joão ", "dep", "Deputado", "1", "Câmara", "01/02/2019", "", "31/01/2025")],
        "CPF string, Nome_PEP string, `Sigla_Função` string, `Descrição_Função` string, `Nível_Função` string, "
        "`Nome_Órgão` string, `Data_Início_Exercício` string, `Data_Fim_Exercício` string, `Data_Fim_Carência` string",
    )
    r = rl.exposed_persons(raw, "2024-01-01").collect()[0]
    assert (r.cpf_mascarado, r.nome, r.nome_orgao, r.data_inicio_exercicio, r.data_fim_exercicio, r.cpf_mascarado_prefix) == (
        "***456789**", "JOAO", "CAMARA", dt.date(2019, 2, 1), None, "456"
    )
    # a made-up suspension page for the test
    page = (
        "<table><tr><td>Número do Processo</td><td>Participante</td><td>Tipo de Decisão</td>"
        "<td>Data do Julgamento CVM</td><td>Data de vigência da penalidade</td><td>Tempo de afastamento</td><td>Decisão</td></tr>"
        "<tr><td>19957.1/2020</td><td>Zé Ninguém</td><td>Inabilitação</td><td>10/03/2021</td><td>x</td><td>5 anos</td>"
        "<td class='xl70'><a href='/d.pdf'>ver</a></td></tr></table>"
    )
    rows = scan_html_table(spark.createDataFrame([("p", page)], ["page_id", "html"]))
    got = rl.market_suspensions(rows).collect()[0]
    assert (got.numero_processo, got.nome, got.data_julgamento, got.data_vigencia, got.link) == (
        "19957.1/2020", "ZE NINGUEM", dt.date(2021, 3, 10), None, "/d.pdf"
    )


def test_aircraft_and_embargoes(spark, tmp_path_factory):
    import json
    import os

    from procurisk.sources.files import scan_json_envelope

    raw = spark.createDataFrame([("12.345.678/0001-90", "123.456.789-01", " d'ávila táxi aéreo ", "Zé")], ["CPF_CNPJ", "CPF_CGC", "PROPRIETARIO", "NM_OPERADOR"])
    r = rl.aircraft(raw).collect()[0]
    assert (r.CPF_CNPJ, r.CPF_CGC, r.PROPRIETARIO, r.NM_OPERADOR) == ("12345678000190", "12345678901", "DAVILA TAXI AEREO", "ZE")
    folder = str(tmp_path_factory.mktemp("embargo"))
    with open(os.path.join(folder, "e.json"), "w") as fh:
        json.dump({"data": [{"SEQ_TAD": "1", "UF": "PA", "EXTRA": "x"}, {"SEQ_TAD": "2"}]}, fh)
    items = scan_json_envelope(spark, os.path.join(folder, "e.json"), rl.embargo_item_schema(), "data")
    got = rl.embargoes(items)
    assert len(got.columns) == 51 and got.columns[0] == "seq_tad"
    assert sorted((x.seq_tad, x.uf) for x in got.collect()) == [("1", "PA"), ("2", None)]


def test_financial_institutions(spark):
    banks = spark.createDataFrame([("1234567", 1), ("1234567", 1), ("7654321", 2), (None, 1)], "CNPJ string, id_segmento int")
    segments = spark.createDataFrame([(1, "Bancos Múltiplos"), (2, "")], "id int, nome string")
    insurers = spark.createDataFrame([("33000000000100", 5), ("", 5)], "entcgc string, mercodigo int")
    markets = spark.createDataFrame([(5, "Seguros")], "Codigo int, Descricao string")
    got = sorted((r.cnpj_raiz, r.segmento) for r in rl.financial_institutions(banks, segments, insurers, markets, "2024-01-01").collect())
    assert got == [("01234567", "BANCOS MULTIPLOS"), ("33000000", "SEGUROS")]


def test_enforcement_decisions(spark):
    # a made-up decision page for the test
    html = (
        "<html><div class='documentDescription'>Fulano (CPF 123.456.789-01) e Empresa X (12.345.678/0001-90)</div>"
        "<div id='content-core'><p>Processo</p>\nData do julgamento: 5/3/2021\n<p>DECISÃO: multa</p><br></div></html>"
    )
    pages = spark.createDataFrame(
        [("https://x/pas-2020-0042", html), ("https://x/pas-7", "<div id='content-core'>sem marcador</div>")],
        ["url", "html"],
    )
    got = sorted(
        (r.numero_processo, r.documento_interessado or "", r.decisao, r.data_julgamento)
        for r in rl.enforcement_decisions(pages, "2024-01-01").collect()
    )
    assert got == [
        ("20200042", "12345678000190", "DECISÃO: multa", dt.date(2021, 3, 5)),
        ("20200042", "12345678901", "DECISÃO: multa", dt.date(2021, 3, 5)),
        ("7", "", None, None),
    ]


def test_partners_with_people(spark):
    from procurisk.sources.registers import partners_with_people

    # made-up partners and people for the test
    partners = spark.createDataFrame(
        [("00000000000191", "***456789**", "ANA"), ("00000000000191", "***111111**", "RUI"), ("00000000000272", "12345678000190", "EMPRESA")],
        ["cnpj", "documento_socio", "nome_socio"],
    )
    people = spark.createDataFrame([("12345678901", "ANA"), ("99945678999", "ANA"), ("00011111100", "EVA")], ["cpf", "nome"])
    got = sorted(tuple(r) for r in partners_with_people(partners, people).collect())
    assert got == [
        ("00000000000191", "***111111**", "RUI", 0),
        ("00000000000191", "12345678901", "ANA", 2),
        ("00000000000191", "99945678999", "ANA", 2),
        ("00000000000272", "12345678000190", "EMPRESA", 0),
    ]
