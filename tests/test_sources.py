"""File and page sources on small files written by the test."""

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql.types import StringType, StructField, StructType
from procurisk.sources import files, raw_lines
from procurisk.sources.sanction_archives import load_sanction_archives


def _scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_scan_delimited_latin1_keeps_text(spark):
    d = _scratch()
    with open(os.path.join(d, "a.csv"), "w", encoding="latin-1") as fh:
        fh.write('CPF;NOME;VALOR\n00012345678;"JOSÉ; SILVA";NA\n')
    rows = files.scan_delimited(spark, d, sep=";", encoding="latin1").collect()
    assert [tuple(r) for r in rows] == [("00012345678", "JOSÉ; SILVA", "NA")]


def test_archives_and_banner_lines(spark):
    d = _scratch()
    with zipfile.ZipFile(os.path.join(d, "lista.zip"), "w") as zf:
        zf.writestr("AC.csv", "A;B\n1;x\n2;y\n".encode("latin-1"))
        zf.writestr("BR.csv", "A;B;C\n3;ç;9\n".encode("latin-1"))
        zf.writestr("leia.txt", "ignore")
    with open(os.path.join(d, "plain.txt"), "w", encoding="latin-1") as fh:
        fh.write("Atualizado em 01/01/2024\nA;B\n4;z\n")
    lines = raw_lines.archive_lines(raw_lines.listed(spark, os.path.join(d, "*.zip")), os.path.join(d, "lines"))
    got = raw_lines.named_records(lines, ["A", "B"]).collect()
    assert sorted((r.A, r.B, r.membro) for r in got) == [("1", "x", "AC.csv"), ("2", "y", "AC.csv"), ("3", "ç", "BR.csv")]
    pre = raw_lines.scan_banner_files(spark, os.path.join(d, "plain.txt"), ["A", "B"], skip=1).collect()
    assert [(r.A, r.B) for r in pre] == [("4", "z")]


def test_releases_with_other_headers_load_together(spark):
    d = _scratch()
    with zipfile.ZipFile(os.path.join(d, "old.zip"), "w") as zf:
        zf.writestr("1.csv", '"MÊS REFERÊNCIA";"VALOR PARCELA"\n"202001";"1,5"\n"202002";"two\nlines; one ""field"""\n'.encode("latin-1"))
    with zipfile.ZipFile(os.path.join(d, "new.zip"), "w") as zf:
        zf.writestr("2.csv", "valor_pago;novidade;mes_referencia\r\n7;x;202101\r\n\r\n8\r\n")
    lines = raw_lines.archive_lines(raw_lines.listed(spark, os.path.join(d, "*.zip")), os.path.join(d, "lines"))
    columns = {"mes": ["MÊS REFERÊNCIA"], "valor": ["VALOR PARCELA", "valor_pago"], "uf": ["UF"]}
    got = raw_lines.named_records(lines, columns).collect()
    assert sorted([(r.mes, r.valor, r.uf) for r in got], key=str) == [
        ("202001", "1,5", None), ("202002", 'two\nlines; one "field"', None), ("202101", "7", None), (None, "8", None),
    ]
    assert [tuple(r) for r in raw_lines.unknown_columns(lines, columns).collect()] == [("NOVIDADE", 1)]


def test_large_plain_files_are_split_without_losing_lines(spark):
    d = _scratch()
    # The banner and the header stand again as records further down; only the first ones go.
    rows = [f"{i};{'é' * (i % 40)}" for i in range(20_000)] + ["Banner", "N;T"]
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(d, name), "w", encoding="latin-1") as fh:
            fh.write("\r\n".join(["Banner", "N;T", *rows]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60000")
    try:
        found = raw_lines.scan_banner_files(spark, d, ["N", "T"], skip=1)
        assert raw_lines.file_lines(spark, d).rdd.getNumPartitions() > 8
        got = found.groupBy("N", "T").count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = {(r.split(";")[0], r.split(";")[1] if ";" in r else None) for r in rows}
    assert {(r["N"], r["T"] or ("" if r["N"] != "Banner" else None)) for r in got} == want and {r["count"] for r in got} == {2}


def test_a_collection_of_sanctions_loads_once(spark):
    d = _scratch()

    def archive(origin, day, *rows):
        os.makedirs(os.path.join(d, "in", origin), exist_ok=True)
        with zipfile.ZipFile(os.path.join(d, "in", origin, f"{day}_{origin}.zip"), "w") as zf:
            zf.writestr("lista.csv", "\n".join(rows).encode("latin-1"))

    # Made-up sanctions.
    archive("CEPIM", "20240131", "MOTIVO DO IMPEDIMENTO;CNPJ ENTIDADE;ÓRGÃO CONCEDENTE", "contas;11222333000144;FNDE")
    archive("AL", "20240131", "CNPJ DO SANCIONADO;ÓRGÃO SANCIONADOR;DATA DE INÍCIO DO ACORDO;DATA DE FIM DO ACORDO", "5;CGU;01/02/2020;sem data")
    load_sanction_archives(spark, f"{d}/in", f"{d}/out")
    archive("CEPIM", "20240229", "CNPJ ENTIDADE;MOTIVO DO IMPEDIMENTO;ÓRGÃO CONCEDENTE", "9;outro;MEC")
    for _ in range(2):
        table = load_sanction_archives(spark, f"{d}/in", f"{d}/out")
    got = table.select("documento", "tipo_documento", "orgao_punicao", "base_origem", "inicio_punicao", "fim_punicao", "data_coleta")
    first, second = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    assert sorted(map(tuple, got.collect())) == [
        ("11222333000144", "J", "FNDE", "CEPIM", None, None, first),
        ("5", "J", "CGU", "AL", dt.date(2020, 2, 1), None, first),
        ("9", "J", "MEC", "CEPIM", None, None, second),
    ]


def test_scan_json_envelope(spark):
    d = _scratch()
    with open(os.path.join(d, "e.json"), "w") as fh:
        fh.write('{"data": [{"a": "1"}, {"a": "2"}], "total": 2}')
    with open(os.path.join(d, "t.json"), "w") as fh:
        fh.write('[{"a": "3"}]')
    item = StructType([StructField("a", StringType())])
    assert [r.a for r in files.scan_json_envelope(spark, os.path.join(d, "e.json"), item, "data").collect()] == ["1", "2"]
    assert [r.a for r in files.scan_json_envelope(spark, os.path.join(d, "t.json"), item).collect()] == ["3"]


# A made-up page for the test: a table whose last column links the decision.
PAGE = """<html><body><p>x</p><table><tbody>
<tr><td>Nome</td><td>Prazo</td><td>Decisão</td></tr>
<tr><td>FULANO  DE TAL</td><td>10 anos</td><td class="xl70"><a href="/d/1.pdf">ver</a></td></tr>
<tr><td>BELTRANO</td><td>5 anos</td><td class="xl70"><a href="/d/2.pdf">ver</a></td></tr>
</tbody></table><table><tr><td>other</td></tr></table>
<div class="tile tileHeadline"> <a href="/pas/123">PAS 123</a></div>
<div class="tileHeadline"><a href="/pas/456">PAS 456</a></div>
<script>arquivos.push({"ano": "2024", "mes": "03", "dia": "07"});arquivos.push({"ano": "2024", "mes": "02", "dia": "01"});</script>
</body></html>"""


def test_pages(spark):
    pages = spark.createDataFrame([("p1", "https://x/dl", PAGE)], ["page_id", "url", "html"])
    rows = files.scan_html_table(pages).collect()
    assert [(r.linha, r.campos["Nome"], r.link) for r in rows] == [(1, "FULANO DE TAL", "/d/1.pdf"), (2, "BELTRANO", "/d/2.pdf")]
    links = files.extract_listing_links(pages).collect()
    assert [(r.posicao, r.link) for r in links] == [(0, "/pas/123"), (1, "/pas/456")]
    assert files.discover_releases(pages).collect()[0].url_arquivo == "https://x/dl/20240307"
    assert files.discover_releases(pages, grain="month").collect()[0].url_arquivo == "https://x/dl/202403"
