"""Table-cleaning steps and keyed-load helpers on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pyspark.sql import functions as F

from procurisk.operators import cleaning


def test_conform_schema_renames_and_fills(spark):
    df = spark.createDataFrame([("1", "a", "x")], ["A", "B", "EXTRA"])
    target = StructType([StructField("a", IntegerType()), StructField("b", StringType()), StructField("c", StringType())])
    got = cleaning.conform_schema(df, target, rename="lower").collect()
    assert [tuple(r) for r in got] == [(1, "a", None)]
    with pytest.raises(ValueError):
        cleaning.conform_schema(df, target, rename=["only", "two"])
    with pytest.raises(ValueError):
        cleaning.conform_schema(df, target, rename="lower", allow_missing=False)


def test_normalize_names_and_tax_ids(spark):
    # made-up names and IDs for the test
    df = spark.createDataFrame(
        [(" joão  d'ávila ", "123.456.789-01", "000000000-4"), ("Ｍaria ﬁ", "***456789**", "-4"), (None, None, "")],
        ["nome", "cpf", "outro"],
    )
    got = cleaning.normalize_names(df, ["nome"], drop_quotes=True)
    got = cleaning.normalize_tax_ids(got, ["cpf"], keep="*", width=11)
    got = cleaning.normalize_tax_ids(got, ["outro"], width=11)
    rows = [tuple(r) for r in got.collect()]
    assert rows == [("JOAO DAVILA", "12345678901", None), ("MARIA FI", "***456789**", None), (None, None, None)]


def test_dates_amounts_recode_truncate(spark):
    df = spark.createDataFrame([("1/2/2020", "12,5", "PATRIOTA", "abcdefghij"), ("31/02/2020", "x", "PT", "ab")], ["d", "v", "p", "t"])
    lenient = cleaning.parse_dates(df, ["d"]).collect()
    assert [r.d for r in lenient] == [dt.date(2020, 2, 1), None]
    assert [r.d for r in cleaning.parse_dates(df, ["d"], to="int").collect()] == [20200201, None]
    ym = cleaning.parse_dates(spark.createDataFrame([("202303",)], ["m"]), ["m"], to="year_month").collect()[0]
    assert (ym.m_ano, ym.m_mes) == (2023, 3)
    assert [r.v for r in cleaning.parse_amounts(df, ["v"], strict=False).collect()] == [12.5, None]
    assert [r.p for r in cleaning.recode_values(df, "p", {"PATRIOTA": "PATRI"}).collect()] == ["PATRI", "PT"]
    assert [r.p for r in cleaning.recode_values(df, "p", {"PATRIOTA": "PATRI"}, unknown="null").collect()] == ["PATRI", None]
    assert [r.t for r in cleaning.truncate_text(df, ["t"], 6, "..").collect()] == ["abcd..", "ab"]
    assert [r.t for r in cleaning.truncate_text(df, ["t"], 3).collect()] == ["abc", "ab"]


def test_sanitize_nested_cleans_every_string(spark):
    schema = "id INT, rec STRUCT<nome: STRING, itens: ARRAY<STRING>, extra: MAP<STRING, STRING>>"
    rows = [
        (1, ("a\\q  'b'|c\x01", ["x\ty", " z "], {"k": 'say "hi"'})),
        (2, ("keeps \\n escape", [], {})),
        (3, None),
    ]
    got = {r.id: r.rec for r in cleaning.sanitize_nested(spark.createDataFrame(rows, schema), "rec").collect()}
    assert set(got) == {1, 2, 3} and got[2].nome == "keeps n escape" and got[3] is None
    assert got[1].nome == "a q b c" and list(got[1].itens) == ["x y", "z"] and got[1].extra["k"] == "say hi"


def test_extract_tax_ids(spark):
    # invented document text for the test
    text = "Partes: 123.456.789-01 e 12.345.678/0001-90; ref .111.222.333-44"
    df = spark.createDataFrame([(1, text), (2, "nenhum"), (3, None)], ["id", "t"])
    got = sorted((r.id, r.documento or "") for r in cleaning.extract_tax_ids(df, "t").collect())
    assert got == [(1, "12345678000190"), (1, "12345678901"), (2, ""), (3, "")]


def test_folding_equals_unicode_decomposition(spark):
    import sys
    import unicodedata

    from procurisk.functions.text import fold_ascii

    letters = [chr(c) for c in range(0x80, sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF]
    changed = [c for c in letters if any(ord(x) < 128 for x in unicodedata.normalize("NFKD", c))]
    rows = [(c, "".join(x for x in unicodedata.normalize("NFKD", c) if ord(x) < 128)) for c in [*changed, "漢", "ж", "a:b,c"]]
    df = spark.createDataFrame([(f"x{c}y", f"x{e}y") for c, e in rows], "t string, want string")
    assert df.where(fold_ascii(F.col("t")) != F.col("want")).count() == 0 and len(changed) > 2000
