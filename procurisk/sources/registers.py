"""Company register feed: one JSON document per company, re-sent on change.

``empresa_documento`` rows carry ``cnpj`` (leading zeros often lost), ``dados``
(the JSON document) and ``recebido_em`` (arrival time).  The document is
parsed once with a declared schema; Catalyst prunes the fields a query does
not use, so a two-column projection does not decode the partner list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from procurisk.functions.taxids import pad_left


def _fields(*names, kind=StringType()):
    return [StructField(n, kind, True) for n in names]


PARTNER_STRUCT = StructType(
    [
        StructField("identificador_de_socio", LongType(), True),
        *_fields("nome_socio", "cnpj_cpf_do_socio"),
        StructField("codigo_qualificacao_socio", LongType(), True),
        *_fields("qualificacao_socio", "data_entrada_sociedade"),
        StructField("codigo_faixa_etaria", LongType(), True),
        *_fields("faixa_etaria", "cpf_representante_legal", "nome_representante_legal"),
        StructField("codigo_qualificacao_representante_legal", LongType(), True),
        *_fields("qualificacao_representante_legal", "pais"),
        StructField("codigo_pais", LongType(), True),
    ]
)

ACTIVITY_STRUCT = StructType(
    [StructField("codigo", LongType(), True), StructField("descricao", StringType(), True)]
)

# Fields of one company document, as published by the federal tax office.
COMPANY_DOCUMENT = StructType(
    [
        *_fields("cnpj"),
        StructField("identificador_matriz_filial", LongType(), True),
        *_fields("descricao_identificador_matriz_filial", "razao_social", "nome_fantasia"),
        StructField("situacao_cadastral", LongType(), True),
        *_fields("descricao_situacao_cadastral", "data_situacao_cadastral"),
        StructField("codigo_natureza_juridica", LongType(), True),
        *_fields("data_inicio_atividade"),
        StructField("cnae_fiscal", LongType(), True),
        *_fields(
            "cnae_fiscal_descricao",
            "descricao_tipo_de_logradouro",
            "logradouro",
            "numero",
            "complemento",
            "bairro",
            "cep",
            "uf",
        ),
        StructField("codigo_municipio", LongType(), True),
        *_fields("municipio", "ddd_telefone_1", "ddd_telefone_2", "ddd_fax", "email"),
        StructField("capital_social", DoubleType(), True),
        *_fields("porte"),
        StructField("opcao_pelo_simples", BooleanType(), True),
        StructField("cnaes_secundarios", ArrayType(ACTIVITY_STRUCT), True),
        StructField("qsa", ArrayType(PARTNER_STRUCT), True),
    ]
)


def company_cnpj(col: Column | str = "cnpj") -> Column:
    """The register's CNPJ restored to 14 characters (longer values unchanged)."""
    return pad_left(col, 14)


def iso_date(col: Column) -> Column:
    """A ``yyyy-MM-dd`` text parsed leniently: unparsable text gives null."""
    return F.try_to_date(col, "yyyy-MM-dd")


def with_document(raw: DataFrame) -> DataFrame:
    """Add ``doc``, the parsed JSON struct, and the padded ``cnpj``."""
    return raw.select(
        company_cnpj("cnpj").alias("cnpj"),
        F.from_json("dados", COMPANY_DOCUMENT).alias("doc"),
        "recebido_em",
    )


def as_documents(df: DataFrame) -> DataFrame:
    """Parsed documents (``cnpj``, ``doc``, ``recebido_em``) from raw feed rows, or
    ``df`` itself when it already holds parsed documents (a stored copy).

    Storing the parsed documents once lets every register model read typed
    fields, and Parquet's nested-column pruning reads only the fields each
    model needs, instead of decoding every JSON document again.
    """
    return df if "doc" in df.columns else with_document(df)


def _count(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def parse_company_documents(raw: DataFrame) -> DataFrame:
    """One typed company row per register document, re-sent documents included."""
    doc = as_documents(raw)
    return doc.select(
        "cnpj",
        F.col("doc.razao_social").alias("razao_social"),
        F.col("doc.uf").alias("uf"),
        F.col("doc.ddd_telefone_1").alias("ddd_telefone_1"),
        F.col("doc.cnae_fiscal").cast("string").alias("cnae_fiscal"),
        F.col("doc.capital_social").alias("capital_social"),
        iso_date(F.col("doc.data_inicio_atividade")).alias("data_inicio_atividade"),
        _count(F.col("doc.cnaes_secundarios")).alias("n_cnaes_secundarios"),
        _count(F.col("doc.qsa")).alias("n_socios"),
        "recebido_em",
    )


def parse_partners(raw: DataFrame) -> DataFrame:
    """One row per element of every document's partner list (``qsa``).

    Documents without partners give no rows; a company re-sent three times
    lists its partners three times, as the feed does.
    """
    doc = as_documents(raw)
    return doc.select("cnpj", "recebido_em", F.explode("doc.qsa").alias("p")).select(
        "cnpj",
        F.col("p.cnpj_cpf_do_socio").alias("documento_socio"),
        F.col("p.nome_socio").alias("nome_socio"),
        F.col("p.identificador_de_socio").cast("int").alias("identificador_de_socio"),
        F.col("p.qualificacao_socio").alias("qualificacao_socio"),
        iso_date(F.col("p.data_entrada_sociedade")).alias("data_entrada_sociedade"),
        F.col("p.data_entrada_sociedade").alias("data_entrada_texto"),
        "recebido_em",
    )


def company_activity_codes(raw: DataFrame) -> DataFrame:
    """Every (cnpj, activity code) of any document, main or secondary.

    Codes are 7-character zero-padded text.  ``principal`` is true when the
    code is the main activity of any document of the company.
    """
    doc = as_documents(raw)
    main = F.array(F.struct(F.col("doc.cnae_fiscal").alias("code"), F.lit(True).alias("main")))
    secondary = F.transform(
        F.coalesce(F.col("doc.cnaes_secundarios"), F.array().cast(ArrayType(ACTIVITY_STRUCT))),
        lambda a: F.struct(a["codigo"].alias("code"), F.lit(False).alias("main")),
    )
    codes = doc.select("cnpj", F.explode(F.concat(main, secondary)).alias("c")).where(
        F.col("c.code").isNotNull()
    )
    return codes.groupBy("cnpj", pad_left(F.col("c.code").cast("string"), 7).alias("cnae")).agg(
        F.bool_or("c.main").alias("principal")
    )


def latest_company_documents(raw: DataFrame) -> DataFrame:
    """The current state of each company: its latest received document.

    Ties on arrival time go to the greatest document text.  Only the kept
    document is parsed; the choice is a map-side ``max`` over a struct, so a
    company re-sent many times never gathers its documents in one place.
    """
    latest = raw.groupBy(company_cnpj("cnpj").alias("cnpj")).agg(
        F.max(F.struct("recebido_em", "dados")).alias("k"), F.count(F.lit(1)).alias("n_documentos")
    )
    doc = latest.select(
        "cnpj",
        F.from_json("k.dados", COMPANY_DOCUMENT).alias("doc"),
        "n_documentos",
        F.col("k.recebido_em").alias("recebido_em"),
    )
    return doc.select(
        "cnpj",
        F.col("doc.razao_social").alias("razao_social"),
        F.col("doc.uf").alias("uf"),
        F.col("doc.ddd_telefone_1").alias("ddd_telefone_1"),
        F.col("doc.capital_social").alias("capital_social"),
        iso_date(F.col("doc.data_inicio_atividade")).alias("data_inicio_atividade"),
        _count(F.col("doc.qsa")).alias("n_socios"),
        "n_documentos",
        "recebido_em",
    )


def company_phones(raw: DataFrame) -> DataFrame:
    """Distinct (cnpj, telefone) from ``ddd_telefone_1`` of every document; blanks dropped."""
    doc = as_documents(raw)
    return (
        doc.select("cnpj", F.col("doc.ddd_telefone_1").alias("telefone"))
        .where(F.col("telefone").isNotNull() & (F.col("telefone") != ""))
        .distinct()
    )


def company_founding(raw: DataFrame) -> DataFrame:
    """(cnpj, data_constituicao): founding dates found in any document."""
    doc = as_documents(raw)
    return (
        doc.select("cnpj", iso_date(F.col("doc.data_inicio_atividade")).alias("data_constituicao"))
        .distinct()
    )


HEADCOUNT_YEARS = list(range(2010, 2019))


def headcount_by_year(headcount: DataFrame, years: list[int] | None = None) -> DataFrame:
    """(cnpj, ano, n_funcionarios) rows pivoted to ``n_funcionarios_<year>`` columns.

    A company may declare a year twice, the second time corrected or unchanged:
    the greatest count stands, never the sum.  A year with no row stays null.
    The year list is fixed, so the pivot needs no extra pass to find it.
    """
    years = years or HEADCOUNT_YEARS
    wide = headcount.groupBy("cnpj").pivot("ano", years).agg(F.max("n_funcionarios"))
    return wide.select(
        "cnpj", *[F.col(str(y)).cast("long").alias(f"n_funcionarios_{y}") for y in years]
    )


def partners_with_people(partners: DataFrame, people: DataFrame) -> DataFrame:
    """Partners whose masked CPF (``***dddddd**``) is replaced by the full CPF of a registered person.

    ``people`` holds (cpf, nome).  A person matches by CPF digits 4 to 9 and the
    exact name.  ``n_pessoas`` counts the matches: none leaves the ID as stored, and
    with several (namesakes that can't be told apart) the partner has a row for each.
    Companies and partners without a name match nobody.  People are grouped by
    that key first, so the join itself never multiplies partners.
    """
    keyed = (
        people.where("nome is not null and cpf is not null")
        .groupBy(F.substring("cpf", 4, 6).alias("_digits"), F.col("nome").alias("_name"))
        .agg(F.collect_list("cpf").alias("_cpfs"))
    )
    digits = F.regexp_extract("documento_socio", r"^\*{3}(\d{6})\*{2}$", 1)
    found = partners.join(keyed, (digits == F.col("_digits")) & (F.col("nome_socio") == F.col("_name")), "left")
    ids = F.coalesce("_cpfs", F.array("documento_socio"))
    kept = [c for c in partners.columns if c != "documento_socio"]
    rows = found.select(*kept, F.coalesce(F.size("_cpfs"), F.lit(0)).cast("long").alias("n_pessoas"), F.explode(ids).alias("documento_socio"))
    return rows.select(*partners.columns, "n_pessoas")
