"""Arrest warrants: listings, detail records flattened to 39 columns, identity
resolution and export slices.

Detail records arrive as JSON text (one per warrant).  They are parsed once
with a declared schema, every nested string is cleaned for delimited export,
and the 39 columns come from plain field access: the first element of name
and birth-date lists, folded names, default sentence lengths of 0 and the
offence labels kept as a JSON array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from procurisk.functions.text import fold_ascii
from procurisk.operators.cleaning import clean_text


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def _obj(name: str, *fields: StructField) -> StructField:
    return StructField(name, StructType(list(fields)))


def _list(name: str, *fields: StructField) -> StructField:
    return StructField(name, ArrayType(StructType(list(fields))))


_PLACE = [*_s("nome"), _obj("uf", *_s("sigla"))]

WARRANT_DETAIL = StructType(
    [
        *_s("id", "numeroPeca", "numeroProcesso", "numeroIndividuo", "numeroPecaAnterior", "magistrado"),
        *_s("especiePrisao", "tempoPenaAno", "tempoPenaMes", "tempoPenaDia", "regimePrisional"),
        *_s("sinteseDecisao", "dataExpedicao", "dataValidade", "recaptura"),
        _obj("tipoPeca", *_s("id")),
        _obj("status", *_s("descricao")),
        _obj(
            "pessoa",
            *_s("id"),
            _list("outrosNomes", *_s("nome")),
            _list("nomeMae", *_s("nome")),
            _list("nomePai", *_s("nome")),
            _list("dataNascimento", *_s("dataNascimento")),
            _list("outrasAlcunhas", *_s("nome")),
            _obj(
                "dadosGeraisPessoa",
                _obj("paisNascimento", *_s("nome")),
                _obj("naturalidade", *_PLACE),
                _obj("sexo", *_s("descricao")),
            ),
        ),
        _obj("orgaoUsuarioCriador", *_s("nome"), _obj("municipio", *_PLACE)),
        _obj("orgaoJudiciario", *_s("nome"), _obj("municipio", *_PLACE)),
        _list("tipificacaoPenal", *_s("rotulo")),
    ]
)
"""The fields of a warrant detail record that the flat layout reads."""

WARRANT_COLUMNS = [
    "id", "numero_mandado_prisao", "tipo_peca", "status", "numero_processo", "id_pessoa", "nome", "nome_mae",
    "nome_pai", "data_nascimento", "alcunha", "pais_nascimento", "municipio_nascimento", "uf_nascimento", "sexo",
    "registro_judicial_individual", "numero_mandado_prisao_anterior", "magistrado", "tipo_prisao",
    "tempo_pena_ano", "tempo_pena_mes", "tempo_pena_dia", "regime_prisional", "orgao_expedidor",
    "orgao_expedidor_municipio", "orgao_expedidor_uf", "orgao_judiciario", "orgao_judiciario_municipio",
    "orgao_judiciario_uf", "sintese_decisao", "data_expedicao", "data_validade", "data_raspagem",
    "data_visto_em", "cpf", "metodo_identificacao_cpf", "tipificacao", "tipificacoes", "recaptura",
]
"""The 39 columns of a flattened warrant, in order."""


def _name(c: Column) -> Column:
    return fold_ascii(F.upper(c))


def _text(c: Column) -> Column:
    return F.trim(clean_text(c))


def flatten_warrants(raw: DataFrame) -> DataFrame:
    """Flatten detail records (``detalhes`` JSON, ``data_raspagem``, ``data_visto_em``).

    A column ``id`` beside them names the warrant; without it the record does.

    Birth dates ``dd/MM/yyyy`` become ``yyyy-MM-dd`` text.  Missing values stay null.
    """
    d = F.from_json("detalhes", WARRANT_DETAIL)
    number = F.col("id").cast("string") if "id" in raw.columns else d["id"]
    w = raw.select("data_raspagem", "data_visto_em", number.alias("id"), d.alias("w"))
    p = "w.pessoa"
    born = F.get(F.col(f"{p}.dataNascimento"), 0)["dataNascimento"]
    labels = F.transform(F.col("w.tipificacaoPenal"), lambda t: _text(t["rotulo"]))
    flat = w.select(
        _text(F.col("id")).alias("id"),
        _text(F.col("w.numeroPeca")).alias("numero_mandado_prisao"),
        _text(F.col("w.tipoPeca.id")).alias("tipo_peca"),
        _text(F.col("w.status.descricao")).alias("status"),
        _text(F.col("w.numeroProcesso")).alias("numero_processo"),
        _text(F.col(f"{p}.id")).alias("id_pessoa"),
        _name(_text(F.get(F.col(f"{p}.outrosNomes"), 0)["nome"])).alias("nome"),
        _name(_text(F.get(F.col(f"{p}.nomeMae"), 0)["nome"])).alias("nome_mae"),
        _name(_text(F.get(F.col(f"{p}.nomePai"), 0)["nome"])).alias("nome_pai"),
        F.array_join(F.reverse(F.split(_text(born), "/")), "-").alias("data_nascimento"),
        _text(F.get(F.col(f"{p}.outrasAlcunhas"), 0)["nome"]).alias("alcunha"),
        _text(F.col(f"{p}.dadosGeraisPessoa.paisNascimento.nome")).alias("pais_nascimento"),
        _text(F.col(f"{p}.dadosGeraisPessoa.naturalidade.nome")).alias("municipio_nascimento"),
        _text(F.col(f"{p}.dadosGeraisPessoa.naturalidade.uf.sigla")).alias("uf_nascimento"),
        _text(F.col(f"{p}.dadosGeraisPessoa.sexo.descricao")).alias("sexo"),
        _text(F.col("w.numeroIndividuo")).alias("registro_judicial_individual"),
        _text(F.col("w.numeroPecaAnterior")).alias("numero_mandado_prisao_anterior"),
        _name(_text(F.col("w.magistrado"))).alias("magistrado"),
        _text(F.col("w.especiePrisao")).alias("tipo_prisao"),
        *[
            F.coalesce(F.nullif(_text(F.col(f"w.{src}")), F.lit("")), F.lit("0")).alias(dst)
            for src, dst in (("tempoPenaAno", "tempo_pena_ano"), ("tempoPenaMes", "tempo_pena_mes"), ("tempoPenaDia", "tempo_pena_dia"))
        ],
        _text(F.col("w.regimePrisional")).alias("regime_prisional"),
        _text(F.col("w.orgaoUsuarioCriador.nome")).alias("orgao_expedidor"),
        _text(F.col("w.orgaoUsuarioCriador.municipio.nome")).alias("orgao_expedidor_municipio"),
        _text(F.col("w.orgaoUsuarioCriador.municipio.uf.sigla")).alias("orgao_expedidor_uf"),
        _text(F.col("w.orgaoJudiciario.nome")).alias("orgao_judiciario"),
        _text(F.col("w.orgaoJudiciario.municipio.nome")).alias("orgao_judiciario_municipio"),
        _text(F.col("w.orgaoJudiciario.municipio.uf.sigla")).alias("orgao_judiciario_uf"),
        _text(F.col("w.sinteseDecisao")).alias("sintese_decisao"),
        F.substring(_text(F.col("w.dataExpedicao")), 1, 10).alias("data_expedicao"),
        _text(F.col("w.dataValidade")).alias("data_validade"),
        "data_raspagem",
        "data_visto_em",
        F.lit(None).cast("string").alias("cpf"),
        F.lit(None).cast("string").alias("metodo_identificacao_cpf"),
        F.lit(None).cast("string").alias("tipificacao"),
        F.when(F.size(labels) > 0, F.to_json(labels)).alias("tipificacoes"),
        F.substring(_text(F.col("w.recaptura")), 1, 1).alias("recaptura"),
    )
    return flat.select(*WARRANT_COLUMNS)


def listed_warrants(listings: DataFrame, details: DataFrame) -> DataFrame:
    """The warrant table after all ``listings`` (id, data_coleta), in 39 columns.

    A warrant enters on the day that first lists it (``data_raspagem``) and every
    later listing moves ``data_visto_em``.  Warrants without a detail record
    (id_mandado, dados) are left for a later run.  One aggregate per warrant
    replaces a pass per listing, and gives the same table in any order.
    """
    days = listings.groupBy("id").agg(F.min("data_coleta").alias("data_raspagem"), F.max("data_coleta").alias("data_visto_em"))
    known = details.where(F.col("dados").isNotNull()).select(F.col("id_mandado").alias("id"), F.col("dados").alias("detalhes"))
    return flatten_warrants(days.join(known, "id"))
