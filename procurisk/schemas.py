"""Declared schemas of the input tables.

Every reader applies one of these instead of inferring types, so that tax IDs
stay text (leading zeros survive) and a drifting source fails loudly.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, L, D, B, DT, TS = (
    StringType(),
    IntegerType(),
    LongType(),
    DoubleType(),
    BooleanType(),
    DateType(),
    TimestampType(),
)

ENTIDADE = _schema(("id_entidade", L), ("id_base", I), ("id_orgao_superior", L), ("nome", S))

FORNECEDOR = _schema(("id_fornecedor", L), ("documento", S), ("nome", S))

LOTE = _schema(
    ("id_lote", L),
    ("id_base", I),
    ("id_licitacao", L),
    ("id_entidade", L),
    ("num_propostas", I),
    ("quantidade", D),
    ("valor_estimado", D),
    ("data", DT),
)

PROPOSTA = _schema(
    ("id_proposta", L),
    ("id_base", I),
    ("id_lote", L),
    ("id_fornecedor", L),
    ("quantidade", D),
    ("unidade", S),
    ("valor_unitario", D),
    ("valor", D),
    ("data", DT),
    ("proposta_ganhadora", B),
    ("id_avoid", I),
)

CONTRATO = _schema(
    ("id_contrato", L),
    ("id_base", I),
    ("id_entidade", L),
    ("id_fornecedor", L),
    ("valor", D),
    ("data", DT),
    ("id_avoid", I),
)

ADITIVO = _schema(
    ("id_aditivo", L), ("id_base", I), ("id_contrato", L), ("valor", D), ("id_avoid", I)
)

EMPRESA_DOCUMENTO = _schema(("cnpj", S), ("dados", S), ("recebido_em", TS))

PUNICAO = _schema(
    ("documento", S),
    ("nome", S),
    ("tipo_documento", S),
    ("tipo_punicao", S),
    ("orgao_punicao", S),
    ("uf_punicao", S),
    ("abrangencia", S),
    ("descricao_fundamentacao", S),
    ("observacoes", S),
    ("base_origem", S),
    ("inicio_punicao", DT),
    ("fim_punicao", DT),
    ("data_coleta", DT),
)

CANDIDATURA = _schema(
    ("cpf", S),
    ("titulo_eleitor", S),
    ("nome", S),
    ("uf", S),
    ("municipio", S),
    ("partido", S),
    ("cargo", S),
    ("numero", I),
    ("ano", I),
    ("eleito", B),
)

DOACAO_CAMPANHA = _schema(
    ("documento_doador", S),
    ("nome_doador", S),
    ("cpf_candidato", S),
    ("nome_candidato", S),
    ("partido", S),
    ("cargo", S),
    ("municipio", S),
    ("uf", S),
    ("ano", I),
    ("valor_doacao", D),
    ("eleito", B),
)

DESPESA_CAMPANHA = _schema(
    ("documento_fornecedor", S),
    ("cpf_candidato", S),
    ("partido", S),
    ("cargo", S),
    ("municipio", S),
    ("uf", S),
    ("numero_candidato", I),
    ("ano", I),
    ("valor_despesa", D),
    ("eleito", B),
)

BENEFICIOS_SOCIAIS = _schema(
    ("nis_beneficiario", S),
    ("cpf_beneficiario_anonimizado", S),
    ("nome_beneficiario", S),
    ("id_tipo_beneficio", S),
    ("ano_referencia", I),
    ("mes_referencia", I),
    ("valor_parcela", D),
)

FUNCIONARIOS_EMPRESA = _schema(("cnpj", S), ("ano", I), ("n_vinculos", I))

PESSOA = _schema(("cpf", S), ("nome", S), ("nome_mae", S), ("data_nascimento", I))

MANDADO_DETALHE = _schema(("id_mandado", L), ("dados", S))

COLETA = _schema(("id_coleta", L), ("data_coleta", DT), ("fonte", S), ("url", S), ("conteudo", S))

TABLES = {
    "entidade": ENTIDADE,
    "fornecedor": FORNECEDOR,
    "lote": LOTE,
    "proposta": PROPOSTA,
    "contrato": CONTRATO,
    "aditivo": ADITIVO,
    "empresa_documento": EMPRESA_DOCUMENTO,
    "punicao": PUNICAO,
    "candidatura": CANDIDATURA,
    "doacao_campanha": DOACAO_CAMPANHA,
    "despesa_campanha": DESPESA_CAMPANHA,
    "beneficios_sociais": BENEFICIOS_SOCIAIS,
    "funcionarios_empresa": FUNCIONARIOS_EMPRESA,
    "pessoa": PESSOA,
    "mandado_detalhe": MANDADO_DETALHE,
    "coleta": COLETA,
}
