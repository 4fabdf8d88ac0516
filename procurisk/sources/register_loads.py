"""Register loads: raw public lists mapped to the layouts the risk models read.

Each family of lists shares one function driven by a small table of layouts:
which raw header becomes which column, and which columns are constants.
Everything is column expressions over the raw table (all text), so a load is
one narrow Spark stage; ``as_of`` replaces "today" so reruns are repeatable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from procurisk.functions.taxids import digits_only, pad_left
from procurisk.functions.text import fold_ascii, squeeze_spaces
from procurisk.operators.cleaning import extract_tax_ids, parse_amounts, parse_dates, recode_values
from procurisk.sources.files import page_texts

SANCTION_COLUMNS = [
    "documento",
    "tipo_documento",
    "tipo_punicao",
    "orgao_punicao",
    "uf_punicao",
    "abrangencia",
    "descricao_fundamentacao",
    "observacoes",
    "base_origem",
    "inicio_punicao",
    "fim_punicao",
    "data_coleta",
]
"""The 12-column sanction layout, in order."""

_SANCTIONED = {
    "CPF OU CNPJ DO SANCIONADO": "documento",
    "TIPO DE PESSOA": "tipo_documento",
    "ÓRGÃO SANCIONADOR": "orgao_punicao",
    "UF ÓRGÃO SANCIONADOR": "uf_punicao",
    "FUNDAMENTAÇÃO LEGAL": "descricao_fundamentacao",
    "DATA INÍCIO SANÇÃO": "inicio_punicao",
    "DATA FINAL SANÇÃO": "fim_punicao",
}
_SCOPE = {"ABRAGÊNCIA DEFINIDA EM DECISÃO JUDICIAL": "abrangencia"}

# Raw headers of the federal sanction lists (as published, misspelling included)
# and the constant columns of each list.
SANCTION_LAYOUTS = {
    "CEIS": ({**_SANCTIONED, **_SCOPE}, {}),
    "CNEP": (_SANCTIONED, {}),
    "CEAF": ({**_SANCTIONED, **_SCOPE}, {}),
    "CEPIM": (
        {"CNPJ ENTIDADE": "documento", "ÓRGÃO CONCEDENTE": "orgao_punicao", "MOTIVO DO IMPEDIMENTO": "descricao_fundamentacao"},
        {"tipo_documento": "J"},
    ),
    "AL": (
        {
            "CNPJ DO SANCIONADO": "documento",
            "ÓRGÃO SANCIONADOR": "orgao_punicao",
            "DATA DE INÍCIO DO ACORDO": "inicio_punicao",
            "DATA DE FIM DO ACORDO": "fim_punicao",
        },
        {"tipo_documento": "J"},
    ),
}


def _day(value: str | dt.date | None) -> Column:
    """The given day, or each row's own ``data_coleta`` where none is given."""
    return F.col("data_coleta") if value is None else F.lit(str(value)).cast("date")


def _dated(df: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    return df if as_of is None else df.withColumn("data_coleta", _day(as_of))


def sanction_list(raw: DataFrame, origin: str, as_of: str | dt.date | None = None, collected: str | None = None) -> DataFrame:
    """One raw sanction list in the 12-column layout.

    Dates are day/month/year text parsed leniently (bad text gives null);
    columns a list does not carry are typed nulls; ``data_coleta`` is
    ``as_of``, or the ``yyyy-MM-dd`` text of column ``collected`` when
    archived collections are reloaded together.
    """
    rename, constants = SANCTION_LAYOUTS[origin]
    by_target = {target: F.col(f"`{source}`") for source, target in rename.items()}
    cols = []
    for name in SANCTION_COLUMNS:
        if name in ("inicio_punicao", "fim_punicao"):
            c = by_target.get(name, F.lit(None).cast("string"))
        elif name == "base_origem":
            c = F.lit(origin)
        elif name == "data_coleta":
            c = F.to_date(F.col(collected), "yyyy-MM-dd") if collected else _day(as_of)
        elif name in constants:
            c = F.lit(constants[name])
        else:
            c = by_target.get(name, F.lit(None)).cast("string")
        cols.append(c.alias(name))
    return parse_dates(raw.select(*cols), ["inicio_punicao", "fim_punicao"])


def sanctions(lists: dict[str, DataFrame], as_of: str | dt.date | None = None, collected: str | None = None) -> DataFrame:
    """All lists stacked, without deduplication (a sanction recurs per collection)."""
    return reduce(
        lambda a, b: a.unionByName(b), [sanction_list(df, o, as_of, collected) for o, df in lists.items()]
    )


BENEFIT_COLUMNS = [
    "nis_beneficiario",
    "ano_referencia",
    "mes_referencia",
    "cpf_beneficiario_anonimizado",
    "nome_beneficiario",
    "valor_parcela",
]
"""The payment layout, followed by ``id_tipo_beneficio``."""

_PAID = {"MÊS REFERÊNCIA": "mes", "VALOR PARCELA": "valor_parcela", "NOME FAVORECIDO": "nome_beneficiario"}

# Raw headers of each welfare programme's monthly file: (renames, squeeze names,
# blank name as '').
BENEFIT_LAYOUTS = {
    "bpc": (
        {
            "MÊS REFERÊNCIA": "mes",
            "VALOR PARCELA": "valor_parcela",
            "NIS BENEFICIÁRIO": "nis_beneficiario",
            "CPF BENEFICIÁRIO": "cpf_beneficiario_anonimizado",
            "NOME BENEFICIÁRIO": "nome_beneficiario",
        },
        True,
        False,
    ),
    "garantia_safra": ({**_PAID, "NIS FAVORECIDO": "nis_beneficiario"}, True, False),
    "peti": ({**_PAID, "NIS FAVORECIDO": "nis_beneficiario"}, True, True),
    "seguro_defeso": (
        {**_PAID, "NIS FAVORECIDO": "nis_beneficiario", "CPF FAVORECIDO": "cpf_beneficiario_anonimizado"},
        True,
        False,
    ),
    "bolsa_familia": (
        {**_PAID, "NIS FAVORECIDO": "nis_beneficiario", "CPF FAVORECIDO": "cpf_beneficiario_anonimizado"},
        True,
        False,
    ),
    "auxilio_brasil": (
        {
            "MÊS REFERÊNCIA": "mes",
            "valor_parcela": "valor_parcela",
            "nis_favorecido": "nis_beneficiario",
            "cpf_favorecido": "cpf_beneficiario_anonimizado",
            "nome_favorecido": "nome_beneficiario",
        },
        False,
        False,
    ),
    "novo_bolsa_familia": (
        {**_PAID, "NIS FAVORECIDO": "nis_beneficiario", "CPF FAVORECIDO": "cpf_beneficiario_anonimizado"},
        False,
        False,
    ),
}

PLACEHOLDER_NIS = ["-1", "-3", "", "***Titular menor de 16 anos***", "99999990003"]
"""NIS values that stand for 'no recipient ID'; payments under them are left out."""


def benefit_programme(raw: DataFrame, programme: str) -> DataFrame:
    """One programme's monthly file in the payment layout, tagged with the programme.

    The reference month ``yyyyMM`` splits into year and month; the masked CPF
    loses its punctuation; amounts use a decimal comma; names are upper-cased
    and folded to ASCII (whitespace squeezed where the programme's files need
    it).  A missing column, such as the CPF of programmes that publish none,
    is null.
    """
    rename, squeeze, blank_name = BENEFIT_LAYOUTS[programme]
    src = {target: F.col(f"`{source}`") for source, target in rename.items() if source in raw.columns}
    none = F.lit(None).cast("string")
    mes = src.get("mes", none).cast("string")
    name = src.get("nome_beneficiario", none)
    if blank_name:
        name = F.coalesce(name, F.lit(""))
    name = fold_ascii(F.upper(name))
    if squeeze:
        name = squeeze_spaces(name)
    out = raw.select(
        src.get("nis_beneficiario", none).alias("nis_beneficiario"),
        F.substring(mes, 1, 4).cast("int").alias("ano_referencia"),
        F.substring(mes, 5, 2).cast("int").alias("mes_referencia"),
        F.regexp_replace(src.get("cpf_beneficiario_anonimizado", none), "[.\\-]", "").alias("cpf_beneficiario_anonimizado"),
        name.alias("nome_beneficiario"),
        src.get("valor_parcela", none).alias("valor_parcela"),
        F.lit(programme).alias("id_tipo_beneficio"),
    )
    known = out.where(~F.coalesce(F.col("nis_beneficiario").isin(PLACEHOLDER_NIS), F.lit(False)))
    return parse_amounts(known, ["valor_parcela"])


def benefits(programmes: dict[str, DataFrame]) -> DataFrame:
    """Every programme's payments stacked in one layout."""
    return reduce(lambda a, b: a.unionByName(b), [benefit_programme(df, p) for p, df in programmes.items()])


def bankruptcies(raw: DataFrame) -> DataFrame:
    """Bankruptcy records: CNPJ stripped to digits and padded to 14; formatted date dropped."""
    return raw.withColumn("cnpj", pad_left(digits_only("cnpj"), 14))


def irregular_accounts(raw: DataFrame, as_of: str | dt.date | None = None, id_col: str = "cpf_cnpj", date_col: str = "data_julgamento") -> DataFrame:
    """Audit-court findings: digits-only ID, strict ruling date, observation date ``as_of``."""
    dated = parse_dates(raw, [date_col], "dd/MM/yyyy", strict=True)
    return dated.withColumns({id_col: digits_only(id_col), "data_observacao": _day(as_of)})


def barred_persons(disqualified: DataFrame, prohibited: DataFrame) -> DataFrame:
    """The central bank's two lists stacked; a ``CPF`` column becomes ``CPF_CNPJ``."""
    def fix(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("CPF", "CPF_CNPJ") if "CPF" in df.columns else df

    return fix(disqualified).unionByName(fix(prohibited), allowMissingColumns=True)


def headcount_rows(headcount: DataFrame) -> DataFrame:
    """(cnpj, ano, n_funcionarios) with the CNPJ padded; input to the yearly pivot."""
    return headcount.select(pad_left("cnpj", 14).alias("cnpj"), F.col("ano").cast("int"), F.col("n_funcionarios").cast("long"))


# ---------------------------------------------------------------- elections

PARTY_RENAMES = {"PATRIOTA": "PATRI"}
"""Party abbreviations unified across election years."""

ELECTED_RESULT_CODES = [1, 2, 3]
"""Result codes (``CD_SIT_TOT_TURNO``) that mean the candidate was elected."""

CANDIDACY_HEADERS = {
    "NR_CPF_CANDIDATO": "cpf",
    "NR_TITULO_ELEITORAL_CANDIDATO": "titulo_eleitor",
    "NM_CANDIDATO": "nome",
    "ANO_ELEICAO": "ano",
    "DT_NASCIMENTO": "data_nascimento",
    "SG_UF": "uf",
    "NM_UE": "municipio",
    "NR_CANDIDATO": "numero",
    "SG_PARTIDO": "partido",
    "DS_CARGO": "cargo",
    "CD_SIT_TOT_TURNO": "eleito",
}
"""Headers of the electoral court's candidacy files and their column names."""


def _election_common(df: DataFrame, year: int | None, names: list[str], cpf: str = "cpf") -> DataFrame:
    """Steps shared by candidacies, expenses and donations.

    Party renamed, names folded to ASCII upper case, office upper-cased, the
    municipality blanked in national elections (``year % 4 == 2``; with no
    ``year``, each row's ``ano`` decides), a blank CPF nulled (as a CSV reader
    reads it), the rest padded to 11 and the undisclosed marker nulled.
    """
    cols = {
        "cargo": F.upper("cargo"),
        cpf: F.when(
            ~F.col(cpf).isin("-4", "-0000000004", "000000000-4"), pad_left(F.nullif(F.trim(cpf), F.lit("")), 11)
        ),
    }
    cols.update({n: fold_ascii(F.trim(F.upper(n))) for n in names})
    if "municipio" in df.columns:
        if year is None:
            town = cols.get("municipio", F.col("municipio"))
            cols["municipio"] = F.when(F.col("ano").cast("int") % 4 == 2, F.lit("")).otherwise(town)
        elif year % 4 == 2:
            cols["municipio"] = F.lit("")
    return recode_values(df, "partido", PARTY_RENAMES).withColumns(cols)


def candidacies(raw: DataFrame, year: int | None = None) -> DataFrame:
    """One row per (CPF, year, party, office) with the greatest value of the other columns.

    Rows without a CPF group by name instead; rows whose group key is null
    are left out.  ``eleito`` is true for result codes 1, 2 and 3.  ``year``
    names the election of a one-year file; without it each row's year
    applies, so several elections load together.
    """
    df = raw.withColumnsRenamed({k: v for k, v in CANDIDACY_HEADERS.items() if k in raw.columns})
    df = df.withColumns(
        {
            "ano": F.col("ano").cast("int"),
            "eleito": F.col("eleito").cast("int").isin(ELECTED_RESULT_CODES),
            "numero": F.col("numero").cast("int"),
        }
    )
    df = _election_common(df, year, ["nome", "municipio"])
    has_cpf = F.col("cpf").isNotNull() & (F.col("cpf") != "")
    rest = [c for c in ["titulo_eleitor", "data_nascimento", "uf", "eleito", "municipio", "numero"] if c in df.columns]
    keyed = df.where(has_cpf).groupBy("cpf", "ano", "partido", "cargo").agg(
        F.max("nome").alias("nome"), *[F.max(c).alias(c) for c in rest]
    )
    unkeyed = df.where(~has_cpf).groupBy("nome", "ano", "partido", "cargo").agg(
        F.max("cpf").alias("cpf"), *[F.max(c).alias(c) for c in rest]
    )
    out = keyed.unionByName(unkeyed)
    return out.where(F.col("ano").isNotNull() & F.col("partido").isNotNull() & F.col("cargo").isNotNull())


def elected_lookup(candidacies_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(by CPF, by name) lookups of ``eleito`` per (key, year, party, office)."""
    key = ["ano", "partido", "cargo"]
    by_cpf = candidacies_df.where(F.col("cpf").isNotNull()).groupBy(F.col("cpf").alias("cpf_candidato"), *key).agg(
        F.max("eleito").alias("eleito")
    )
    by_name = candidacies_df.groupBy(F.col("nome").alias("nome_candidato"), *key).agg(F.max("eleito").alias("eleito_nome"))
    return by_cpf, by_name


def _with_elected(df: DataFrame, candidacies_df: DataFrame) -> DataFrame:
    by_cpf, by_name = elected_lookup(candidacies_df)
    key = ["ano", "partido", "cargo"]
    if "nome_candidato" not in df.columns:
        df = df.withColumn("nome_candidato", F.lit(None).cast("string"))
    j = df.join(by_cpf, ["cpf_candidato", *key], "left").join(by_name, ["nome_candidato", *key], "left")
    return j.withColumn(
        "eleito", F.when(F.col("cpf_candidato").isNotNull(), F.col("eleito")).otherwise(F.col("eleito_nome"))
    ).drop("eleito_nome")


EXPENSE_COLUMNS = [
    "documento_fornecedor", "cpf_candidato", "nome_candidato", "partido", "cargo", "municipio", "uf",
    "numero_candidato", "ano", "valor_despesa", "eleito",
]
DONATION_COLUMNS = [
    "documento_doador", "nome_doador", "cpf_candidato", "nome_candidato", "partido", "cargo", "municipio", "uf",
    "ano", "valor_doacao", "eleito",
]


def campaign_expenses(raw: DataFrame, candidacies_df: DataFrame, year: int | None = None) -> DataFrame:
    """Expenses summed per (candidate CPF, year, party, office, vendor), with the elected flag.

    ``raw`` carries the layout's column names and a decimal-comma
    ``valor_despesa``; the other columns keep their greatest value.  The flag
    comes from the candidacies by CPF, or by name where the CPF is missing.
    """
    if "nome_candidato" not in raw.columns:
        raw = raw.withColumn("nome_candidato", F.lit(None).cast("string"))
    df = _election_common(raw.withColumn("ano", F.col("ano").cast("int")), year, ["nome_candidato", "municipio"], cpf="cpf_candidato")
    df = parse_amounts(df, ["valor_despesa"]).withColumns(
        {
            "documento_fornecedor": digits_only("documento_fornecedor"),
            "numero_candidato": F.col("numero_candidato").cast("int"),
        }
    )
    key = ["cpf_candidato", "ano", "partido", "cargo", "documento_fornecedor"]
    # Without a CPF, the ballot number and place tell candidates apart.
    who = F.when(F.col("cpf_candidato").isNull(), F.struct("numero_candidato", "uf", "municipio")).alias("_quem")
    summed = df.groupBy(*key, who).agg(
        F.sum("valor_despesa").alias("valor_despesa"),
        *[F.max(c).alias(c) for c in ("nome_candidato", "municipio", "uf", "numero_candidato")],
    )
    return _with_elected(summed, candidacies_df).select(*EXPENSE_COLUMNS)


def campaign_donations(raw: DataFrame, candidacies_df: DataFrame, year: int | None = None) -> DataFrame:
    """Donations row by row with the elected flag; the tax office's donor name wins unless blank."""
    df = _election_common(raw.withColumn("ano", F.col("ano").cast("int")), year, ["nome_candidato", "municipio"], cpf="cpf_candidato")
    df = parse_amounts(df, ["valor_doacao"]).withColumns(
        {
            "nome_doador": F.coalesce(F.nullif(F.trim("nome_doador_receita"), F.lit("")), F.col("nome_doador")),
            "documento_doador": digits_only("documento_doador"),
        }
    ).drop("nome_doador_receita")
    return _with_elected(df, candidacies_df).select(*DONATION_COLUMNS)


# ---------------------------------------------------------- identity resolution

IDENTITY_RULES = [
    ("nome_nascimento_mae", ["nome", "data_nascimento", "nome_mae"]),
    ("nome_nascimento", ["nome", "data_nascimento"]),
    ("nome_mae", ["nome", "nome_mae"]),
    ("nome", ["nome"]),
]
"""Rules that may fill a missing CPF, strongest first: the fields that must match."""


def resolve_identity(records: DataFrame, people: DataFrame, rules=IDENTITY_RULES) -> DataFrame:
    """Fill a blank ``cpf`` from the first rule whose fields match exactly one register person.

    One pass groups the register by every rule's fields at once, and only groups of
    exactly one person are kept, so a common name never pairs a record with many
    people.  Records ask for all rules in one join.  An existing CPF is never
    overwritten; ``regra_cpf`` names the rule used.
    """
    fields = sorted({f for _, of in rules for f in of})

    def key(i: int) -> Column:
        used = [F.when(F.lit(f in rules[i][1]), F.col(f).cast("string")).alias(f) for f in fields]
        return F.struct(F.lit(i).alias("_rule"), *[F.coalesce(u, F.lit("")).alias(f) for u, f in zip(used, fields)])

    def complete(i: int) -> Column:
        return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in rules[i][1]])

    def keys(of_rule) -> Column:
        """The keys of all rules that ``of_rule`` admits and whose fields are known."""
        each = F.array(*[F.when(of_rule(i) & complete(i), key(i)) for i in range(len(rules))])
        return F.explode(F.filter(each, lambda k: k.isNotNull())).alias("_k")

    # grouping_id sets a bit for each field left out, the last field lowest.
    left_out = [sum(1 << n for n, f in enumerate(reversed(fields)) if f not in of) for _, of in rules]
    groups = people.groupingSets([[F.col(f) for f in of] for _, of in rules], *[F.col(f) for f in fields]).agg(
        F.count(F.lit(1)).alias("_n"), F.max("cpf").alias("_cpf"), F.grouping_id().alias("_g")
    )
    unique = groups.where("_n = 1 and _cpf is not null").select(keys(lambda i: F.col("_g") == left_out[i]), "_cpf")

    numbered = records.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    blank = F.col("cpf").isNull() | (F.trim("cpf") == "")
    asked = numbered.where(blank).select("_row", keys(lambda i: F.lit(True)))
    best = (
        asked.select("_row", "_k.*")
        .join(unique.select("_k.*", "_cpf"), ["_rule", *fields])
        .groupBy("_row")
        .agg(F.min(F.struct("_rule", "_cpf")).alias("_hit"))
    )
    label = F.get(F.array(*[F.lit(name) for name, _ in rules]), F.col("_hit._rule"))
    return (
        numbered.join(best, "_row", "left")
        .withColumns({"regra_cpf": label, "cpf": F.coalesce("_hit._cpf", "cpf")})
        .select(*records.columns, "regra_cpf")
    )


# ----------------------------------------------------------------- export slices


def size_bounded_slices(
    records: DataFrame,
    levels: list[str],
    cap: int = 20000,
    desc_above: int = 10000,
    page_rows: int = 2000,
) -> DataFrame:
    """Split a table into export slices of at most ``cap`` rows by drilling down ``levels``.

    One ``rollup`` counts every prefix of ``levels`` (state, city, agency,
    document type...).  A slice is a prefix group with at most ``cap`` rows
    whose parent group has more; at the last level every group under an
    oversized parent is a slice, and one still above the cap is split into
    ``partes`` slices of nearly equal size, numbered by ``parte``: rows
    ``primeira_linha`` to ``primeira_linha + n - 1`` in the order of the row ID.
    ``include_desc`` marks slices above ``desc_above``, which are read from both
    ends; ``paginas`` is the number of pages to read from each end.
    """
    k = len(levels)
    counts = records.rollup(*levels).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))

    def at(i: int) -> DataFrame:
        # grouping_id sets one bit per rolled-up column, the last level lowest.
        return counts.where(F.col("_g") == (1 << (k - i)) - 1).select(*levels[:i], "n")

    slices = []
    for i in range(1, k + 1):
        node = at(i) if i == k else at(i).where(F.col("n") <= cap)
        if i > 1:
            big = at(i - 1).where(F.col("n") > cap).select(*[F.col(c).alias(f"_p{j}") for j, c in enumerate(levels[: i - 1])])
            node = node.join(big, [F.col(c).eqNullSafe(F.col(f"_p{j}")) for j, c in enumerate(levels[: i - 1])], "left_semi")
        slices.append(
            node.select(
                *[F.col(c) if j < i else F.lit(None).cast(records.schema[c].dataType).alias(c) for j, c in enumerate(levels)],
                F.lit(i).alias("nivel"),
                "n",
            )
        )
    out = reduce(lambda a, b: a.unionByName(b), slices).withColumnRenamed("n", "total")
    out = out.withColumn("partes", F.ceil(F.col("total") / cap).cast("int"))
    out = out.withColumn("parte", F.explode(F.sequence(F.lit(1), F.col("partes"))))
    before = F.floor((F.col("parte") - 1) * F.col("total") / F.col("partes"))
    until = F.floor(F.col("parte") * F.col("total") / F.col("partes"))
    out = out.select("*", (until - before).alias("n"), (before + 1).alias("primeira_linha")).drop("total")
    both_ends = F.col("n") > desc_above
    return out.select(
        "*",
        both_ends.alias("include_desc"),
        F.ceil(F.col("n") / F.when(both_ends, 2 * page_rows).otherwise(page_rows)).cast("int").alias("paginas"),
    )


# ---------------------------------------------------------------- offence sets


def offence_taxonomy(raw: DataFrame, set_col: str = "id", rule_col: str = "regra") -> DataFrame:
    """Offence sets expanded to one row per (set, alternative, law, article, qualifiers).

    Alternatives are separated by ``|`` and a rule's parts by ``,``: law,
    article, then qualifiers.  A trailing ``;`` is kept as a flag; its
    meaning is not documented.
    """
    rule = F.trim(F.col(rule_col))
    flagged = raw.select(
        F.col(set_col).alias("conjunto"),
        rule.endswith(";").alias("termina_ponto_virgula"),
        F.regexp_replace(rule, ";$", "").alias("_r"),
    )
    alt = flagged.select("*", F.posexplode(F.split("_r", "\\|")).alias("alternativa", "_a"))
    parts = F.transform(F.split("_a", ","), lambda p: F.trim(p))
    return alt.select(
        "conjunto",
        "alternativa",
        F.get(parts, 0).alias("lei"),
        F.get(parts, 1).alias("artigo"),
        F.slice(parts, 3, F.size(parts)).alias("qualificadores"),
        "termina_ponto_virgula",
    )


# ------------------------------------------------- exposed persons, market bans


def _folded(c: Column) -> Column:
    return fold_ascii(F.upper(F.trim(c)))


EXPOSED_PERSON_HEADERS = {
    "CPF": "cpf_mascarado",
    "Nome_PEP": "nome",
    "Sigla_Função": "sigla_funcao",
    "Descrição_Função": "descricao_funcao",
    "Nível_Função": "nivel_funcao",
    "Nome_Órgão": "nome_orgao",
    "Data_Início_Exercício": "data_inicio_exercicio",
    "Data_Fim_Exercício": "data_fim_exercicio",
    "Data_Fim_Carência": "data_fim_carencia",
}
"""Headers of the politically exposed persons list and their column names."""


def exposed_persons(raw: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Politically exposed persons: 3 lenient dates, 4 folded texts, CPF kept to digits and ``*``.

    ``cpf_mascarado_prefix`` is the first six characters of the masked CPF
    without asterisks.
    """
    df = raw.select(*[F.col(f"`{h}`").alias(c) for h, c in EXPOSED_PERSON_HEADERS.items()], _day(as_of).alias("data_coleta"))
    cpf = digits_only("cpf_mascarado", "*")
    dates = ["data_inicio_exercicio", "data_fim_exercicio", "data_fim_carencia"]
    return parse_dates(df, dates).select(
        cpf.alias("cpf_mascarado"),
        _folded(F.col("nome")).alias("nome"),
        _folded(F.col("sigla_funcao")).alias("sigla_funcao"),
        _folded(F.col("descricao_funcao")).alias("descricao_funcao"),
        "nivel_funcao",
        _folded(F.col("nome_orgao")).alias("nome_orgao"),
        *dates,
        "data_coleta",
        F.replace(F.substring(cpf, 1, 6), F.lit("*"), F.lit("")).alias("cpf_mascarado_prefix"),
    )


MARKET_SUSPENSION_FIELDS = {
    "Número do Processo": "numero_processo",
    "Participante": "nome",
    "Tipo de Decisão": "tipo_decisao",
    "Data do Julgamento CVM": "data_julgamento",
    "Data de vigência da penalidade": "data_vigencia",
    "Tempo de afastamento": "tempo_vigencia",
}
"""Table headings of the securities regulator's suspension page and their column names."""


def market_suspensions(table_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Suspension rows (from :func:`procurisk.sources.files.scan_html_table`) in 7 columns.

    The name is folded to ASCII upper case, both dates are parsed leniently
    and ``link`` is the decision document of the row.  Columns ``keep`` follow.
    """
    f = {c: F.col("campos")[h] for h, c in MARKET_SUSPENSION_FIELDS.items()}
    rows = table_rows.select(
        f["numero_processo"].alias("numero_processo"),
        _folded(f["nome"]).alias("nome"),
        f["tipo_decisao"].alias("tipo_decisao"),
        f["data_julgamento"].alias("data_julgamento"),
        f["data_vigencia"].alias("data_vigencia"),
        f["tempo_vigencia"].alias("tempo_vigencia"),
        F.col("link"),
        *(keep or []),
    )
    return parse_dates(rows, ["data_julgamento", "data_vigencia"])


# ------------------------------------------------------ aircraft and embargoes


def _owner_name(c: Column) -> Column:
    return F.regexp_replace(fold_ascii(F.upper(F.trim(c))), "'", "")


def aircraft(raw: DataFrame) -> DataFrame:
    """The aircraft register (read with its banner line skipped), every column text.

    Owner and operator IDs (``CPF_CNPJ``, ``CPF_CGC``) lose ``.``, ``-`` and
    ``/``; owner and operator names are folded to ASCII upper case without
    apostrophes.
    """
    return raw.withColumns(
        {
            "CPF_CNPJ": F.regexp_replace("CPF_CNPJ", "[.\\-/]", ""),
            "CPF_CGC": F.regexp_replace("CPF_CGC", "[.\\-/]", ""),
            "PROPRIETARIO": _owner_name(F.col("PROPRIETARIO")),
            "NM_OPERADOR": _owner_name(F.col("NM_OPERADOR")),
        }
    )


# Fields of an environmental embargo record, in output order.
EMBARGO_FIELDS = [
    "SEQ_TAD", "DES_STATUS_FORMULARIO", "DES_STATUS_FORMULARIO_AIE", "SIT_CANCELADO", "NUM_TAD", "SER_TAD",
    "COD_SUBSTITUICAO", "DAT_EMBARGO", "DAT_IMPRESSAO", "FORMA_ENTREGA", "NUM_PESSOA_EMBARGO", "NOME_EMBARGADO",
    "CPF_CNPJ_EMBARGADO", "NUM_PROCESSO", "DES_TAD", "COD_MUNICIPIO", "MUNICIPIO", "UF", "DES_LOCALIZACAO",
    "NUM_LONGITUDE_TAD", "NUM_LATITUDE_TAD", "DETER_PRODES", "ID_POLIGONO", "EMBARGA_POLIGONO",
    "QTD_AREA_EMBARGADA", "NOME_IMOVEL", "TIPO_AREA", "GEOM_AREA_EMBARGADA", "DAT_ULT_ALTER_GEOM",
    "UNID_APRESENTACAO", "UNID_CONTROLE", "SIT_DESEMBARGO", "TIPO_DESEMBARGO", "DAT_DESEMBARGO",
    "DES_DESEMBARGO", "SEQ_AUTO_INFRACAO", "NUM_AUTO_INFRACAO", "SEQ_NOTIFICACAO", "SEQ_ACAO_FISCALIZATORIA",
    "CD_ACAO_FISCALIZATORIA", "OPERACAO", "SEQ_ORDEM_FISCALIZACAO", "ORDEM_FISCALIZACAO", "UNID_ORDENADORA",
    "SEQ_SOLICITACAO_RECURSO", "SOLICITACAO_RECURSO", "OPERACAO_SOL_RECURSO", "DAT_ULT_ALTERACAO",
    "TIPO_ALTERACAO", "JUSTIFICATIVA_ALTERACAO", "ULTIMA_ATUALIZACAO_RELATORIO",
]

def embargo_item_schema() -> StructType:
    """Schema of one element of the embargo envelope's ``data`` array (all text)."""
    return StructType([StructField(f, StringType()) for f in EMBARGO_FIELDS])


def embargoes(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Embargo records (one per envelope element) with the 51 fields named in lower case, then ``keep``."""
    return items.select(*[F.col(f).cast("string").alias(f.lower()) for f in EMBARGO_FIELDS], *(keep or []))


# ---------------------------------------------------------- financial institutions


def financial_institutions(
    banks: DataFrame, segments: DataFrame, insurers: DataFrame, markets: DataFrame, as_of: str | dt.date | None = None
) -> DataFrame:
    """Distinct (cnpj_raiz, segmento, data_coleta) of banks and insurers.

    ``banks`` holds (CNPJ, id_segmento) rows of the central bank's lists and
    ``segments`` (id, nome) names them; segments without a name are skipped
    and roots are padded to 8.  ``insurers`` holds (entcgc, mercodigo) and
    ``markets`` (Codigo, Descricao) names the market; the root is the first 8
    characters.  Segment labels are folded to ASCII upper case and blank
    roots are dropped.  Without ``as_of``, both lists carry ``data_coleta``.
    """
    named = segments.where(F.col("nome") != "").select(F.col("id").alias("id_segmento"), F.col("nome").alias("segmento"))
    b = _dated(banks, as_of).join(named, "id_segmento").select(
        pad_left(F.col("CNPJ"), 8).alias("cnpj_raiz"), "segmento", "data_coleta"
    )
    market = markets.select(F.col("Codigo").alias("mercodigo"), F.col("Descricao").alias("segmento"))
    i = _dated(insurers, as_of).join(market, "mercodigo", "left").select(
        F.substring("entcgc", 1, 8).alias("cnpj_raiz"), "segmento", "data_coleta"
    )
    both = b.unionByName(i).withColumn("segmento", _folded(F.col("segmento")))
    return both.where(F.col("cnpj_raiz") != "").distinct()


# ---------------------------------------------------------- enforcement decisions

DECISION_MARKER = "DECISÃO"
"""Heading that opens the decision text of a sanction-case page."""


def enforcement_decisions(pages: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """One row per party ID of each decision page (``url``, ``html``).

    The case number is the digits of the URL's last segment; parties come
    from the page's ``documentDescription`` element and the decision from its
    ``content-core`` element, starting at the decision heading (null when the
    heading is missing).  The ruling date is the
    first ``d/m/yyyy`` on the first line that starts with ``Data``.  Party IDs
    are the CPFs and CNPJs found in the parties text (one null row if none).
    """
    texts = page_texts(
        _dated(pages, as_of),
        {"interessados": {"css_class": "documentDescription"}, "texto": {"element_id": "content-core"}},
        keep=["url", "data_coleta"],
    )
    start = F.instr(F.col("texto"), DECISION_MARKER)
    date_line = F.regexp_extract(F.col("texto"), "(?m)^Data.*$", 0)
    date_text = F.regexp_extract(date_line, r"\b(\d{1,2})/(\d{1,2})/(\d{4})\b", 0)
    decisions = texts.select(
        F.col("url").alias("link"),
        F.regexp_replace(F.element_at(F.split("url", "/"), -1), "[^0-9]", "").alias("numero_processo"),
        "interessados",
        F.when(start > 0, F.substring(F.col("texto"), start, F.length("texto"))).alias("decisao"),
        F.when(date_text != "", date_text).alias("data_julgamento"),
        F.col("data_coleta").alias("data_observacao"),
    )
    return extract_tax_ids(parse_dates(decisions, ["data_julgamento"]), "interessados", "documento_interessado")
