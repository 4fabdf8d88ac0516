"""Cleaning of supplier registers for matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from procurisk.functions.taxids import clean_document, digits_only, null_undisclosed, pad_left
from procurisk.functions.text import fold_ascii, normalize_name, squeeze_spaces


def supplier_name_normalize(suppliers: DataFrame) -> DataFrame:
    """(id_fornecedor, nome_normalizado): names folded for matching."""
    return suppliers.select("id_fornecedor", normalize_name(F.col("nome")).alias("nome_normalizado"))


def supplier_document_normalize(suppliers: DataFrame) -> DataFrame:
    """Supplier tax IDs as plain digits of standard length, with person/company type."""
    return suppliers.select("id_fornecedor", clean_document("documento").alias("d")).select(
        "id_fornecedor", "d.documento_limpo", "d.tipo", "d.raiz"
    )


def supplier_duplicate_documents(suppliers: DataFrame) -> DataFrame:
    """Cleaned tax IDs held by two or more supplier rows, with their ids sorted."""
    clean = supplier_document_normalize(suppliers).where(F.col("documento_limpo").isNotNull())
    g = clean.groupBy("documento_limpo").agg(
        F.count(F.lit(1)).alias("n_registros"), F.array_sort(F.collect_list("id_fornecedor")).alias("ids")
    )
    return g.where(F.col("n_registros") >= 2)


# ---------------------------------------------------------------------------
# Whole-table cleaning steps shared by the register loads.  Each takes a
# DataFrame and column names and returns a DataFrame, so loads chain them
# with ``DataFrame.transform``.


def conform_schema(
    df: DataFrame,
    schema: StructType,
    rename: dict[str, str] | list[str] | str | None = None,
    allow_missing: bool = True,
) -> DataFrame:
    """Select, rename, type and order columns to ``schema``.

    ``rename`` is a map of old to new names, a list of new names by position,
    or ``'lower'`` to lower-case every name.  Columns of ``schema`` that are
    absent become typed nulls when ``allow_missing``; otherwise, and when a
    positional list has the wrong length, a ``ValueError`` names the problem.
    """
    if isinstance(rename, list):
        if len(rename) != len(df.columns):
            raise ValueError(f"{len(df.columns)} columns, {len(rename)} names")
        df = df.toDF(*rename)
    elif rename == "lower":
        df = df.toDF(*[c.lower() for c in df.columns])
    elif isinstance(rename, dict):
        df = df.withColumnsRenamed(rename)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing and not allow_missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def normalize_names(
    df: DataFrame, cols: list[str], trim: bool = True, squeeze: bool = True, drop_quotes: bool = False
) -> DataFrame:
    """Names upper-cased and folded to ASCII (NFKD, non-ASCII dropped).

    ``trim`` strips the ends, ``squeeze`` also collapses inner whitespace runs,
    ``drop_quotes`` removes apostrophes.
    """
    def one(c: str) -> Column:
        out = fold_ascii(F.upper(F.col(c)))
        if drop_quotes:
            out = F.regexp_replace(out, "'", "")
        if squeeze:
            return squeeze_spaces(out)
        return F.trim(out) if trim else out

    return df.withColumns({c: one(c) for c in cols})


def normalize_tax_ids(
    df: DataFrame, cols: list[str], keep: str = "", width: int | None = None, strip_only: bool = False
) -> DataFrame:
    """Tax IDs cleaned: ``.``, ``-``, ``/`` and spaces stripped (``strip_only``) or
    everything but digits (and ``keep``, e.g. ``*``) removed; padded with zeros
    to ``width`` when shorter (never cut); the undisclosed-CPF marker nulled.
    """
    def one(c: str) -> Column:
        raw = null_undisclosed(F.trim(F.col(c)))
        out = F.regexp_replace(raw, "[.\\-/ ]", "") if strip_only else digits_only(raw, keep)
        out = F.when(out != "", out)
        return pad_left(out, width) if width else out

    return df.withColumns({c: one(c) for c in cols})


def parse_dates(df: DataFrame, cols: list[str], layout: str = "d/M/yyyy", strict: bool = False, to: str = "date") -> DataFrame:
    """Dates parsed from text with ``layout``.

    Lenient parsing gives null for bad text; ``strict`` raises (ANSI mode).
    ``to`` is ``'date'``, ``'int'`` (``yyyyMMdd`` as an integer) or
    ``'year_month'``, which splits a ``yyyyMM`` text into ``<col>_ano`` and
    ``<col>_mes`` integers.
    """
    if to == "year_month":
        out = df
        for c in cols:
            out = out.withColumns(
                {
                    f"{c}_ano": F.substring(F.col(c), 1, 4).cast("int"),
                    f"{c}_mes": F.substring(F.col(c), 5, 2).cast("int"),
                }
            )
        return out

    def one(c: str) -> Column:
        d = F.to_date(F.col(c), layout) if strict else F.try_to_date(F.col(c), layout)
        return F.date_format(d, "yyyyMMdd").cast("int") if to == "int" else d

    return df.withColumns({c: one(c) for c in cols})


def parse_amounts(df: DataFrame, cols: list[str], strict: bool = True) -> DataFrame:
    """Decimal-comma text (``1234,56``) to double; thousands separators are not handled."""
    def one(c: str) -> Column:
        text = F.regexp_replace(F.trim(F.col(c)), ",", ".")
        return text.cast("double") if strict else text.try_cast("double")

    return df.withColumns({c: one(c) for c in cols})


def recode_values(df: DataFrame, col: str, mapping: dict, unknown: str = "keep", default=None) -> DataFrame:
    """Codes mapped through ``mapping``; unknown codes are kept (``'keep'``),
    nulled (``'null'``) or set to ``default`` (``'default'``)."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(lookup, F.col(col))
    if unknown == "keep":
        out = F.coalesce(hit, F.col(col))
    elif unknown == "default":
        out = F.coalesce(hit, F.lit(default))
    else:
        out = hit
    return df.withColumn(col, out)


def truncate_text(df: DataFrame, cols: list[str], size: int, marker: str | None = None) -> DataFrame:
    """Text cut to ``size`` characters; with ``marker``, trimmed first and cut to
    ``size - len(marker)`` characters plus the marker when longer than ``size``."""
    def one(c: str) -> Column:
        if marker is None:
            return F.substring(F.col(c), 1, size)
        t = F.trim(F.col(c))
        return F.when(F.length(t) > size, F.concat(F.substring(t, 1, size - len(marker)), F.lit(marker))).otherwise(t)

    return df.withColumns({c: one(c) for c in cols})


#: What a field of a pipe-separated file of JSON records must not hold:
#: control characters, quotes, the separator and backslashes.
UNSAFE = r"""[\p{Cntrl}"'|\\]"""


def clean_text(c: Column) -> Column:
    """One string made safe for pipe-separated, JSON-carrying files.

    Every run of unsafe characters and white space becomes one space, and both
    ends are trimmed.
    """
    return F.trim(F.regexp_replace(c, f"(?U)(?:{UNSAFE}|\\s)+", " "))


def _clean_nested(c: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return clean_text(c)
    if isinstance(kind, StructType):
        inner = F.struct(*[_clean_nested(c[f.name], f.dataType).alias(f.name) for f in kind.fields])
        return F.when(c.isNotNull(), inner)
    if isinstance(kind, ArrayType):
        return F.transform(c, lambda x: _clean_nested(x, kind.elementType))
    if isinstance(kind, MapType):
        return F.transform_values(c, lambda _, v: _clean_nested(v, kind.valueType))
    return c


def sanitize_nested(df: DataFrame, col: str) -> DataFrame:
    """Every string inside ``col`` (struct, array or map, any depth) cleaned by :func:`clean_text`."""
    return df.withColumn(col, _clean_nested(F.col(col), df.schema[col].dataType))


#: The official forms of a person's and a company's tax ID.
CPF_FORM, CNPJ_FORM = "000.000.000-00", "00.000.000/0000-00"


def written_form(form: str) -> str:
    """A pattern for IDs of a form, with all, some or none of its marks and blanks round them.

    The ID must not be part of a longer number.
    """
    marks = "".join("[0-9]" if c == "0" else rf"\s*\{c}?\s*" for c in form)
    return rf"(?<![0-9.\-/]){marks}(?![0-9])"


def extract_tax_ids(df: DataFrame, text_col: str, out_col: str = "documento") -> DataFrame:
    """One row per CPF, then CNPJ, found in ``text_col`` (separators removed),
    or one row with a null ``out_col`` when the text holds none.  Check digits
    are not verified."""
    none = F.array().cast("array<string>")
    found = F.concat(
        *[
            F.coalesce(F.regexp_extract_all(F.col(text_col), F.lit(written_form(form)), F.lit(0)), none)
            for form in (CPF_FORM, CNPJ_FORM)
        ]
    )
    ids = F.transform(found, lambda s: F.regexp_replace(s, "[^0-9]", ""))
    return df.withColumn(out_col, F.explode_outer(ids))
