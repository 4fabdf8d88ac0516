"""Tax ID cleaning: CNPJ (14 digits, first 8 = group root) and CPF (11 digits).

Masked CPFs look like ``***456789**``: only digits 4 to 9 are published, so
people are linked across registers by those six characters plus the exact
name (the *masked key*).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_left(col: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; never truncate a longer value (unlike ``lpad``)."""
    c = _col(col)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def digits_only(col: Column | str, keep: str = "") -> Column:
    """Keep ASCII digits (and the characters in ``keep``, e.g. ``*``)."""
    extra = "".join("\\" + ch for ch in keep)
    return F.regexp_replace(_col(col), f"[^0-9{extra}]", "")


def masked_digits(col: Column | str) -> Column:
    """Characters 4 to 9 (1-based) of a CPF, full or masked."""
    return F.substring(_col(col), 4, 6)


def clean_document(col: Column | str) -> Column:
    """A struct (documento_limpo, tipo, raiz) from a dirty CPF or CNPJ.

    Digits only; 1 to 11 digits pad to an 11-digit CPF (``F``), 12 to 14 pad to
    a 14-digit CNPJ (``J``), anything else is null.  ``raiz`` is the CNPJ's
    8-digit group root.
    """
    d = digits_only(col)
    n = F.length(d)
    person = (n >= 1) & (n <= 11)
    company = (n >= 12) & (n <= 14)
    limpo = F.when(person, F.lpad(d, 11, "0")).when(company, F.lpad(d, 14, "0"))
    tipo = F.when(person, F.lit("F")).when(company, F.lit("J"))
    raiz = F.when(company, F.substring(F.lpad(d, 14, "0"), 1, 8))
    return F.struct(limpo.alias("documento_limpo"), tipo.alias("tipo"), raiz.alias("raiz"))


UNDISCLOSED_CPF = ["-4", "-0000000004", "000000000-4"]
"""Spellings of the electoral court's 'not disclosed' CPF marker."""


def null_undisclosed(col: Column | str) -> Column:
    """Null the undisclosed-CPF marker in any of its spellings."""
    c = _col(col)
    return F.when(~c.isin(UNDISCLOSED_CPF), c)
