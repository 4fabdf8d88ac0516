"""Name normalisation for matching: ASCII, upper case, single spaces.

Spark has no Unicode normalisation function, so compatibility decomposition is
compiled into column expressions once, from Python's own Unicode tables:
characters that decompose to one ASCII character go through one ``translate``
call, and in the few texts that still hold others each character is looked up
in one map (``ﬁ``, ``½``, ``№``).  What is then left outside ASCII is deleted.
Everything runs on the JVM, with no Python on the executors.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Python's str.split() sees it.
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]"


@lru_cache(maxsize=1)
def ascii_folding_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(sources, targets, expansions) derived from NFKD for every code point."""
    src, dst, expand = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            expand.append((ch, folded))
    return "".join(src), "".join(dst), tuple(expand)


def fold_ascii(col: Column) -> Column:
    """NFKD decomposition followed by removal of every non-ASCII character."""
    src, dst, expand = ascii_folding_tables()
    out = F.translate(col, src, dst)
    # Control characters part the entries, since expansions hold punctuation.
    table = F.str_to_map(F.lit("\x02".join(f"{c}\x01{e}" for c, e in expand)), F.lit("\x02"), F.lit("\x01"))
    letters = F.regexp_extract_all(out, F.lit("(?s)."), F.lit(0))
    long = F.array_join(F.transform(letters, lambda c: F.coalesce(F.try_element_at(table, c), c)), "")
    out = F.when(out.rlike("[^\\x00-\\x7F]"), long).otherwise(out)
    return F.regexp_replace(out, "[^\\x00-\\x7F]", "")


def squeeze_spaces(col: Column) -> Column:
    """Collapse every whitespace run to one space and trim both ends."""
    return F.trim(F.regexp_replace(col, WHITESPACE_CLASS + "+", " "))


def normalize_name(col: Column, drop_quotes: bool = True) -> Column:
    """Matching form of a name: folded to ASCII, no apostrophes, upper case, single spaces."""
    out = fold_ascii(col)
    if drop_quotes:
        out = F.regexp_replace(out, "'", "")
    return squeeze_spaces(F.upper(out))
