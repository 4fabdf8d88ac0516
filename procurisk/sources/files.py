"""Raw files and downloaded pages as DataFrames.

Delimited text goes through Spark's CSV reader with every column as text;
:mod:`procurisk.sources.raw_lines` reads archives and files with banner lines.
Pages are parsed with regular expressions where the markup is regular, and with
the standard ``html.parser`` where it is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

CHARSETS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "utf8": "UTF-8", "utf-8": "UTF-8"}
"""Python charset names and the names Spark's CSV reader accepts."""


def scan_delimited(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = "latin1", columns: list[str] | None = None
) -> DataFrame:
    """A file or folder of delimited files with a header row; every column is text.

    ``NA`` and empty fields stay text, as the raw files mean them.
    """
    df = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", CHARSETS.get(encoding.lower(), encoding))
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )
    return df.select(*columns) if columns else df


def scan_json_envelope(spark: SparkSession, path: str, item_schema: StructType, field: str | None = None) -> DataFrame:
    """One row per element of a JSON document's ``field`` array, or of a top-level array."""
    if field is None:
        return spark.read.schema(item_schema).option("multiLine", "true").json(path)
    envelope = StructType([StructField(field, ArrayType(item_schema))])
    doc = spark.read.schema(envelope).option("multiLine", "true").json(path)
    return doc.select(F.inline(F.col(field)))


class _FirstTable(HTMLParser):
    """Rows of the first ``<table>``: cell texts and, per cell, its first link if the cell has ``link_class``."""

    def __init__(self, link_class: str):
        super().__init__()
        self.link_class = link_class
        self.depth = 0
        self.done = False
        self.rows: list[list[str]] = []
        self.links: list[list[str | None]] = []
        self.cell: list[str] | None = None
        self.cell_link: str | None = None
        self.want_link = False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
            self.links.append([])
        elif self.depth and tag in ("td", "th"):
            self.cell, self.cell_link = [], None
            self.want_link = self.link_class in (a.get("class") or "").split()
        elif self.cell is not None and tag == "a" and self.want_link and self.cell_link is None:
            self.cell_link = a.get("href")

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag in ("td", "th") and self.cell is not None and self.rows:
            self.rows[-1].append(" ".join("".join(self.cell).split()))
            self.links[-1].append(self.cell_link)
            self.cell = None
        elif tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.depth == 0

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


TABLE_ROW = StructType(
    [
        StructField("page_id", StringType()),
        StructField("linha", IntegerType()),
        StructField("campos", MapType(StringType(), StringType())),
        StructField("link", StringType()),
    ]
)


def scan_html_table(pages: DataFrame, link_class: str = "xl70", id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per data row of each page's first table.

    Row 0 gives the field names; ``campos`` maps them to the row's cell
    texts, and ``link`` is the first link found in a cell of ``link_class``.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for pid, html in zip(b[id_col], b[html_col]):
                p = _FirstTable(link_class)
                p.feed(html or "")
                if not p.rows:
                    continue
                header = p.rows[0]
                for i, (cells, links) in enumerate(zip(p.rows[1:], p.links[1:]), start=1):
                    link = next((x for x in links if x), None)
                    out.append((str(pid), i, dict(zip(header, cells)), link))
            yield pd.DataFrame(out, columns=["page_id", "linha", "campos", "link"])

    return pages.select(F.col(id_col).cast("string").alias(id_col), html_col).mapInPandas(parse, TABLE_ROW)


def extract_listing_links(pages: DataFrame, css_class: str = "tileHeadline", html_col: str = "html") -> DataFrame:
    """The ``href`` of the first link inside each element carrying ``css_class``, with its position.

    Ampersands come out plain, as an address has them.
    """
    pattern = (
        r"<[a-zA-Z][^>]*class=\"[^\"]*\b" + re.escape(css_class) + r"\b[^\"]*\"[^>]*>\s*<a\b[^>]*href=\"([^\"]*)\""
    )
    found = pages.select("*", F.posexplode(F.regexp_extract_all(F.col(html_col), F.lit(pattern), 1)).alias("posicao", "link"))
    return found.withColumn("link", F.replace("link", F.lit("&amp;"), F.lit("&"))).drop(html_col)


def linked_documents(listings: DataFrame, collected: DataFrame, css_class: str) -> DataFrame:
    """Each document that ``listings`` (url, html, data_coleta) link to: when it was listed and collected.

    ``coletado_em`` is the day on which ``collected`` (url, data_coleta) first has the
    document, null while it is still to be fetched.  A link without a host is one of
    the listing's own site.
    """
    site = F.regexp_extract("url", "^[a-z]+://[^/]+", 0)
    links = extract_listing_links(listings, css_class).select(
        F.when(F.col("link").startswith("/"), F.concat(site, "link")).otherwise(F.col("link")).alias("link"), "data_coleta"
    )
    listed = links.groupBy("link").agg(
        F.min("data_coleta").alias("primeira_listagem"), F.max("data_coleta").alias("ultima_listagem")
    )
    first = collected.groupBy(F.col("url").alias("link")).agg(F.min("data_coleta").alias("coletado_em"))
    return listed.join(first, "link", "left")


# The release list is a script call arquivos.push({"ano": "2023", "mes": "03", "dia": "01", ...}).
RELEASE_OBJECT = r"arquivos\.push\(\s*(\{[^}]*\})"


def discover_releases(pages: DataFrame, grain: str = "day", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per address, the latest release that its pages announce, as ``<url>/yyyyMMdd`` or ``<url>/yyyyMM``.

    Releases may stand in any order.  Monthly data carry no day; ``grain='month'``
    leaves the day out of daily ones too.
    """
    fields = StructType([StructField(k, StringType()) for k in ("ano", "mes", "dia")])
    found = F.regexp_extract_all(F.col(html_col), F.lit(RELEASE_OBJECT), 1)
    each = pages.select(url_col, F.explode(found).alias("o")).select(url_col, F.from_json("o", fields).alias("o"))
    day = F.coalesce("o.dia", F.lit("")) if grain == "day" else F.lit("")
    latest = each.groupBy(url_col).agg(F.max(F.concat("o.ano", "o.mes", day)).alias("data_lancamento"))
    return latest.where(F.col("data_lancamento").isNotNull()).select(
        url_col, "data_lancamento", F.concat_ws("/", url_col, "data_lancamento").alias("url_arquivo")
    )


class _ElementText(HTMLParser):
    """Text of the first element whose class list holds ``css_class`` (or whose id is ``element_id``)."""

    VOID = {"br", "img", "hr", "meta", "link", "input", "area", "base", "col", "embed", "source", "track", "wbr"}

    def __init__(self, css_class: str | None = None, element_id: str | None = None):
        super().__init__()
        self.css_class, self.element_id = css_class, element_id
        self.depth = 0
        self.done = False
        self.parts: list[str] = []

    def _hit(self, attrs) -> bool:
        a = dict(attrs)
        if self.css_class and self.css_class in (a.get("class") or "").split():
            return True
        return bool(self.element_id) and a.get("id") == self.element_id

    def handle_starttag(self, tag, attrs):
        if self.done or tag in self.VOID:
            return
        if self.depth:
            self.depth += 1
        elif self._hit(attrs):
            self.depth = 1

    def handle_endtag(self, tag):
        if self.depth and tag not in self.VOID:
            self.depth -= 1
            self.done = self.depth == 0

    def handle_data(self, data):
        if self.depth:
            self.parts.append(data)


def element_text(html: str, css_class: str | None = None, element_id: str | None = None) -> str | None:
    """Concatenated text of the first matching element of ``html``, or None."""
    p = _ElementText(css_class, element_id)
    p.feed(html or "")
    return "".join(p.parts) if p.parts or p.done else None


def page_texts(pages: DataFrame, fields: dict[str, dict], keep: list[str], html_col: str = "html") -> DataFrame:
    """Columns ``keep`` plus, per entry of ``fields`` (name -> ``css_class``/``element_id``),
    the text of the page's first matching element."""
    schema = StructType(
        [*[pages.schema[c] for c in keep], *[StructField(name, StringType()) for name in fields]]
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = b[keep].copy()
            for name, sel in fields.items():
                out[name] = [element_text(h, **sel) for h in b[html_col]]
            yield out

    return pages.select(*keep, html_col).mapInPandas(parse, schema)
