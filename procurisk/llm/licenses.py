"""License notices by ordered signature rules with a keyword gate.

A text becomes its lower-case words with single blanks between them.  Each rule
is a regular expression with a keyword that must occur first, so most rules
never run on most texts.  Detections are intervals of the text; one that lies
within a detection of a higher kind, or within a longer one of its own kind, is
suppressed.  Everything is a built-in column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurisk.llm.common import attach
from procurisk.llm.license_rules import KINDS, PHRASES, rules

#: Everything but ASCII letters, digits and non-ASCII characters parts words.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: str) -> Column:
    """The words of a text in lower case, with a blank before and after each.

    ``lower`` changes letters outside A-Z too.  That moves no word's edges, and
    no letter outside ASCII turns into one of the phrases' letters.
    """
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD, " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _blanks(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in the words, and its first and last word number."""
    spaced = f" {phrase} "
    there = F.contains(words, F.lit(spaced))
    first = F.instr(words, spaced)
    last = F.length(words) - F.instr(F.reverse(words), spaced[::-1]) - len(spaced) + 2
    return (
        F.when(there, F.regexp_count(words, F.lit(f"(?= {phrase} )"))).otherwise(0).cast("long"),
        F.when(there, _blanks(F.substring(words, F.lit(1), first - 1))),
        F.when(there, _blanks(F.substring(words, F.lit(1), last - 1))),
    )


def _detections(texts: DataFrame) -> DataFrame:
    """(key, label, confidence): what the rules find and nothing covers."""
    table = rules()

    def of_rule(values) -> Column:
        return F.element_at(F.split(F.lit("\n".join(map(str, values))), "\n"), F.col("rule") + 1)

    keywords = F.split(F.lit("\n".join(r.keyword for r in table)), "\n")
    able = F.filter(
        F.sequence(F.lit(0), F.lit(len(table) - 1)), lambda n: F.contains("words", F.element_at(keywords, n + 1))
    )
    hits = (
        texts.select("key", "words", F.explode(able).alias("rule"))
        .withColumn("pattern", of_rule(r.pattern for r in table))
        .where(F.rlike("words", F.col("pattern")))
        .select(
            "key",
            "rule",
            of_rule(r.label for r in table).alias("label"),
            of_rule(r.kind for r in table).cast("int").alias("kind"),
            F.posexplode(
                F.arrays_zip(
                    F.expr("split(words, pattern)").alias("gap"),
                    F.expr("regexp_extract_all(words, pattern, 0)").alias("hit"),
                )
            ).alias("at", "part"),
        )
        .select("key", "rule", "label", "kind", "at", F.length("part.gap").alias("gap"), F.length("part.hit").alias("hit"))
    )
    so_far = Window.partitionBy("key", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    intervals = (
        hits.withColumn("end", F.sum(F.col("gap") + F.coalesce("hit", F.lit(0))).over(so_far))
        .where("hit is not null")
        .select("key", "rule", "label", "kind", (F.col("end") - F.col("hit")).alias("start"), "end")
    )
    # In this order, whatever covers an interval comes before it.
    outer = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind", "rule")
    outer = outer.rowsBetween(Window.unboundedPreceding, -1)
    covered = reduce(
        lambda a, b: a | b,
        [
            (F.col("kind") >= n) & F.coalesce(F.max(F.when(F.col("kind") == n, F.col("end"))).over(outer) >= F.col("end"), F.lit(False))
            for n in range(len(KINDS))
        ],
    )
    confidence = F.element_at(F.array(*[F.lit(c) for c in KINDS.values()]), F.col("kind") + 1)
    return intervals.withColumn("covered", covered).where("not covered").select("key", "label", confidence.alias("confidence"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every whole text.

    Returns one row per row of ``docs``: doc_id, n_words, n_base (places where
    one of the base phrases stands), first_word and last_word (their smallest
    and largest word number, from 0, or null), base_labels, labels (of phrases
    and rules; distinct, sorted, comma-joined) and score, the confidence of the
    surest detection from 0 to 1.  Null and empty texts have no words, empty
    labels and score 0.
    """
    words = docs.select("doc_id", spaced_words("text").alias("words"))
    places = {label: _places(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    counts, firsts, lasts = zip(*places.values())
    base = F.array_compact(F.array(*[F.when(c > 0, F.lit(label)) for label, (c, _, _) in places.items()]))
    scanned = words.select(
        "doc_id",
        F.when(F.trim("words") == "", 0).otherwise(_blanks(F.col("words")) - 1).cast("long").alias("n_words"),
        reduce(lambda a, b: a + b, counts).alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        F.array_sort(base).alias("base"),
        F.xxhash64("words").alias("key"),
    )
    keywords = sorted({r.keyword for r in rules()}, key=len)
    short = [k for k in keywords if not any(o != k and o in k for o in keywords)]
    gate = reduce(lambda a, b: a | b, [F.contains("words", F.lit(k)) for k in short])
    # Equal texts have equal detections, so each distinct text is searched once.
    texts = words.where(gate).select(F.xxhash64("words").alias("key"), "words").dropDuplicates(["key"])
    found = (
        _detections(texts)
        .groupBy("key")
        .agg(F.collect_set("label").alias("found"), F.max("confidence").alias("confidence"))
    )
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    base_score = F.when(F.size("base") > 0, 0.8).otherwise(0.0)
    return attach(scanned, found, "key").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.greatest(F.coalesce("confidence", F.lit(0.0)), base_score).alias("score"),
    )
