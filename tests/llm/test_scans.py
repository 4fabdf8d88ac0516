"""License scan, quality, shards and vectors against plain versions."""

import re
import tracemalloc
import string
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from procurisk.llm import embeddings, licenses, quality, shards
from procurisk.llm.common import lowest_hashes
from procurisk.llm.license_rules import KINDS, PHRASES, rules
from tests.llm.corpus import frame, texts

NOTICES = [
    (3000, "Released under the MIT License. MIT license, mit license"),
    (3001, "SPDX-License-Identifier: GPL-3.0-or-later"),
    (3002, "This work is licensed under the GNU General Public License, version 3."),
    (3003, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."),
    (3004, "permit license; the mits license; MITé license"),
    (3005, "see http://www.gnu.org/copyleft/gpl.html"),
    (3006, "see http://www.gnu.org/copyleft/fdl.html"),
]


def every_match(parts):
    """All texts that a pattern of letters, sets, groups, | and ? matches, up to its closing bracket."""
    letters, found, row, before = string.ascii_lowercase + string.digits + " ", set(), {""}, set()
    for part in parts:
        if part == ")":
            break
        if part == "|":
            found, row = found | row, {""}
        elif part == "?":
            row = row | before
        else:
            options = every_match(parts) if part == "(" else re.findall(part, letters)
            before, row = row, {a + b for a in row for b in options}
    return found | row


def scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    base = defaultdict(list)
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        for at in range(len(words)):
            if words[at : at + len(parts)] == parts:
                base[label].append(at)
    line = " " + " ".join(words) + " "
    found = []
    for n, rule in enumerate(rules()):
        found += [(m.start(), -m.end(), rule.kind, n) for m in re.finditer(rule.pattern, line)]
    found.sort()
    alone = [x for i, x in enumerate(found) if not any(y[1] <= x[1] and y[2] <= x[2] for y in found[:i])]
    labels = sorted({*base, *(rules()[x[3]].label for x in alone)})
    places = sum(base.values(), [])
    score = max([0.8 * bool(base), *(list(KINDS.values())[x[2]] for x in alone)])
    return (
        *(len(words), len(places), min(places, default=None), max(places, default=None)),
        *(",".join(sorted(base)), ",".join(labels), score),
    )


def test_license_scan(spark):
    rows = texts(10) + NOTICES
    want = sorted([(i, *scan(t)) for i, t in rows], key=str)
    got = licenses.scan_licenses(frame(spark, rows))
    assert sorted([tuple(r) for r in got.collect()], key=str) == want
    assert {r[6] for r in want} >= {"mit", "gpl-3.0", "gpl,gpl-3.0", "apache,apache-2.0,cc-by-nc", "gfdl"}
    assert licenses.scan_licenses(frame(spark, rows).limit(0)).count() == 0


def test_every_rule_holds_its_keyword_and_labels_are_known():
    assert len(rules()) > 200
    for rule in rules():
        assert re.compile(rule.pattern) and rule.keyword == rule.keyword.strip()
        pattern = rule.pattern.removeprefix("(?<= )(?:").removesuffix(")(?= )")
        for text in every_match(iter(re.findall(r"\[.*?\]|.", pattern))):
            assert re.fullmatch(pattern, text) and rule.keyword in text, (rule, text)


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(docs, labels, sample=500)
    scored = quality.with_scores(docs, model).where(quality.is_held_out("doc_id")).join(labels, "doc_id")
    right = scored.select(F.avg((F.col("quality") == (F.col("score") >= 0.3).cast("int")).cast("double"))).first()[0]
    assert right > 0.95
    rows = texts(11)
    odd = quality.with_scores(frame(spark, rows), model)
    assert odd.count() == len(rows) and odd.where("score is null or score < 0 or score > 1").count() == 0
    assert quality.with_scores(frame(spark, rows).limit(0), model).count() == 0
    ignorant = quality.with_scores(frame(spark, rows), quality.fit(docs, labels.limit(0)))
    assert ignorant.where("score = 0.5").count() == len(rows)


def test_well_formed_nonsense_scores_below_prose():
    # Made-up sentences of equal form; those of the second kind use words that mean nothing.
    rng = np.random.default_rng(3)
    prose = "the river carries old boats past quiet farms while people mend nets and talk about rain".split()
    nonsense = "vle qorim tarbles eni dorps neft zurla mavon plimo renfed quast bim wolks unt ferga sopt".split()

    def text(words):
        return " ".join(" ".join(rng.choice(words, 9)).capitalize() + "." for _ in range(12))

    texts = [text(words) for _ in range(40) for words in (prose, nonsense)]
    model = quality.QualityModel.fit(np.array([quality.terms(t) for t in texts], np.float32), np.array([1, 0] * 40))
    good, bad = (model.score([text(words) for _ in range(20)]) for words in (prose, nonsense))
    assert good.min() > 0.8 and bad.max() < 0.2


def test_learning_quality_takes_little_memory_beside_the_terms():
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 3, (4000, quality.TERMS), np.int8).astype(np.float16)
    tracemalloc.start()
    model = quality.QualityModel.fit(counts, np.arange(4000) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.vectors.shape == (4000, 48)
    assert peak < 5 * counts.nbytes


def test_scoring_takes_little_memory_however_many_texts_come_at_once():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((4000, 48)).astype(np.float32)
    basis = rng.standard_normal((quality.TERMS, 48)).astype(np.float32)
    model = quality.QualityModel(np.ones(quality.TERMS, np.float32), basis, vectors, np.ones(4000))
    tracemalloc.start()
    model.score(["Some text."] * 3000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_leading_vectors_match_a_full_decomposition():
    rows = np.random.default_rng(6).standard_normal((300, 120)) * np.geomspace(1, 0.01, 120)
    whole = np.linalg.eigh(rows.T @ rows)[1][:, ::-1][:, :10]
    assert np.allclose(np.abs(np.sum(whole * quality._leading(rows.T @ rows, 10), axis=0)), 1)


def test_quality_vote_matches_a_plain_one():
    rng = np.random.default_rng(4)
    words = ["tree", "Sea", "12", "a|b", "sand", "WIND", "low,", "--"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(60)]
    labels = rng.integers(0, 2, 60)
    model = quality.QualityModel.fit(np.array([quality.terms(t) for t in texts], np.float32), labels, dimensions=6)
    asked = [" ".join(rng.choice(words, 15)) for _ in range(10)]
    forms = quality.TERMS - 1024
    for text, score in zip(asked, model.score(asked)):
        row = quality.terms(text).astype(float) * model.weights
        row = np.concatenate([part / np.linalg.norm(part) for part in (row[:forms], row[forms:])]) @ model.basis
        near = sorted(((float(row @ v / np.linalg.norm(row)), y) for v, y in zip(model.vectors, model.labels)), reverse=True)[:5]
        votes = [(max(c, 0), y) for c, y in near]
        assert abs(score - sum(c * y for c, y in votes) / sum(c for c, _ in votes)) < 1e-3


def test_samples_have_the_lowest_hashes(spark):
    rows = spark.range(0, 20_000, 1, 16)
    got = {r.id for r in lowest_hashes(rows, "id", size=500).collect()}
    assert got == {r.id for r in rows.orderBy(F.xxhash64("id")).limit(len(got)).collect()}
    assert 450 <= len(got) <= 500
    assert lowest_hashes(rows, "id", size=30_000).count() == 20_000
    assert lowest_hashes(rows.limit(0), "id", size=5).count() == 0


def test_quality_learns_from_one_row_of_each_id(spark):
    docs = frame(spark, [(i % 10, f"text number {i}") for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    learnt = labels.where(~quality.is_held_out("doc_id")).count()
    assert len(quality.fit(docs, labels).vectors) == learnt > 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    table = shards.lookup_table(names)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    less = shards.lookup_table(names[:-1])
    moved = (table != less) & (table != 19)
    assert moved.mean() < 0.05
    double = np.bincount(shards.lookup_table(names, weights=[2] + [1] * 19))
    assert abs(double[0] - 2 * double[1]) <= 2
    rows = texts(12)
    got = shards.assign_shards(frame(spark, rows), names).toPandas()
    assert len(got) == len(rows) and got.groupby("doc_id").shard.nunique().max() == 1
    assert (got.shard == table[got.slot]).all()


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 20)
    rng = np.random.default_rng(13)
    base = rng.normal(size=(40, 24))
    near = base[rng.integers(0, 40, 160)] + rng.normal(size=(160, 24)) * rng.choice([0, 0.05, 0.15], (160, 1))
    vectors = np.concatenate([base, near]).astype(np.float32)
    rows = [(i * 2, v.tolist(), int(rng.integers(0, 2))) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [nan] * 24, [inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    links = defaultdict(set)
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[2] == b[2] and a[2] is not None and a[1] and b[1] and len(a[1]) == len(b[1]):
                x, y = (np.array([np.nan if c is None else c for c in r[1]]) for r in (a, b))
                if np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any():
                    if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                        links[a[0]].add(b[0])
                        links[b[0]].add(a[0])
    want = {}
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        want[i] = (len(links[i]), min(seen), min(seen) == i)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("key", F.lit("odd"))
    got = embeddings.near_duplicate_vectors(table.repartition(3)).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert sum(n > 0 for n, _, _ in want.values()) > 50
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0

