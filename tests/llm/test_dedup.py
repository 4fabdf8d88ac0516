"""Exact, fingerprint and passage dedup against brute force."""

import hashlib
import itertools
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from procurisk.llm import common, exact, simhash, substrings
from tests.llm.corpus import frame, texts

BLANKS = b" \t\n\x0b\f\r"
LAST = 2**63 - 1


def results(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_exact_duplicates(spark):
    rows = texts()
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").encode().translate(None, BLANKS)].append((-len(t or ""), i is None, i or 0, i))
    want = []
    for i, t in rows:
        text = (t or "").encode().translate(None, BLANKS)
        keep = min(groups[text])[3]
        want.append((i, keep, len(groups[text]), keep == i, hashlib.sha256(text).hexdigest()))
    columns = "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    assert results(exact.exact_duplicates(frame(spark, rows)), *columns) == sorted(want, key=str)
    # A digest that many chunks share: identifiers must still tell them apart.
    weak = exact.exact_duplicates(frame(spark, rows), digest=lambda c: F.length(c).cast("long") % 7)
    assert results(weak, *columns) == sorted(want, key=str)
    assert exact.exact_duplicates(frame(spark, rows).limit(0)).count() == 0


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_near_duplicates(spark):
    rows = texts(2)
    prints = [fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            root[find(a)] = find(b)
    smallest = defaultdict(list)
    for n, (i, _) in enumerate(rows):
        smallest[find(n)].append(i)
    want = [
        (i, f"{prints[n]:016x}", min((x for x in smallest[find(n)] if x is not None), default=None))
        for n, (i, _) in enumerate(rows)
    ]
    got = simhash.near_duplicates(frame(spark, rows))
    assert results(got, "doc_id", "fingerprint", "component_id") == sorted(want, key=str)
    assert simhash.near_duplicates(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 2, 4, 7])
def test_every_close_pair_shares_an_index_list(bits):
    lists = simhash._lists(bits)
    for differing in itertools.combinations(range(8), bits):
        assert any(not set(places) & set(differing) for places in lists)


def test_long_index_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**62, 3)
    values = {int(b) ^ (1 << int(x)) ^ (1 << int(y)) for b in base for x, y in rng.integers(0, 60, (80, 2))}
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), 4)
    found = common.components(edges).toPandas()
    near = {v: min(base, key=lambda b: (int(b) ^ v).bit_count()) for v in values}
    groups = defaultdict(set)
    for node, root in found.itertuples(index=False):
        groups[root] |= {near[node]}
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == 3
    assert len(found) + 3 == len(values)


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 400)]
    got = common.components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in got} == {(i, 100) for i in range(101, 161)} | {(i, 5) for i in range(200, 400)}


def without_repeats(rows, length):
    first = {}
    data = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for at in range(len(t) - length + 1):
            piece = t[at : at + length]
            first[piece] = min(first.get(piece, i), i)
    for (i, _), (key, t) in zip(rows, data):
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - length + 1):
            if first[t[at : at + length]] < key:
                gone[at : at + length] = True
        rest = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((np.diff(gone.astype(int)) == -1).sum())
        yield i, len(t), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest(), rest


@pytest.mark.parametrize("hot", [0, 5000])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT_RUNS", hot)
    rows = texts(3)
    want = list(without_repeats(rows, 50))
    got = substrings.remove_repeats(frame(spark, rows))
    columns = "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert results(got, *columns) == sorted([w[:5] for w in want], key=str)
    cut = substrings.without_repeats(frame(spark, rows))
    assert cut.columns == frame(spark, rows).columns
    left = [(w[0], w[5].decode("utf-8", "ignore") if t is not None else None) for w, (_, t) in zip(want, rows)]
    assert results(cut, "doc_id", "text") == sorted(left, key=str)
    assert substrings.remove_repeats(frame(spark, rows).limit(0)).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(5)
    for length in (16, 17, 50):
        data = rng.choice(np.frombuffer(b"ab", np.uint8), 500)
        data = np.concatenate([data, data[:300], np.full(200, 97, np.uint8)])
        starts = np.arange(len(data) - length + 1)
        order, first = substrings.sort_suffixes(data, starts, length)
        strings = [data.tobytes()[i : i + length] for i in order]
        assert strings == sorted(strings)
        assert first.tolist() == [n for n, s in enumerate(strings) if not n or s != strings[n - 1]]


def test_long_texts_are_worked_on_in_portions():
    size = substrings._TEXT_AT_ONCE
    rows = pd.DataFrame({"doc": range(9), "text": ["a", None, *["b" * (size // 2)] * 5, "c" * 3 * size, ""]})
    parts = list(substrings._portions(iter([rows, rows[:0]])))
    assert pd.concat(parts).equals(rows)
    assert max(p["text"].str.len()[1:].sum() for p in parts) <= size


def test_remaining_text_is_held_for_one_document_at_a_time():
    text, count = "d" * 1_000_000, 30
    tracemalloc.start()
    rows = substrings._measures([text] * count, [0] * count, [None] * count)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == [(len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest())] * count
    assert peak < 5 * len(text)
