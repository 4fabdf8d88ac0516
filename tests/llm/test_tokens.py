"""Encoders, counters and packing against the tokenizers library."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer, models

from procurisk.llm import bpe, packing, unigram
from tests.llm.corpus import frame, texts

SPECIAL = [(2000, "<|endoftext|>x<|startoftext|> <|endof"), (2001, "it's we'll CAN'T aaaaaaa !!!!!!! ''s"), (2002, "12 3٤ ²")]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_equals_the_library(spark, library):
    rows = texts(4) + SPECIAL
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    decoded = [library.decode(x, skip_special_tokens=False) for x in ids]
    got = bpe.encode_decode(frame(spark, rows)).collect()
    want = [(i, x, d) for (i, _), x, d in zip(rows, ids, decoded)]
    assert sorted([tuple(r) for r in got], key=str) == sorted(want, key=str)

    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()

    want = [(i, len(x), sha(" ".join(map(str, x))), sha(d)) for i, x, d in want]
    got = bpe.encoding_digests(frame(spark, rows)).collect()
    assert sorted([tuple(r) for r in got], key=str) == sorted(want, key=str)
    assert bpe.encoding_digests(frame(spark, rows).limit(0)).count() == 0


def test_pairs_are_found_by_hash_like_by_search():
    words = bpe.WordBpe(bpe.vocabulary(None))
    rng = np.random.default_rng(3)
    keys = np.concatenate([words.keys, rng.integers(0, words.width**2, 20_000)])
    ranks = dict(zip(words.keys.tolist(), words.ranks.tolist()))
    symbols = np.stack([keys // words.width, keys % words.width], axis=1).ravel()
    owner = np.repeat(np.arange(len(keys)), 2)
    found = words.rank(symbols, owner, np.arange(0, len(symbols), 2))
    assert found.tolist() == [ranks.get(k, np.iinfo(np.int64).max) for k in keys.tolist()]
    assert 0 < words.shared.sum() < len(words.keys) / 10


def test_pack_holds_every_token_once_without_padding():
    rng = random.Random(6)
    for _ in range(100):
        lengths = [rng.choice([1, 2, rng.randint(1, 64), rng.randint(1, 900)]) for _ in range(rng.randint(0, 50))]
        seen = [np.zeros(n, int) for n in lengths]
        for sequence in packing.pack(lengths, 64):
            size = sum(n for _, _, n in sequence)
            assert size <= 64 and size & (size - 1) == 0
            for doc, start, n in sequence:
                seen[doc][start : start + n] += 1
        assert all((s == 1).all() for s in seen)


def test_documents_are_packed_in_the_tier_of_their_length():
    lengths = [3000] * 40 + [1500] * 60 + [700] * 100 + [200] * 900
    sequences = packing.pack(lengths, 4096)
    sizes = [sum(n for _, _, n in s) for s in sequences]
    assert all(sizes.count(size) >= 10 for size in (512, 1024, 2048, 4096))
    assert sum(size not in (512, 1024, 2048, 4096) for size in sizes) <= 9
    for size, sequence in zip(sizes, sequences):
        longest = max(n for _, _, n in sequence)
        assert size <= 512 or longest > size // 2


def test_packed_documents_have_the_library_s_tokens(spark, library):
    beyond_doubles = [(2**60 + 1, "an id"), (2**60 + 3, "and the next")]
    rows = [r for r in dict(texts(7) + SPECIAL + beyond_doubles).items()]
    tokens = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(frame(spark, rows), window=256, group_size=8).collect():
        part = np.array(tokens[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (r["length"], r["ids_crc32"])
        assert r["doc_tokens"] == len(tokens[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(t) for i, t in tokens.items()}
    for parts in [*pieces.values(), *sequences.values()]:
        at = 0
        for start, n in sorted(parts):
            assert start == at
            at += n
    assert packing.pack_documents(frame(spark, rows).limit(0)).count() == 0


def test_packing_leaves_no_words_in_its_workers(spark):
    def held(frames):
        for _ in frames:
            kept = [store for _, stores in bpe._LOADED.values() for store in stores.values()]
            yield pd.DataFrame({"held": [any("packedonly" in store for store in kept)]})

    rows = [(i, f"packedonly {t}") for i, t in texts(11)]
    assert packing.pack_documents(frame(spark, rows).repartition(8)).collect()
    workers = spark.range(64, numPartitions=16).mapInPandas(held, "held boolean")
    assert workers.where("held").isEmpty()


def test_step_groups_have_even_cost():
    rng = random.Random(8)
    sequences = packing.pack([rng.choice([rng.randint(1, 60), 3000]) for _ in range(3000)], 1024)
    cost = np.zeros(max(groups := packing.step_groups(sequences, 16)) + 1)
    for group, sequence in zip(groups, sequences):
        cost[group] += sum(n * n for _, _, n in sequence)
    assert cost.max() < 1.2 * cost.min()


def test_unigram_counts_equal_the_library(spark):
    scores = unigram.pieces()
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    rows = texts(9)
    want = []
    for i, t in rows:
        text = "▁" + t.replace(" ", "▁") if t else ""
        found = model.encode(text)
        # The library joins unknown letters to one token; each counts as its bytes.
        sizes = [1 if n else len(text[a:b].encode()) for n, (a, b) in zip(found.ids, found.offsets)]
        want.append((i, len(t or ""), sum(sizes)))
    got = unigram.token_counts(frame(spark, rows)).collect()
    assert sorted([tuple(r) for r in got], key=str) == sorted(want, key=str)
    assert unigram.token_counts(frame(spark, rows).limit(0)).count() == 0


def test_equal_scores_go_to_the_piece_that_starts_first():
    counter = unigram.UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.0, "c": -1.0, "bc": -2.0})
    assert counter.words(["ab", "abc", "é", "a"]) == [1, 2, 2, 1]
