"""Byte-pair encoding and decoding in batched merge rounds.

The symbols of many words lie in one flat array.  In each round every word
merges its pair of lowest rank, wherever it occurs in the word; ranks are
found by a hash of the pair.  Finished words leave the array, so the rounds get
shorter.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.common import runs
from procurisk.llm.words import WordStore

_NO_RANK = np.iinfo(np.int64).max
#: Binary digits of a pair's hash, and an odd number that spreads the pairs.
_HASH_BITS, _SPREAD = 20, np.uint64(0x9E3779B97F4A7C15)
#: White space as Unicode has it; ``str.split`` also splits at U+001C to U+001F.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def split_words(text: str | None) -> list[str]:
    """The text's parts between white space."""
    if not text:
        return []
    if _SEPARATORS.search(text):
        return [w for w in _SPACE.split(text) if w]
    return text.split()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder for a vocabulary of lower-case words with an end-of-word mark.

    ``definition`` is the text of a tokenizer file of this kind: normal form C,
    lower case, a split pattern, byte letters, and merges.
    """

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, vocab = data["model"], data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in {**vocab, **self.special}.items()}
        self.width = max(self.tokens) + 1
        self.pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        end = model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        # Where a pair is in ``keys``, by its hash; pairs with the same hash are searched for.
        slots = self._hash(self.keys)
        self.places = np.zeros(1 << _HASH_BITS, np.int64)
        self.places[slots] = np.arange(len(slots))
        self.shared = np.bincount(slots, minlength=1 << _HASH_BITS) > 1

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    def rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at ``at``; a word's last symbol starts none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * self.width + symbols[after]
        slot = self._hash(key)
        place = self.places[slot]
        shared = np.flatnonzero(self.shared[slot])
        place[shared] = np.minimum(np.searchsorted(self.keys, key[shared]), len(self.keys) - 1)
        known = (self.keys[place] == key) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.ranks[place], _NO_RANK)

    def merge(self, lines: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``lines`` in one array, and where those of each line start.

        A line holds at least one byte, and a line break ends each.
        """
        raw = np.frombuffer(lines, np.uint8)
        breaks = np.flatnonzero(raw == 10)
        symbols = self.inner[raw]
        symbols[breaks - 1] = self.final[raw[breaks - 1]]
        symbols = np.delete(symbols, breaks)
        owner = np.repeat(np.arange(len(breaks)), np.diff(breaks, prepend=-1) - 1)
        rank = self.rank(symbols, owner, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            first = runs(owner)
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            done = best == _NO_RANK
            finished.append((owner[done], symbols[done]))
            # In a run such as "aaa" the pairs overlap: take every other one.
            places = np.flatnonzero((rank == best) & ~done)
            keep = ~done
            if len(places):
                start = np.concatenate([[True], np.diff(places) != 1])
                since = places - places[start][np.cumsum(start) - 1]
                places = places[since % 2 == 0]
                symbols[places] = self.merged[rank[places]]
                keep[places + 1] = False
            places = (np.cumsum(keep) - 1)[places]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            # Only the new symbols and their left neighbours start new pairs.
            for at in (places, places[places > 0] - 1):
                rank[at] = self.rank(symbols, owner, at)
        owner, symbols = (np.concatenate(x) for x in zip(*finished or [(owner, symbols)]))
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.searchsorted(owner[order], np.arange(len(breaks) + 1))

    def words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word, which holds no white space."""
        ids, edges = self.joined(words)
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def words_as_bytes(self, words: list[str]) -> list[bytes]:
        """Each word's token ids as little-endian 32-bit numbers."""
        ids, edges = self.joined(words)
        data = ids.astype("<u4").tobytes()
        return [data[4 * a : 4 * b] for a, b in zip(edges, edges[1:])]

    def joined(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Token ids of all words in one array, and the edges between words."""
        special = [n for n, w in enumerate(words) if "<" in w and self.cut.search(w)]
        if special:
            rest = list(words)
            for n in special:
                rest[n] = ""
            found = self.words(rest)
            for n in special:
                found[n] = self.with_special(words[n])
            return np.concatenate(found), [0, *np.cumsum([len(x) for x in found]).tolist()]
        text = "\n".join([*words, ""])
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        parts = self.pattern.findall(text.lower())
        number = dict(zip(dict.fromkeys(["\n", *parts]), count()))
        part = np.fromiter(map(number.__getitem__, parts), np.int64, len(parts))
        del number["\n"]
        ids, starts = self.merge("\n".join([*number, ""]).encode("utf-8", "replace"))
        # The line breaks between words are parts without ids.
        starts = np.concatenate([[0], starts])
        sizes = starts[part + 1] - starts[part]
        stops = np.cumsum(sizes)
        flat = ids[np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts[part] - stops + sizes, sizes)]
        return flat, [0, *stops[part == 0].tolist()]

    def with_special(self, word: str) -> np.ndarray:
        """Token ids of a word that may hold special tokens' strings."""
        parts = self.cut.split(word)
        return np.concatenate(
            [np.array([self.special[p]]) if n % 2 else self.words([p])[0] for n, p in enumerate(parts)]
        )

    def decode(self, ids) -> str:
        """The tokens with a blank between them, end-of-word marks included."""
        return " ".join(map(self.tokens.__getitem__, ids))


def vocabulary(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; ``path`` is the file, or None for TOKENIZER_DIR's."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_LOADED: dict[str, tuple[WordBpe, dict]] = {}


def loaded(definition: str) -> tuple[WordBpe, dict]:
    """The encoder of a definition and a place for word stores, once per worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = (WordBpe(definition), {})
    return _LOADED[key]


def encode_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ids (array of token ids) and decoded text of every document.

    Null and blank texts have no ids and decode to the empty string.
    """
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))

    @F.pandas_udf("ids array<int>, decoded string")
    def of(text: pd.Series) -> pd.DataFrame:
        bpe, stores = loaded(definition.value)
        store = stores.setdefault("ids", WordStore(bpe.words))
        ids = [np.concatenate([np.zeros(0, np.int64), *x]) for x in store.of_texts(text, split_words)]
        return pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x.tolist()) for x in ids]})

    return docs.select("doc_id", of("text").alias("e")).select("doc_id", "e.ids", "e.decoded")


def encoding_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document.

    The digests are those of the ids in decimal with a blank between them, and
    of the decoded text.  Both are joined from the words' own strings, so long
    documents need no array of ids.  Null and blank texts have no tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(text: pd.Series) -> pd.DataFrame:
        bpe, stores = loaded(definition.value)

        def strings(words):
            ids = [x.tolist() for x in bpe.words(words)]
            return [(len(x), " ".join(map(str, x)), bpe.decode(x)) for x in ids]

        store = stores.setdefault("strings", WordStore(strings))
        rows = []
        for words in store.of_texts(text, split_words):
            found = [x for x in words if x[0]]
            rows.append(
                (
                    sum(x[0] for x in found),
                    hashlib.sha256(" ".join([x[1] for x in found]).encode()).hexdigest(),
                    hashlib.sha256(" ".join([x[2] for x in found]).encode()).hexdigest(),
                )
            )
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", of("text").alias("e")).select("doc_id", "e.*")
