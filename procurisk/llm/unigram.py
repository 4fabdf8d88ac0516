"""Token counts of a unigram language model without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming over the end positions carries the best score and its number of
pieces.  On equal scores the piece that starts first wins, as in the tokenizer.
"""

from __future__ import annotations

import os
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.common import runs
from procurisk.llm.words import WordStore

SPACE = "▁"
#: A word with the spaces before it, or a line break.  No piece holds a space
#: after another letter, or a line break, so a best path passes their edges.
_UNIT = regex.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
_UNKNOWN_PENALTY = 10.0


def pieces(model: str | None = None) -> dict[str, float]:
    """Normal pieces and their scores; ``model`` is a file, or None for TOKENIZER_DIR's."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    m = sentencepiece.SentencePieceProcessor(model_file=path)
    return {
        m.id_to_piece(i): m.get_score(i)
        for i in range(m.vocab_size())
        if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))
    }


class UnigramCounter:
    """Counts the pieces of the best segmentation; unknown letters count as their bytes."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in scores):
            raise ValueError("a piece spans two words")
        self.unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self.letters = np.array(sorted(ord(p) for p in scores if len(p) == 1), np.uint32)
        self.sizes = np.fromiter(map(len, scores), np.int64, len(scores))
        self.scores = np.fromiter(scores.values(), np.float64, len(scores))
        self.automaton = ahocorasick.Automaton()
        for n, piece in enumerate(scores):
            self.automaton.add_word(piece, n)
        self.automaton.make_automaton()

    def words(self, texts: list[str]) -> list[int]:
        """Piece counts of many non-empty words, one letter of each at a time."""
        text = "".join(texts).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(texts)), lengths)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        odd = np.flatnonzero(~np.isin(letters, self.letters))
        bytes_of = 1 + (letters[odd] > 0x7F) + (letters[odd] > 0x7FF).astype(int) + (letters[odd] > 0xFFFF)
        end = np.concatenate([found[:, 0], odd])
        size = np.concatenate([self.sizes[found[:, 1]], np.ones(len(odd), np.int64)])
        score = np.concatenate([self.scores[found[:, 1]], np.full(len(odd), self.unknown)])
        pieces = np.concatenate([np.ones(len(found), np.int64), bytes_of])
        # The automaton gives matches by their end, longest first; sorted by the
        # place of that end in the word, those that start first stay in front.
        place = end - first[word[end]]
        own = np.flatnonzero(size <= place + 1)
        own = own[np.argsort(end[own], kind="stable")]
        short = np.uint16 if lengths.max(initial=0) < 1 << 16 else np.int64
        own = own[np.argsort(place[own].astype(short), kind="stable")]
        end, size, score, pieces, place = (x[own] for x in (end, size, score, pieces, place))
        # Each word has one node more than letters: the one before its first letter.
        after = end + word[end] + 1
        before = after - size
        best, count = np.zeros(len(text) + len(texts)), np.zeros(len(text) + len(texts), np.int64)
        steps = np.append(runs(place), len(place))
        nodes = runs(after)
        cuts = np.searchsorted(nodes, steps)
        for lo, hi, a, b in zip(steps[:-1], steps[1:], cuts[:-1], cuts[1:]):
            total = best[before[lo:hi]] + score[lo:hi]
            heads = nodes[a:b] - lo
            top = np.maximum.reduceat(total, heads)
            widths = np.diff(np.append(heads, hi - lo))
            level = np.flatnonzero(total == np.repeat(top, widths))
            chosen = lo + level[np.searchsorted(level, heads)]
            best[after[chosen]] = top
            count[after[chosen]] = count[before[chosen]] + pieces[chosen]
        return count[first + lengths + np.arange(len(texts))].tolist()


def units(text: str | None) -> list[str]:
    """The parts of a text that are segmented on their own."""
    return _UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []


def token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_chars and n_tokens of every whole text.

    A text starts with a space mark, and each further space is one; other white
    space is text.  Null and empty texts have no tokens.
    """
    scores = docs.sparkSession.sparkContext.broadcast(pieces(model))
    loaded: list[WordStore] = []

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        if not loaded:
            loaded.append(WordStore(UnigramCounter(scores.value).words))
        return pd.Series([sum(counts) for counts in loaded[0].of_texts(text, units)], dtype="int64")

    return docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        of("text").alias("n_tokens"),
    )
