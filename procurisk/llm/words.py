"""Texts as white-space separated words whose results are computed once each.

Tokenisers treat such words on their own, and a corpus repeats them, so each
worker keeps what it has worked out per word.  The store is emptied when it
reaches ``LIMIT`` entries; that costs time, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

LIMIT = 600_000
#: New words worked out at once, and characters split to words at once.
WORDS, CHARACTERS = 30_000, 1 << 21


class WordStore(dict):
    """Results by word; ``work_out`` finds those of many new words at once."""

    def __init__(self, work_out: Callable[[list[str]], list]):
        super().__init__()
        self.work_out = work_out

    def fill(self, words: set[str]) -> None:
        if len(self) > LIMIT:
            self.clear()
        new = list(filterfalse(self.__contains__, words))
        for at in range(0, len(new), WORDS):
            part = new[at : at + WORDS]
            self.update(zip(part, self.work_out(part)))

    def of_texts(self, texts: Iterable[str | None], split: Callable[[str | None], list[str]]) -> Iterator[list]:
        """The results of each text's words, a few texts in memory at a time."""
        held, size = [], 0
        for text in texts:
            held.append(split(text))
            size += len(text or "")
            if size >= CHARACTERS:
                yield from self._results(held)
                held, size = [], 0
        yield from self._results(held)

    def _results(self, texts: list[list[str]]) -> Iterator[list]:
        self.fill(set().union(*texts))
        for words in texts:
            yield list(map(self.__getitem__, words))
