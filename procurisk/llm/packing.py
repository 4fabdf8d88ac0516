"""Packing tokenised documents into training sequences of several lengths.

Documents are routed by length to tiers, each with a context size of its own,
such as 512, 1024, 2048 and 4096.  Whole windows of the largest size are cut from
long documents first; what is left of each document opens a window in its tier,
and its gap is filled from shorter tiers, with whole documents while any fit
and with one cut piece at the end.  What remains when the documents run out is
dealt to sequences whose lengths are powers of two, so no sequence is padded.
Finished sequences of all tiers are dealt to step groups of equal attention cost.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.bpe import loaded, split_words, vocabulary
from procurisk.llm.words import WordStore

#: Tokens that one task packs together; more would only need more memory.
BUFFER_TOKENS = 1 << 22
PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long, step_group long"
)


def pack(lengths: list[int], window: int, tiers: int = 4) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token once.

    The highest tier's sequences are ``window`` long, a power of two, and those of
    each further tier half as long.  A document goes to the lowest tier that holds
    it whole.  Only the last few sequences may be shorter than their tier's; their
    lengths are different powers of two.
    """
    sequences, tails, shortest = [], [], max(window >> (tiers - 1), 1)
    for doc, n in enumerate(lengths):
        whole = n - n % window
        sequences += [[(doc, at, window)] for at in range(0, whole, window)]
        if n > whole:
            tails.append((n - whole, doc, whole))
    tails.sort()
    while tails:
        # The longest tail comes from the highest tier that still has any.
        n, doc, start = tails.pop()
        size = max(1 << (n - 1).bit_length(), shortest)
        sequence, gap = [(doc, start, n)], size - n
        while gap and tails:
            at = bisect_right(tails, (gap, len(lengths), 0))
            if at:
                n, doc, start = tails.pop(at - 1)
            else:
                left, doc, start = tails.pop(0)
                n = gap
                insort(tails, (left - n, doc, start + n))
            sequence.append((doc, start, n))
            gap -= n
        if not gap:
            sequences.append(sequence)
            continue
        while sequence:
            size //= 2
            if size <= sum(p[2] for p in sequence):
                part, sequence = _cut(sequence, size)
                sequences.append(part)
    return sequences


def _cut(sequence, size):
    """The first ``size`` tokens of a sequence, and the rest."""
    part = []
    for i, (doc, start, n) in enumerate(sequence):
        take = min(n, size)
        part.append((doc, start, take))
        size -= take
        if not size:
            rest = [(doc, start + take, n - take)] if take < n else []
            return part, rest + sequence[i + 1 :]
    return part, []


def step_groups(sequences, size: int) -> list[int]:
    """A group for each sequence: ``size`` to a group, with even attention cost.

    Cost grows with the square of a piece's length, so sequences are dealt from
    the costliest on, forwards and backwards in turn.
    """
    groups = -(-len(sequences) // size) or 1
    cost = [-sum(n * n for _, _, n in s) for s in sequences]
    out = [0] * len(sequences)
    for place, i in enumerate(np.argsort(cost, kind="stable").tolist()):
        turn, at = divmod(place, groups)
        out[i] = at if turn % 2 == 0 else groups - 1 - at
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 2,
    window: int = 4096,
    tiers: int = 4,
    group_size: int = 64,
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Sequences have ``tiers`` lengths: ``window``, its half, its quarter and so on.
    Every document is its tokens and ``end_id``; a null or blank text is only
    that.  Returns doc_id, start and length of the piece in its document,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset in the sequence, sequence_length and step_group.
    Each task packs the documents that it reads, so nothing is shuffled, and a
    task that runs again gives the same sequences.  Rows that repeat a doc_id
    are packed each on their own.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two")
    if tiers < 1:
        raise ValueError("tiers must be at least 1")
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))

    def rows(ids, tokens, first):
        sequences = pack([len(t) // 4 for t in tokens], window, tiers)
        groups = step_groups(sequences, group_size)
        out = []
        for n, sequence in enumerate(sequences):
            offset, total = 0, sum(p[2] for p in sequence)
            for doc, start, length in sequence:
                crc = zlib.crc32(memoryview(tokens[doc])[4 * start : 4 * (start + length)])
                out.append(
                    (ids[doc], start, length, crc, len(tokens[doc]) // 4, first + n, offset, total, first + groups[n])
                )
                offset += length
        names = ["doc_id", *(c.split()[0] for c in PIECES.split(", "))]
        return pd.DataFrame(out, columns=names), len(sequences)

    def batches(frames):
        # The words go with the task, so the worker has their memory for what it does next.
        store = WordStore(loaded(definition.value)[0].words_as_bytes)
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for x in frames:
            for doc, words in zip(x["doc_id"].tolist(), store.of_texts(x["text"], split_words)):
                ids.append(doc)
                tokens.append(b"".join([*words, end]))
                held += len(tokens[-1]) // 4
                if held >= BUFFER_TOKENS:
                    table, used = rows(ids, tokens, first)
                    yield table
                    first, ids, tokens, held = first + used, [], [], 0
        if ids:
            yield rows(ids, tokens, first)[0]

    # Ids travel as text: numbers with nulls among them would lose digits in pandas.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(batches, f"doc_id string, {PIECES}")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
