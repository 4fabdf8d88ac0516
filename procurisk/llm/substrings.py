"""Removal of long passages that an earlier document already has.

Every byte inside a ``length``-byte string that also starts in a document with a
smaller id is removed.  A suffix array over the whole corpus would move fifty
bytes for each one, so suffixes are first narrowed down to those that can have
a partner:

1. Windows of ``length`` bytes are grouped by the smallest hash among their
   ``GRAM``-byte strings.  Equal windows have equal groups, and a group covers a
   run of neighbouring windows, so one row stands for about twenty suffixes.
2. Neighbouring groups form blocks of some hundred bytes, cut where the groups'
   hashes say.  A block that an earlier document has in full is settled at once,
   which takes care of copies and most of near copies.
3. Groups that occur once in the rest of the corpus are dropped.
4. The text of the remaining runs is dealt out by group, and the suffixes in it
   are sorted: eight bytes at a time, and below a shallow depth only where
   suffixes that are equal so far differ in the next eight.  Equal suffixes then
   stand together, and all but those of the smallest id are duplicates.

A passage that very many documents hold would send all its runs to one task.
Such groups are found on a sample, and their windows are dealt out one by one,
after equal ones have been settled within each batch.  Texts are shuffled once,
by document, for steps 3 and 4 and the cutting.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.common import attach, runs

GRAM = 16
SHALLOW = 24
#: A group with more runs than this, or than a millionth of all, is dealt by window.
HOT_RUNS = 5000
_SAMPLE = 16
_WINDOWS_AT_ONCE = 1 << 20
_SUFFIXES_AT_ONCE = 1 << 20
#: Characters of text, and rows of hot windows, that a task works on at a time.
_TEXT_AT_ONCE = 1 << 21
_ROWS_AT_ONCE = 1 << 17
_LAST = 2**63 - 1


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), ">u8", padded, 0, (1,))


def window_groups(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one group: group, first window, windows."""
    groups, firsts, counts = [], [], []
    for at in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        part = data[at : at + _WINDOWS_AT_ONCE + length - 1]
        word = _words(part).astype(np.uint64)
        grams = len(part) - GRAM + 1
        low = word[:grams] * np.uint64(0x9E3779B97F4A7C15)
        low ^= low >> np.uint64(29)
        low = (low ^ word[GRAM - 8 : GRAM - 8 + grams]) * np.uint64(0xC2B2AE3D27D4EB4F)
        low ^= low >> np.uint64(31)
        width, have = length - GRAM + 1, 1
        while have < width:
            step = min(have, width - have)
            low = np.minimum(low[:-step], low[step:])
            have += step
        first = runs(low)
        groups.append(low[first].view(np.int64))
        firsts.append(first + at)
        counts.append(np.diff(np.append(first, len(low))))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *x]) for x in (groups, firsts, counts))


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the ``length``-byte strings at ``starts``, and where equal ones begin.

    Sorts eight bytes at a time.  Up to ``SHALLOW`` every group of strings that
    are equal so far is sorted on; below, only groups whose members differ in
    the next eight bytes branch there, all others skip them.
    """
    word = _words(data)
    depths = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    key = word[starts].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.ones(len(starts), bool)
    new[1:] = key[1:] != key[:-1]
    for depth in depths[1:]:
        single = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~single)
        if not len(open_):
            break
        key = word[starts[order[open_]] + depth].astype(np.uint64)
        branch = np.cumsum(new[open_]) - 1
        if depth >= SHALLOW:
            first = np.flatnonzero(new[open_])
            differs = np.logical_or.reduceat(key != key[first][branch], first)[branch]
            open_, key, branch = open_[differs], key[differs], branch[differs]
            if not len(open_):
                continue
        rank = np.lexsort((key, branch))
        order[open_] = order[open_[rank]]
        key = key[rank]
        new[open_[1:]] |= (key[1:] != key[:-1]) & (branch[1:] == branch[:-1])
    return order, np.flatnonzero(new)


def _later(data, starts, ids, length) -> np.ndarray:
    """Which strings also start in a document with a smaller id."""
    order, first = sort_suffixes(data, starts, length)
    lowest = np.minimum.reduceat(ids[order], first)
    out = np.zeros(len(starts), bool)
    out[order] = ids[order] > np.repeat(lowest, np.diff(np.append(first, len(order))))
    return out


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for ``counts[0]`` places, then the same for the next."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _spans(docs, versions, starts, length) -> pd.DataFrame:
    """Neighbouring windows of a text joined to (doc, version, first byte, end)."""
    order = np.lexsort((starts, versions, docs))
    docs, versions, starts = docs[order], versions[order], starts[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1]) | (starts[1:] > starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.flatnonzero(np.append(new[1:], True)[: len(new)])
    return pd.DataFrame(
        {"doc": docs[first], "version": versions[first], "first": starts[first], "end": starts[last] + length}
    )


def _bytes(text) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _portions(frames):
    """The rows of ``frames``, some megabytes of text at a time.

    A task takes many times the memory of the texts it has in work, and Spark
    hands over ten thousand of them at once, however long they are.
    """
    for x in frames:
        sizes = np.fromiter((len(t or "") for t in x["text"]), np.int64, len(x))
        first = runs(np.cumsum(sizes) // _TEXT_AT_ONCE)
        for a, b in zip(first, [*first[1:], len(x)]):
            yield x.iloc[a:b]


def _hot_groups(texts: DataFrame, length: int) -> np.ndarray:
    """Groups that hold very many runs, at most some millions however long the corpus."""

    def batches(frames):
        for x in _portions(frames):
            found = [window_groups(_bytes(t), length)[0] for t in x["text"]]
            yield pd.DataFrame({"grp": np.concatenate([np.zeros(0, np.int64), *found])})

    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(_SAMPLE)) == 0).select("text")
    counts = sample.mapInPandas(batches, "grp long").groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(F.col("n") > max(2, HOT_RUNS // _SAMPLE)).checkpoint()
    # A group that is left out here for its share only costs time.
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") > total / 1e6).select("grp").toPandas()
    return np.sort(rows["grp"].to_numpy(np.int64))


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _blocks(data: np.ndarray, length: int, settled=None):
    """``window_groups`` and the first window of each run's block, without settled blocks."""
    groups, first, counts = window_groups(data, length)
    new = groups & 7 == 0
    new[:1] = True
    block = first[new][np.cumsum(new) - 1]
    if settled is None or not len(settled):
        return groups, first, counts, block
    open_ = ~_is_in(block, np.sort(np.asarray(settled, np.int64)))
    return groups[open_], first[open_], counts[open_], block[open_]


def _of_version(pairs, version: int) -> list[int]:
    return [] if pairs is None else [p["place"] for p in pairs if p["version"] == version]


def _settled_blocks(texts: DataFrame, length: int) -> DataFrame:
    """(doc, settled): version, first window and end of blocks that an earlier document has."""

    def find(frames):
        for x in _portions(frames):
            out = []
            for doc, version, text in zip(x["doc"], x["version"], x["text"]):
                data = _bytes(text)
                _, first, counts, block = _blocks(data, length)
                starts = runs(block)
                ends = (first + counts)[np.append(starts[1:], len(block))[: len(starts)] - 1] + length - 1
                raw = data.tobytes()
                for a, b in zip(block[starts].tolist(), ends.tolist()):
                    digest = xxhash.xxh3_128_intdigest(raw[a:b])
                    out.append(((digest >> 64) - 2**63, (digest & 2**64 - 1) - 2**63, doc, version, a, b))
            yield pd.DataFrame(out, columns=["high", "low", "doc", "version", "place", "end"])

    blocks = texts.mapInPandas(find, "high long, low long, doc long, version int, place int, end int")
    first = blocks.groupBy("high", "low").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest"))
    first = first.where("latest > earliest").select("high", F.col("low").alias("same"), "earliest")
    later = attach(blocks, first, "high", "inner").where("low = same and doc > earliest")
    return later.groupBy("doc").agg(F.collect_list(F.struct("version", "place", "end")).alias("settled"))


def _repeated_groups(texts: DataFrame, length: int, hot) -> DataFrame:
    """(doc, marks): groups of a document that occur elsewhere too, by their lower half."""

    def find(frames):
        for x in _portions(frames):
            found = [
                _blocks(_bytes(t), length, _of_version(done, v))[0]
                for t, v, done in zip(x["text"], x["version"], x["settled"])
            ]
            groups = np.concatenate([np.zeros(0, np.int64), *found])
            rows = pd.DataFrame({"grp": groups, "doc": np.repeat(x["doc"].to_numpy(np.int64), list(map(len, found)))})
            yield rows[~_is_in(groups, hot.value)]

    def keep(frames):
        group, doc, repeats = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for x in frames:
            if not len(x):
                continue
            # The last row waits for the next batch to show whether its group goes on.
            group = np.concatenate([group[-1:], x["grp"].to_numpy(np.int64)])
            doc = np.concatenate([doc[-1:], x["doc"].to_numpy(np.int64)])
            same = group[1:] == group[:-1]
            more = np.append(same, False) | np.append(repeats, same)
            repeats = bool(more[-1])
            yield pd.DataFrame({"doc": doc[:-1], "mark": group[:-1].astype(np.int32)})[more[:-1]]
        if repeats:
            yield pd.DataFrame({"doc": doc[-1:], "mark": group[-1:].astype(np.int32)})

    rows = texts.mapInPandas(find, "grp long, doc long")
    rows = rows.repartition("grp").sortWithinPartitions("grp").mapInPandas(keep, "doc long, mark int")
    return rows.groupBy("doc").agg(F.collect_list("mark").alias("marks"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(doc, spans): removed byte ranges (version, first, end), sorted, some touching.

    ``texts`` may have further columns for the caller's own join by ``doc``.  Their
    sizes are asked for after the shuffle, which keeps them in it: one shuffle of
    the texts then serves all the steps here and that join.
    """
    carried = [F.length(F.col(c).cast("string")).alias(f"size_{c}") for c in texts.columns[3:]]
    hot = texts.sparkSession.sparkContext.broadcast(_hot_groups(texts, length))
    columns = ["route", "data", "doc", "version", "first", "end"]

    def deal(frames):
        """Runs by group, windows of hot groups by content, and settled spans."""
        for x in _portions(frames):
            out, windows, buffers, base = [], [], [], 0
            for doc, version, text, done, marks in zip(*(x[c] for c in ("doc", "version", "text", "settled", "marks"))):
                data = _bytes(text)
                for p in () if done is None else done:
                    if p["version"] == version:
                        out.append((doc, None, doc, version, p["place"], p["end"]))
                groups, first, counts, _ = _blocks(data, length, _of_version(done, version))
                often = _is_in(groups, hot.value)
                if often.any():
                    at = _spread(first[often], counts[often])
                    windows.append((at + base, at, np.full(len(at), doc), np.full(len(at), version)))
                    buffers.append(data)
                    base += len(data)
                if marks is None:
                    continue
                some = _is_in(groups.astype(np.int32), np.sort(np.asarray(marks, np.int32))) & ~often
                raw = data.tobytes()
                for g, a, n in zip(groups[some].tolist(), first[some].tolist(), counts[some].tolist()):
                    out.append((g, raw[a : a + n + length - 1], doc, version, a, 0))
            yield pd.DataFrame(out, columns=columns)
            if windows:
                data, out = np.concatenate(buffers), None
                where, at, docs, versions = (np.concatenate(w) for w in zip(*windows))
                later = _later(data, where, docs, length)
                spans = _spans(docs[later], versions[later], at[later], length)
                yield spans.assign(route=spans["doc"], data=None)[columns]
                raw, left = data.tobytes(), np.flatnonzero(~later)
                for some in np.split(left, range(_ROWS_AT_ONCE, len(left), _ROWS_AT_ONCE)):
                    strings = [raw[a : a + length] for a in where[some].tolist()]
                    routes = [xxhash.xxh64_intdigest(s) - 2**63 for s in strings]
                    rows = (routes, strings, docs[some], versions[some], at[some], 0)
                    yield pd.DataFrame(dict(zip(columns, rows)))

    def settle(frames):
        """Spans of windows that also start in an earlier document."""
        held, size = [], 0
        for x in frames:
            done = x["data"].isna()
            yield x.loc[done, columns[2:]]
            x = x[~done]
            if not len(x):
                continue
            held.append(x)
            size += sum(map(len, x["data"]))
            if size >= _SUFFIXES_AT_ONCE:
                x = pd.concat(held, ignore_index=True)
                cut = int(np.searchsorted(x["route"].to_numpy(), x["route"].iloc[-1]))
                if cut:
                    yield sort(x.iloc[:cut])
                held = [x.iloc[cut:]]
                size = sum(map(len, held[0]["data"]))
        if held:
            yield sort(pd.concat(held, ignore_index=True))

    def sort(x):
        sizes = np.fromiter(map(len, x["data"]), np.int64, len(x))
        data = np.frombuffer(b"".join(x["data"]), np.uint8)
        begin, counts = np.cumsum(sizes) - sizes, sizes - length + 1
        ids, versions = (np.repeat(x[c].to_numpy(np.int64), counts) for c in ("doc", "version"))
        later = _later(data, _spread(begin, counts), ids, length)
        at = _spread(x["first"].to_numpy(np.int64), counts)
        return _spans(ids[later], versions[later], at[later], length)

    settled = texts.join(_settled_blocks(texts, length).checkpoint(), "doc", "left")
    settled = settled.select("doc", "version", "text", "settled", *carried)
    marked = settled.join(_repeated_groups(settled, length, hot), "doc", "left")
    dealt = marked.mapInPandas(
        deal, "route long, data binary, doc long, version int, first int, end int"
    )
    spans = (
        dealt.repartition("route")
        .sortWithinPartitions("route")
        .mapInPandas(settle, "doc long, version int, first int, end int")
    )
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("version", "first", "end"))).alias("spans"))


def _kept(text, version, spans) -> tuple[bytes, int, int, int]:
    """What stays of a text, its size, the bytes removed and the runs they form."""
    data = (text or "").encode("utf-8", "surrogatepass")
    parts, at, removed, count = [], 0, 0, 0
    for span in spans if spans is not None else ():
        if span["version"] != version:
            continue
        first, end = span["first"], span["end"]
        if first > at or not count:
            parts.append(data[at:first])
            count += 1
            removed += end - first
        elif end > at:
            removed += end - at
        at = max(at, end)
    return b"".join([*parts, data[at:]]), len(data), removed, count


def _measures(texts, versions, spans) -> list[tuple[int, int, int, str]]:
    """Sizes, removed bytes, removed runs and digests; what stays of a text is held until its digest only."""
    kept = map(_kept, texts, versions, spans)
    return [(size, gone, count, hashlib.sha256(rest).hexdigest()) for rest, size, gone, count in kept]


def _texts(docs: DataFrame, *more) -> DataFrame:
    """doc (the id, nulls last), version (tells texts of one id apart) and text."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.xxhash64("text").bitwiseAND(F.lit(0x3FFFFFFF)).cast("int").alias("version"),
        "text",
        *more,
    )


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """What remains of every document without passages that an earlier one has.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept_sha256 (of the remaining bytes).  Whether a
    string repeats is judged on the whole input, not on what is left.  Null
    texts count as empty; texts shorter than ``length`` bytes stay whole.  Rows
    that repeat a doc_id are no earlier than each other, and a null doc_id is
    later than all others.  Columns other than doc_id and text are not used.
    """
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    @F.pandas_udf(fields)
    def measure(text: pd.Series, version: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_measures(text, version, spans), columns=[c.split()[0] for c in fields.split(", ")])

    texts = _texts(docs)
    doc_id = F.when(F.col("doc") != _LAST, F.col("doc")).alias("doc_id")
    joined = texts.join(repeated_spans(texts, length), "doc", "left")
    return joined.select(doc_id, measure("text", "version", "spans").alias("r")).select("doc_id", "r.*")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with those passages cut out of ``text``; all rows and columns stay.

    A letter that a cut leaves incomplete is dropped with it.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, version: pd.Series, spans: pd.Series) -> pd.Series:
        rows = zip(text, version, spans)
        return pd.Series([None if x[0] is None else _kept(*x)[0].decode("utf-8", "ignore") for x in rows], dtype=object)

    texts = _texts(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    joined = texts.join(repeated_spans(texts, length), "doc", "left")
    joined = joined.select("row", cut("text", "version", "spans").alias("text"))
    return joined.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
