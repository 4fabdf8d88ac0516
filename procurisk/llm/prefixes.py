"""The prefix trie of conversations: which openings they share, and what that saves.

Comparing conversations turn by turn would shuffle a row for every turn.  Turns
are therefore hashed in blocks of fixed length: each block's digest covers the
whole path up to its end, so conversations with the same digest agree on all of
it.  Conversations are grouped by block first.  Only inside blocks where
siblings diverge are the single turns compared.

Sums over a subtree need no walk through the trie.  A conversation adds to every
node on its own path, so one grouping by path gives them, at any depth.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of one block.
BLOCK = 4
#: Ids that one row of a member list holds.
IDS = 1 << 15
_START = b""


def _blocks(turns: DataFrame, conversations: DataFrame | None, block: int) -> DataFrame:
    """Each conversation's path in blocks, the root included as a turn without words.

    ``keys`` are the digests of the path up to each turn, ``ahead`` the words
    before it; ``before`` is the digest of the path before the block.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", mark.alias("mark"), F.regexp_count(text, F.lit(WORD)).alias("words")
    )
    if conversations is not None:
        none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "mark", "words")]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), *none))

    def chain(frames):
        conv, path = None, None
        for x in frames:
            out = []
            for owner, mark, words in zip(x["conv_id"].tolist(), x["mark"], x["words"].fillna(0).tolist()):
                if owner != conv:
                    if path:
                        out.append((conv, *path, True))
                    root = hashlib.blake2b(b"root", digest_size=16).digest()
                    conv, path = owner, (_START, 0, [root], [0], [0])
                if mark is None:
                    continue
                before, depth, keys, ahead, sizes = path
                key = hashlib.blake2b(keys[-1] + mark, digest_size=16).digest()
                so_far = ahead[-1] + sizes[-1]
                if len(keys) == block:
                    out.append((conv, *path, False))
                    path = keys[-1], depth + block, [key], [so_far], [int(words)]
                else:
                    keys.append(key), ahead.append(so_far), sizes.append(int(words))
            yield pd.DataFrame(out, columns=names)
        if path:
            yield pd.DataFrame([(conv, *path, True)], columns=names)

    names = ["conv_id", "before", "depth", "keys", "ahead", "words", "last"]
    return (
        rows.where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "mark")
        .mapInPandas(
            chain,
            "conv_id long, before binary, depth long, keys array<binary>, ahead array<long>, words array<long>, last boolean",
        )
    )


def _anew(key: str) -> Column:
    """``key`` for a join that shuffles again, so that a hot key can be split."""
    return F.concat(F.col(key), F.lit(b""))


def _nodes(blocks: DataFrame, sums: list[Column]) -> DataFrame:
    """One row per node (key, parent, depth, ahead, words) with ``sums`` over its conversations.

    Equal blocks are summed up first.  Where a path goes on in one block only, its
    nodes have the same sums; elsewhere the turns inside are grouped one by one.
    """
    distinct = blocks.groupBy("before", "depth", "keys", "ahead", "words").agg(*sums)
    names = distinct.columns[5:]
    several = distinct.groupBy("before").agg(F.count(F.lit(1)).alias("siblings")).where("siblings > 1")
    parents = F.concat(F.array("before"), F.slice("keys", 1, F.size("keys") - 1))
    inside = (
        distinct.join(several.select(_anew("before").alias("fork")), F.col("before") == F.col("fork"), "left")
        .withColumn("parent", parents)
        .select(
            "fork", "depth", *names, F.posexplode(F.arrays_zip("keys", "parent", "ahead", "words")).alias("at", "turn")
        )
        .select(
            "fork",
            F.col("turn.keys").alias("key"),
            "turn.parent",
            (F.col("depth") + F.col("at")).alias("depth"),
            "turn.ahead",
            "turn.words",
            *names,
        )
    )
    refined = inside.where("fork is not null").groupBy("key", "parent", "depth", "ahead", "words").agg(*sums)
    return inside.where("fork is null").drop("fork").unionByName(refined)


def _member_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the ascending ids of the conversations that end at a node.

    Ids are joined to long strings where they lie, so a node at which very many
    conversations end sends few rows to the task that hashes them in order.
    """

    def join(frames):
        for x in frames:
            parts = []
            for key, conv in zip(x["key"], x["conv_id"].tolist()):
                if parts and parts[-1][0] == key and len(parts[-1][1]) < IDS:
                    parts[-1][1].append(conv)
                else:
                    parts.append((key, [conv]))
            rows = [(key, ids[0], ",".join(map(str, ids))) for key, ids in parts]
            yield pd.DataFrame(rows, columns=["key", "first", "ids"])

    def digest(frames):
        key, state = None, None
        for x in frames:
            out = []
            for owner, ids in zip(x["key"], x["ids"]):
                if owner != key:
                    if state:
                        out.append((key, state.hexdigest()))
                    key, state = owner, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(out, columns=["key", "ends_sha256"])
        if state:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])

    return (
        ends.repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInPandas(join, "key binary, first long, ids string")
        .repartition("key")
        .sortWithinPartitions("key", "first")
        .mapInPandas(digest, "key binary, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    ids (conv_id) that count even without a turn.  Turns are ordered by ``turn``,
    nulls first, ties by a digest of role and text.  A null role or text is empty,
    rows without a conv_id are left out, and repeated rows are turns of their own.

    Returns conv_id (the smallest of the node's members), depth (turns), the
    parent's conv_id (null at the root), n_convs (members), n_children, n_leaves
    (nodes without children in the subtree), saved_tokens (words that need no
    second pass where the subtree's openings are worked out once) and ends_sha256
    (digest of the comma-joined ids of members that have no further turn).
    An empty table has no nodes.
    """
    blocks = _blocks(turns, conversations, block).checkpoint()
    shape = _nodes(
        blocks.withColumns({"n": F.lit(1), "low": F.col("conv_id")}),
        [F.sum("n").alias("n"), F.min("low").alias("low")],
    ).checkpoint()
    children = shape.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    shape = shape.join(children, "key", "left").fillna(0, ["n_children"]).checkpoint()

    # A conversation speaks for the nodes whose smallest member it is: the end of its
    # path.  What it says before that ("stop" words) is said by a smaller one too.
    spoken = shape.groupBy(F.col("low").alias("conv_id")).agg(
        F.min("ahead").alias("stop"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves")
    )
    ends = blocks.where("last").select(
        "conv_id",
        F.element_at("keys", -1).alias("key"),
        (F.element_at("ahead", -1) + F.element_at("words", -1)).alias("total"),
    )
    shares = ends.join(spoken, "conv_id", "left").select(
        "conv_id", F.coalesce("stop", "total").alias("stop"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    )
    subtrees = _nodes(
        blocks.join(shares, "conv_id").withColumn("low", F.struct("conv_id", "stop")),
        [F.min("low").alias("low"), F.sum("stop").alias("stop"), F.sum("leaves").alias("leaves")],
    ).select("key", (F.col("stop") - F.col("low.stop")).alias("stop"), "leaves")

    parents = shape.select(_anew("key").alias("above"), F.col("low").alias("parent_conv_id"))
    return (
        shape.join(parents, F.col("parent") == F.col("above"), "left")
        .join(subtrees, "key")
        .join(_member_digests(ends), "key", "left")
        .select(
            F.col("low").alias("conv_id"),
            "depth",
            "parent_conv_id",
            F.col("n").alias("n_convs"),
            "n_children",
            F.col("leaves").alias("n_leaves"),
            (F.col("stop") - (F.col("n") - 1) * F.col("ahead")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
