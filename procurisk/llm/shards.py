"""Stable placement of documents on shards through a prime-sized lookup table.

Every shard has its own order of preference over the slots of a table.  The
shards take turns claiming their next free slot, so each ends up with an equal
part (or a part in proportion to its weight), and adding or removing a shard
moves little more than that shard's own part.  A document's slot is the hash
of its id, and its shard is one look into the table.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % i for i in range(2, int(n**0.5) + 1))


def lookup_table(shards: list[str], slots: int = 65537, weights: list[int] | None = None) -> np.ndarray:
    """The shard number that owns each slot.

    ``slots`` must be a prime of at least a hundred times the shards, which
    keeps their parts within about one percent of each other.  A shard of
    weight 2 claims two slots a turn.
    """
    weights = weights or [1] * len(shards)
    if not shards or len(set(shards)) != len(shards) or len(weights) != len(shards) or min(weights) < 1:
        raise ValueError("shards must be distinct names with weights of at least 1")
    if not _is_prime(slots) or slots < 100 * sum(weights):
        raise ValueError("slots must be a prime of at least 100 times the total weight")
    offset = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    stride = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    table = np.full(slots, -1, np.int32)
    turn, left = [0] * len(shards), slots
    while True:
        for shard, claims in enumerate(weights):
            for _ in range(claims):
                while table[slot := (offset[shard] + turn[shard] * stride[shard]) % slots] >= 0:
                    turn[shard] += 1
                table[slot] = shard
                left -= 1
                if not left:
                    return table


def assign_shards(docs: DataFrame, shards: list[str], slots: int = 65537, weights: list[int] | None = None) -> DataFrame:
    """doc_id, slot, shard number and shard name for every row of ``docs``.

    The table has a fixed number of slots, whatever the number of documents,
    and goes to the executors inside the plan; no row is shuffled.  Rows that
    repeat a doc_id go to one shard, and null ids count as the empty string.
    """
    owner = lookup_table(shards, slots, weights).tolist()
    slot = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(slots)).cast("int")
    table = docs.sparkSession.createDataFrame(
        [(i, owner[i], shards[owner[i]]) for i in range(slots)], "slot int, shard int, shard_name string"
    )
    return docs.select("doc_id", slot.alias("slot")).join(F.broadcast(table), "slot").select(
        "doc_id", "slot", "shard", "shard_name"
    )
