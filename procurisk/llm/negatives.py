"""Hard negatives: vectors of other labels that score just below an anchor's positives.

Vectors are rounded to whole numbers, so scores are exact and ties are real.
Each vector keeps its angles to a few reference directions.  By the triangle
inequality, the angle between two vectors is at least the difference and at
most the sum of their angles to any direction.  With the norms, this bounds
which rows can score inside an anchor's range; in a tile sorted by angle they
are one window.  The shortest window over all directions is scored, the rest of
the tile isn't.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one tile at most, about, and the number of reference directions.
TILE = 1 << 15
DIRECTIONS = 8
#: Radians; rounding errors of angles stay well below this.
_SLACK = 1e-6


def _rounded(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, one per id, of equal length."""
    real = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(real, lambda x: F.floor(x * scale))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
        .checkpoint()
    )
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", missing))


def _directions(rows: DataFrame) -> np.ndarray:
    """Unit vectors to measure angles from: ``DIRECTIONS`` rows, picked by hash.

    Any directions give the same result; ones like the data leave shorter windows.
    """
    order = F.xxhash64("vec_id")
    picked = rows.groupBy(F.pmod(order, F.lit(DIRECTIONS))).agg(F.min_by("vector", order).alias("vector")).collect()
    found = np.array([r["vector"] for r in picked], float)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1) if len(found) else found


def angles(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norm of each vector, and its angle to each direction."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))


class Tile:
    """Rows sorted by their angle to each direction."""

    def __init__(self, ids, labels, vectors, directions):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms, turned = angles(vectors.astype(float), directions)
        self.order = np.argsort(turned, axis=0)
        self.turned = np.take_along_axis(turned, self.order, axis=0)

    def window(self, norm: float, turned: np.ndarray, low: int, high: int) -> np.ndarray:
        """Rows that may score from ``low`` to ``high`` with a vector of this norm and angles."""
        if low <= 0 or not len(self.ids):
            return np.arange(len(self.ids))
        # Scores of low and more need a small angle, scores up to high a large one.
        widest = np.arccos(min(low / max(norm * self.norms.max(), 1), 1))
        nearest = np.arccos(min(high / max(norm * self.norms.min(), 1), 1))
        first = np.maximum(turned - widest, nearest - turned) - _SLACK
        last = np.minimum(turned + widest, 2 * np.pi - nearest - turned) + _SLACK
        spans = [
            (np.searchsorted(column, a), np.searchsorted(column, b, "right"))
            for column, a, b in zip(self.turned.T, first, last)
        ]
        at = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
        return self.order[slice(*spans[at]), at]


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest scores, ties by smaller id."""
    if len(ids) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        able = np.flatnonzero(scores >= least)
    else:
        able = np.arange(len(ids))
    return able[np.lexsort((ids[able], -scores[able]))][:count]


def _meet(rows: DataFrame, tiles: int, anchors: DataFrame, directions: np.ndarray, search, returns: str) -> DataFrame:
    """Results of ``search(anchor, tile)`` for every anchor and tile.

    Each anchor is sent to every tile; rows are sent once.  A task holds one tile
    and lets the anchors pass by, so it needs no more memory as either grows.
    """
    sent = rows.sparkSession.sparkContext.broadcast(directions)
    extra = [c for c in anchors.columns if c not in rows.columns]
    both = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int").alias("tile"),
        F.lit(False).alias("asks"),
        *rows.columns,
        *[F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in extra],
    ).unionByName(
        anchors.withColumns({"tile": F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))), "asks": F.lit(True)})
    )

    def batches(frames):
        number, held, tile = None, [], None
        for x in frames:
            out = []
            for n, part in x.groupby("tile", sort=True):
                if n != number:
                    number, held, tile = n, [], None
                held.append(part[~part["asks"]])
                asking = part[part["asks"]]
                if not len(asking):
                    continue
                if tile is None:
                    have = pd.concat(held)
                    vectors = np.array(have["vector"].tolist(), np.int64).reshape(len(have), -1)
                    tile = Tile(have["vec_id"].to_numpy(), have["label"].to_numpy(), vectors, sent.value)
                for row in asking.itertuples(index=False):
                    out += search(row, tile)
            yield pd.DataFrame(out, columns=names)

    names = [c.split()[0] for c in returns.split(", ")]
    return both.repartition("tile").sortWithinPartitions("tile", "asks").mapInPandas(batches, returns)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The ``count`` first rows of each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the best-scoring vectors of other labels below it.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition on
    vec_id and label.  A component x counts as floor(``scale`` * x), a score is an
    inner product, and higher scores come first, ties by smaller vec_id.  An
    anchor's positives are its first ``positives`` other vectors of its label.
    Negatives have another label and score from ``lowest`` percent of the
    positive's score up to all of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a positive without any negative has no row.  Rows with a null
    id, label, vector or component, or a component that isn't finite, take no
    part.  Of rows that repeat an id the smallest by label and vector does.
    Shorter vectors count as ending in zeros.  Scores must fit in 64 bits.
    """
    rows = _rounded(vectors, scale)
    directions = _directions(rows)
    # Anchors are copied to every tile: few large tiles, but one for each task at least.
    tiles = max(-(-rows.count() // TILE), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked = rows.where(anchors)

    def nearest(anchor, tile):
        able = np.flatnonzero((tile.labels == anchor.label) & (tile.ids != anchor.vec_id))
        scores = tile.vectors[able] @ np.asarray(anchor.vector, np.int64)
        best = _best(tile.ids[able], scores, positives)
        return [(anchor.vec_id, int(tile.ids[able[i]]), int(scores[i])) for i in best]

    found = _meet(rows, tiles, asked, directions, nearest, "anchor_id long, positive_id long, positive_score long")
    chosen = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").checkpoint()

    def below(anchor, tile):
        wanted = [p for p in anchor.positives if p["positive_score"] >= 0]
        if not wanted:
            return []
        vector = np.asarray(anchor.vector, np.int64)
        norms, turned = angles(vector[None].astype(float), directions)
        bounds = [p["positive_score"] for p in wanted]
        able = tile.window(norms[0], turned[0], lowest * min(bounds) // 100, max(bounds))
        able = able[tile.labels[able] != anchor.label]
        ids, scores = tile.ids[able], tile.vectors[able] @ vector
        out = []
        for p, top in zip(wanted, bounds):
            inside = np.flatnonzero((100 * scores >= lowest * top) & (scores <= top))
            best = inside[_best(ids[inside], scores[inside], negatives)]
            out += [(anchor.vec_id, p["positive_id"], int(ids[i]), top, int(scores[i])) for i in best]
        return out

    ranges = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    found = _meet(
        rows,
        tiles,
        asked.join(ranges, "vec_id"),
        directions,
        below,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"
    )
