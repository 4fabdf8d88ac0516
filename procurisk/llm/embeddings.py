"""Near-duplicate vectors within a label, by tiled comparison in PCA order.

Unit vectors are turned so that their leading coordinates carry the most
variance.  Vectors whose first coordinates lie too far apart cannot be similar,
so tiles are formed within bands of it, and only tiles of the same or the next
band meet.  Two tiles are compared a few coordinates at a time: the product so
far plus the product of the remaining norms bounds the cosine, and pairs that
cannot reach the threshold any more are dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.common import attach, components, forest, lowest_hashes

#: Vectors of one tile, about.
TILE = 2048
_STEP = 8
#: Rounding errors of the turned vectors stay well below this.
_SLACK = 1e-9


def principal_axes(vectors: DataFrame, sample: int = 20_000) -> dict[int, np.ndarray]:
    """Axes by falling variance for each vector length, from at most ``sample`` vectors.

    Any orthonormal axes give the same result; good ones only stop comparisons
    sooner.  The sample has the vectors that hash lowest.
    """
    rows = lowest_hashes(vectors.select("vector"), "vector", size=sample).collect()
    by_size: dict[int, list] = {}
    for r in rows:
        by_size.setdefault(len(r["vector"]), []).append(r["vector"])
    axes = {}
    for size, found in by_size.items():
        x = _unit(np.array(found, float))
        values, columns = np.linalg.eigh(x.T @ x)
        axes[size] = columns[:, np.argsort(-values)]
    return axes


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float):
    """Index pairs of unit vectors in ``a`` and ``b`` with a cosine of at least ``threshold``."""
    x, y = a @ axes, b @ axes
    product = x[:, :_STEP] @ y[:, :_STEP].T
    rest = [np.sqrt(np.maximum(1 - (v[:, :_STEP] ** 2).sum(axis=1), 0)) for v in (x, y)]
    i, j = np.nonzero(product + np.outer(*rest) >= threshold - _SLACK)
    product = product[i, j]
    for at in range(_STEP, x.shape[1], _STEP):
        part = slice(at, at + _STEP)
        product = product + np.einsum("ij,ij->i", x[i, part], y[j, part])
        left = [np.sqrt((v[:, at + _STEP :] ** 2).sum(axis=1)) for v in (x, y)]
        able = product + left[0][i] * left[1][j] >= threshold - _SLACK
        i, j, product = i[able], j[able], product[able]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Links and component of every vector among those of its label.

    Returns one row per row of ``vectors`` (vec_id, embedding, label): vec_id,
    n_links (other rows with a cosine of at least ``threshold``), component_id
    (the smallest vec_id reachable by links) and kept (it is its own component's
    smallest).  Rows without a label, and vectors that are null, empty, zero or
    hold null or non-finite components, link with nothing.  Vectors of different
    lengths are never compared.  Equal vectors are compared once and counted as
    often as they occur.
    """
    vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    usable = (
        F.col("label").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", vector.alias("vector")).withColumn(
        "key", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector"))
    )
    distinct = (
        rows.where("key is not null")
        .groupBy("key", "label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("times"))
        .withColumn("size", F.size("vector"))
        .checkpoint()
    )
    axes = distinct.sparkSession.sparkContext.broadcast(principal_axes(distinct, sample))
    width = float(np.sqrt(max(2 - 2 * threshold, 0)) + _SLACK)

    @F.pandas_udf("long")
    def band_of(vector: pd.Series) -> pd.Series:
        first = [_unit(np.array([v], float))[0] @ axes.value[len(v)][:, 0] if len(v) in axes.value else 0 for v in vector]
        return pd.Series(np.floor(np.array(first, float) / width).astype(np.int64))

    banded = distinct.withColumn("band", band_of("vector"))
    place = ["label", "size", "band"]
    tiles = banded.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tiles = tiles.checkpoint()
    after = tiles.select("label", "size", (F.col("band") - 1).alias("band"), F.col("tiles").alias("above"))
    before = tiles.select("label", "size", (F.col("band") + 1).alias("band"), F.col("tiles").alias("below"))
    tiles = tiles.join(after, place, "left").join(before, place, "left")
    own = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int")

    def numbers(n):
        return F.when(F.coalesce(n, F.lit(0)) > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    # A pair of tiles is (band, tile, next: 0 or 1, other tile); side tells whose tile a row is in.
    def pair(band, first, step, second, side):
        return F.struct(
            band.alias("low"), first.alias("first"), F.lit(step).alias("step"), second.alias("second"), side.alias("side")
        )

    band = F.col("band")
    meets = F.concat(
        F.transform(numbers(F.col("tiles")), lambda t: pair(band, F.least("own", t), 0, F.greatest("own", t), (F.col("own") > t).cast("int"))),
        F.transform(numbers(F.col("above")), lambda t: pair(band, F.col("own"), 1, t, F.lit(0))),
        F.transform(numbers(F.col("below")), lambda t: pair(band - 1, t, 1, F.col("own"), F.lit(1))),
    )
    dealt = (
        banded.join(tiles, place)
        .withColumn("own", own)
        .select("label", "size", "key", "vector", "times", F.explode(meets).alias("pair"))
        .select("label", "size", "key", "vector", "times", "pair.*")
    )

    def compare(x: pd.DataFrame) -> pd.DataFrame:
        data = _unit(np.array(x["vector"].tolist(), float))
        side, key, times = x["side"].to_numpy(), x["key"].to_numpy(), x["times"].to_numpy()
        turn = axes.value.get(data.shape[1], np.eye(data.shape[1]))
        same = x["step"].iloc[0] == 0 and x["first"].iloc[0] == x["second"].iloc[0]
        left, right = (np.arange(len(x)),) * 2 if same else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        links, edges = np.zeros(len(x), np.int64), [(key[:0], key[:0])]
        for at in range(0, len(left), 256):
            i, j = similar_pairs(data[left[at : at + 256]], data[right], turn, threshold)
            i, j = left[at : at + 256][i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, times[j])
            np.add.at(links, j, times[i])
            edges.append(forest(key[i], key[j]))
        nodes, root = forest(*(np.concatenate(e) for e in zip(*edges)))
        found = pd.DataFrame({"key": key, "links": links})[links > 0]
        return found.merge(pd.DataFrame({"key": nodes, "root": root}), on="key")

    found = (
        dealt.groupBy("label", "size", "low", "first", "step", "second")
        .applyInPandas(compare, "key long, links long, root long")
        .checkpoint()
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.select("key", "first_id", "times")
        .join(links, "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = attach(classes, smallest, "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), "component_id"
    )
    return attach(rows, named, "key").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
