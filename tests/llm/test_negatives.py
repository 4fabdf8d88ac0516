"""Hard negatives against scoring every pair; all vectors are made up for the tests."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from procurisk.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tile int, positives string"


def rows(seed, count=260, size=5):
    """Vectors around a few centres, with ties, copies, nulls and other lengths."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    out = []
    for i in range(count):
        v = np.round(centres[rng.integers(6)] + rng.normal(size=size) / 8, 2) * rng.choice([0.1, 1, 3])
        out.append((i * 3, [float(x) for x in np.float32(v)], int(rng.integers(4))))
    out[8] = (out[8][0], out[7][1], out[8][2])
    out += [(9001, None, 1), (9003, [1.0, None, 2.0], 1), (9006, [math.nan] * size, 1), (9009, [math.inf] * size, 2)]
    out += [(9012, [0.0] * size, 1), (9015, [], 2), (9018, [1.0, 2.0], 0), (9021, [1.0] * size, None)]
    return [*out, (None, [1.0] * size, 1), out[5], (out[6][0], [9.0] * size, 9)]


def expected(rows, count, lowest):
    taking = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = label, [math.floor(x * 256) for x in v]
            taking[i] = min(taking.get(i, row), row)
    for a, (label, v) in taking.items():
        if a % 2:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in taking.items() if i != a}
        first = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in first if taking[i][0] == label][:count]:
            top = scores[p]
            below = [i for i in first if taking[i][0] != label and lowest * top <= 100 * scores[i] <= 100 * top]
            for rank, n in enumerate(below[:count], 1):
                yield a, p, rank, n, top, scores[n]


@pytest.mark.parametrize(("tile", "lowest"), [(16, 80), (1 << 15, 80), (64, 99)])
def test_hard_negatives(spark, monkeypatch, tile, lowest):
    monkeypatch.setattr(negatives, "TILE", tile)
    made = rows(tile)
    table = spark.createDataFrame([(*r, 1, "odd") for r in made], SCHEMA).repartition(3)
    got = negatives.hard_negatives(table, F.col("vec_id") % 2 == 0, 4, 4, lowest)
    want = sorted(expected(made, 4, lowest))
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_an_empty_table_has_none(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0


def test_windows_hold_every_row_in_range_and_leave_others_out():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8)) * 200
    vectors = np.floor(centres[rng.integers(5, size=400)] + rng.normal(size=(400, 8)) * 10).astype(np.int64)
    directions = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    tile = negatives.Tile(np.arange(400), np.zeros(400), vectors, directions)
    scored = 0
    for v in vectors[:50]:
        scores = vectors @ v
        high = int(np.sort(scores)[-5])
        norm, turned = negatives.angles(v[None].astype(float), directions)
        able = tile.window(norm[0], turned[0], high * 8 // 10, high)
        scored += len(able)
        assert set(np.flatnonzero((scores * 10 >= high * 8) & (scores <= high))) <= set(able.tolist())
    assert scored < 50 * 400 / 2
