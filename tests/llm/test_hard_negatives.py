import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import hard_negatives as module
from marketlake.llm.hard_negatives import hard_negatives, hilbert_keys


def by_brute_force(rows, anchors, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in rows:
        if i not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in rows if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(inside, 1)]
    return sorted(out)


def mined(df, anchors):
    return sorted(map(tuple, hard_negatives(df, F.col("vec_id").isin(*anchors)).collect()))


SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("block_rows", [3, 1024])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "CHUNK_ROWS", 4)
    rng = np.random.default_rng(block_rows)
    centres = rng.normal(size=(6, 12))
    points = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 12)) * 0.3
    rows = [(i * 3 % 1201, [float(np.float32(x)) for x in p / np.linalg.norm(p)], int(rng.integers(0, 4))) for i, p in enumerate(points)]
    rows += [(2000 + i, rows[0][1], i % 3) for i in range(60)]                # ties
    rows += [(3000, None, 1), (3001, rows[1][1], None), (3002, [math.nan] * 12, 1), (3003, [math.inf] + [0.0] * 11, 1),
             (3004, [None] + [1.0] * 11, 1), (None, rows[1][1], 1), (3005, [0.0] * 12, 2)]
    anchors = [r[0] for r in rows[::25]] + [2001, 3000, 3002, 3005]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS rank", "2 AS vector")
    assert mined(df, anchors) == by_brute_force(rows, anchors)


def test_few_rows_and_none(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [0.9, 0.1], 1), (3, [0.5, 0.5], 2), (4, [1.0], 2)]
    assert mined(spark.createDataFrame(rows, SCHEMA), [1]) == [(1, 2, 1, 3, 58880, 32768)]
    assert mined(spark.createDataFrame([], SCHEMA), [1]) == []


def test_zone_maps_spare_blocks():
    """Anchors in one cluster don't look into blocks of the opposite one."""
    rng = np.random.default_rng(4)
    looked_into = []

    class Watched(module.Block):
        def __init__(self, vectors, first):
            self.ids, self.labels = np.arange(first, first + len(vectors)), np.zeros(len(vectors), np.int64)
            self.low, self.high, self.held = vectors.min(axis=0), vectors.max(axis=0), vectors

        @property
        def vectors(self):
            looked_into.append(int(self.ids[0]))
            return self.held

    near, far = (rng.integers(low, low + 50, (40, 8)) for low in (200, -250))
    blocks = [Watched(far, 0), Watched(near, 100)]
    windows = np.tile([[-np.inf, np.inf]], (5, 1, 1)).reshape(5, 1, 2)
    module.best_in_windows(blocks, near[:5], np.arange(100, 105), np.zeros(5, np.int64), windows, 3, True)
    assert looked_into == [100]


def test_hilbert_curve_visits_neighbours():
    bits = 3
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
