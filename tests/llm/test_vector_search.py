"""Exact searches over vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from reglink.llm import hard_negatives, top_k, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, found string"


def made_up(count: int, seed: int) -> list[tuple]:
    """Vectors around a few centres, with copies, and odd ones; the last column clashes with a name inside."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 16)) * 0.3
    labels = rng.integers(0, 6, count)
    vectors = (centres[labels] + rng.normal(size=(count, 16)) * 0.1).astype(np.float32)
    vectors[1 : count // 3] = vectors[0]
    rows = [(i, v.tolist(), int(c), "x") for i, (v, c) in enumerate(zip(vectors, labels))]
    odd = [None, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    return rows + [(count + i, v, 1, None) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1, None)]


def scores_of(rows: list[tuple], scale: int) -> tuple[list[int], dict[int, int], np.ndarray]:
    good = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = np.array([[int(np.floor(scale * np.float64(x))) for x in r[1]] for r in good], np.int64)
    return [r[0] for r in good], {r[0]: r[2] for r in good}, whole @ whole.T


def test_nearest_rows_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "TILE_ROWS", 16)
    monkeypatch.setattr(vector_blocks, "FAN_IN", 4)
    rows = made_up(400, 3)
    ids, _, scores = scores_of(rows, 1024)
    got = sorted(map(tuple, top_k.nearest(spark.createDataFrame(rows + rows[:50], SCHEMA), F.col("vec_id") % 10 == 0).collect()))
    want = []
    for i, q in enumerate(ids):
        if q % 10 == 0:
            best = sorted((-int(s), v) for s, v in zip(scores[i], ids) if v != q)[:10]
            want += [(q, rank, v, -s) for rank, (s, v) in enumerate(best, 1)]
    assert got == sorted(want)


def test_few_rows_ragged_and_large_components(spark):
    rows = [(0, [1e30, -1e30], 1, None), (100, [1.0], 1, None), (7, [], 1, None)]
    got = top_k.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    large = vector_blocks.LARGEST
    assert sorted(map(tuple, got)) == [(0, 1, 100, large * 1024), (0, 2, 7, 0), (100, 1, 0, large * 1024), (100, 2, 7, 0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert top_k.nearest(empty, F.col("vec_id") % 100 == 0).collect() == []
    assert hard_negatives.mined(empty, F.col("vec_id") % 50 == 0).collect() == []


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "TILE_ROWS", 16)
    rows = made_up(500, 4) + [(900, [0.1] * 16, None, None)]
    ids, labels, scores = scores_of(rows, 256)
    got = sorted(map(tuple, hard_negatives.mined(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()))
    want = []
    for i, a in enumerate(ids):
        if a % 5:
            continue
        ranked = sorted((-int(s), v) for s, v in zip(scores[i], ids) if v != a)
        for p, positive in [(-s, v) for s, v in ranked if labels[v] == labels[a]][:5]:
            fits = [(-s, v) for s, v in ranked if labels[v] != labels[a] and 50 * p <= -100 * s <= 95 * p][:3]
            want += [(a, positive, rank, v, p, s) for rank, (s, v) in enumerate(fits, 1)]
    assert len(want) > 500
    assert got == sorted(want)


def test_large_trees_are_searched_exactly():
    rng = np.random.default_rng(5)
    vectors, labels, ids = rng.integers(-99, 99, (5000, 8)), rng.integers(0, 4, 5000), rng.permutation(5000)
    order = hard_negatives.packing_order(ids, labels, vectors)
    assert sorted(order) == list(range(5000))
    tree = hard_negatives.RTree(ids[order], labels[order], vectors[order].astype(float))
    assert len(tree.levels) > 1
    for point in vectors[:20]:
        scores = vectors @ point
        for same, (low, high) in [(True, (-1e9, 1e9)), (False, (100, 5000)), (False, (0, 0))]:
            fits = ((labels == 2) == same) & (scores >= low) & (scores <= high)
            assert tree.search(point.astype(float), 2, same, [(low, high)], 4)[0] == sorted(zip((-scores[fits]).tolist(), ids[fits].tolist()))[:4]
