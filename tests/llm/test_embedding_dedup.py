"""Embedding links against brute force."""

import numpy as np

from reglink.llm import embedding_dedup
from reglink.llm.embedding_dedup import embedding_links


def test_links_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(1)
    vectors = []
    for _ in range(40):
        base = rng.normal(size=32)
        vectors += [(base + rng.normal(size=32) * s).tolist() for s in (0, 0, 0.1, 0.15, 0.2, 0.3)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= n for i, n in enumerate(want))
    assert sum(got[i].n_links for i in range(len(want))) >= 0.9 * want.sum()
    assert all(got[len(vectors) + i].n_links == 0 and got[len(vectors) + i].kept for i in range(len(odd)))


def test_links_inside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=64)
    vectors = np.vstack([base + rng.normal(size=(1000, 64)) * 0.15, np.repeat(rng.normal(size=(1000, 64)), 2, axis=0) + rng.normal(size=(2000, 64)) * 0.1])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    got = {r.vec_id: r.n_links for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(got[i] <= n for i, n in enumerate(want))
    for part in (slice(0, 1000), slice(1000, 3000)):
        found = sum(got[i] for i in range(3000)[part])
        assert found >= 0.9 * want[part].sum(), found / want[part].sum()
