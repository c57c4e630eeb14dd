"""Centroid clusters equal plain k-means in whole numbers, and the cells' intervals hold the true distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tillwise.llm.centroid_clusters import Nearest, _cells, centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple], k: int, rounds: int, seed: int) -> tuple[set, np.ndarray]:
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest())
    centroids = x[order[:k]]
    for step in range(rounds + 1):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c
                                  for j, c in enumerate(centroids)])
    return {(i, int(j), int(d)) for (i, _), j, d in zip(rows, nearest, distance.min(axis=1))}, centroids


@pytest.mark.parametrize("width,k", [(3, 4), (8, 9)])
def test_equals_plain_kmeans(spark, width, k):
    random = np.random.default_rng(width)
    rows = [(i, [float(v) for v in random.normal(i % 5, 1 + i % 3, width)]) for i in range(700)]
    rows += [(1000 + i, [0.5] * width) for i in range(50)]  # many copies of one vector
    odd = [(2000, None), (2001, []), (2002, [1.0] * (width + 1)), (2003, [float("nan")] * width),
           (2004, [float("inf")] + [0.0] * (width - 1)), (2005, [None] + [0.0] * (width - 1))]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA)
    vectors, centroids = centroid_clusters(table, k, 3, width, seed=7)
    want, want_centroids = plain_clusters(rows, k, 3, 7)
    assert set(map(tuple, vectors.collect())) == want and (centroids == want_centroids).all()


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [9.0, 9.0], "")], SCHEMA)
    rows = centroid_clusters(one, 40, 2, 2).vectors.collect()
    assert len(rows) == 3 and all(r.distance == 0 for r in rows)
    vectors, centroids = centroid_clusters(one.limit(0), 40, 2, 2)
    assert vectors.count() == 0 and len(centroids) == 0 and vectors.columns == ["vec_id", "cluster", "distance"]


def test_intervals_hold_the_distances():
    random = np.random.default_rng(3)
    x = np.floor(random.normal(5, 40, (500, 6))).astype(np.int64)
    spread = [{"n": len(c), "low": int(c.min()), "high": int(c.max()), "total": float(c.sum()), "squares": float((c * c).sum())} for c in x.T]
    cells = _cells(spread)
    search = Nearest(cells, x[:7])
    cell = np.stack([np.searchsorted(cells.low[d, 1:], x[:, d], side="right") for d in range(6)], axis=1)
    assert all((cells.low[d, cell[:, d]] <= x[:, d]).all() and (x[:, d] <= cells.high[d, cell[:, d]]).all() for d in range(6))
    rest = ((x - cells.middle) ** 2).sum(axis=1)[:, None]
    true = ((x[:, None] - x[None, :7]) ** 2).sum(axis=2)
    low = rest + sum(search.least[d][cell[:, d]] for d in range(6))
    high = rest + sum(search.greatest[d][cell[:, d]] for d in range(6))
    assert (low <= true).all() and (true <= high).all() and (high - low).mean() < true.mean()
