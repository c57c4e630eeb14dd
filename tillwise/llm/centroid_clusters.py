"""k-means over embeddings with a vector-approximation file.

Every vector's components are compressed to cells of CELL_BITS bits, whose limits follow each dimension's spread.  A
step looks up, per dimension and cell, the least and greatest share that the cell can have in the distance to each
centroid; their sums are an interval around the true distance.  Only where the lowest intervals overlap is the full
vector fetched from its column and compared, and only with the centroids that can still be the nearest.

All arithmetic on components, sums and distances is in whole numbers, so results don't depend on how rows are divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

CELL_BITS = 6
#: Components become floor(SCALE * x), at most LARGEST in size, so that a distance fits 64 bits.
SCALE = 256
LARGEST = 1 << 27
#: Vectors that are compared at a time.
BLOCK_ROWS = 2048


def _components(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The whole-number components of a batch's usable vectors, and those vectors' places in the batch."""
    column = batch.column("embedding")
    sizes = np.diff(np.asarray(column.offsets))
    fit = (sizes == width) & np.asarray(column.is_valid())
    rows = np.flatnonzero(fit)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), width)
    whole = np.isfinite(values).all(axis=1)  # a null component has become NaN
    return np.clip(np.floor(SCALE * values[whole]), -LARGEST, LARGEST).astype(np.int64), rows[whole]


def _spread(width: int):
    """Per batch and dimension: count, least, greatest, sum and sum of squares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _ = _components(batch, width)
            if len(x):
                real = x.astype(float)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(width)), pa.array(np.full(width, len(x))), pa.array(x.min(axis=0)), pa.array(x.max(axis=0)),
                     pa.array(real.sum(axis=0)), pa.array((real * real).sum(axis=0))], ["dimension", "n", "low", "high", "total", "squares"])
    return run


class Cells(NamedTuple):
    """Cell j of dimension d holds components from low[d, j] to high[d, j]; `middle` is near the vectors' mean."""

    low: np.ndarray
    high: np.ndarray
    middle: np.ndarray


def _cells(rows: list) -> Cells:
    """About as many vectors in each cell, if components are spread like a bell curve; none is outside all cells."""
    marks = np.array([NormalDist().inv_cdf(i / (1 << CELL_BITS)) for i in range(1, 1 << CELL_BITS)])
    low, high, middle = [], [], []
    for row in rows:
        mean = row["total"] / row["n"]
        inner = np.ceil(mean + marks * max(row["squares"] / row["n"] - mean * mean, 0.0) ** 0.5)
        inner = np.clip(inner, row["low"], row["high"] + 1).astype(np.int64)
        low.append(np.concatenate([[row["low"]], inner]))
        high.append(np.concatenate([inner - 1, [row["high"]]]))
        middle.append(round(mean))
    return Cells(np.array(low), np.array(high), np.array(middle))


def _compress(width: int, cells: Cells):
    """Cells packed to CELL_BITS bits each, the squared distance from the middle, and the full vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 1 << np.arange(CELL_BITS)[::-1]
        for batch in batches:
            x, rows = _components(batch, width)
            if not len(x):
                continue
            cell = np.stack([np.searchsorted(cells.low[d, 1:], x[:, d], side="right") for d in range(width)], axis=1)
            packed = np.packbits(((cell[:, :, None] & bits) > 0).reshape(len(x), -1), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), _fixed(packed), pa.array(((x - cells.middle) ** 2).sum(axis=1)), _fixed(x.astype("<i4"))],
                ["vec_id", "cells", "length", "vector"])
    return run


def _fixed(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    data, size = np.ascontiguousarray(rows), rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * size).astype(np.int32)), pa.py_buffer(data)])


def _values(column: pa.Array, kind: str) -> np.ndarray:
    """Binary values of one length as rows of an array, without a copy."""
    _, marks, data = column.buffers()
    bounds = np.frombuffer(marks, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].reshape(len(column), -1).view(kind)


class Nearest:
    """Finds nearest centroids through lookup tables of distances by dimension and cell."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.centroids, width = centroids, len(cells.middle)
        # |x - c|^2 = |x - m|^2 + |c - m|^2 - 2 (x - m)(c - m); the first part is stored with the cells.
        away = (centroids - cells.middle).astype(float)
        ends = [away.T[:, None, :] * (away.T[:, None, :] - 2.0 * (side - cells.middle[:, None])[:, :, None]) for side in (cells.low, cells.high)]
        self.least, self.greatest = np.minimum(*ends), np.maximum(*ends)
        # More than rounding can add up to.
        self.slack = 1e-12 * (np.abs(ends).max(axis=(0, 2)).sum(axis=0).max(initial=0) + 1)
        self.bits, self.width = 1 << np.arange(CELL_BITS)[::-1], width

    def find(self, packed: np.ndarray, length: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, int]:
        """The number of each vector's nearest centroid, the smaller on ties, and how many vectors were fetched."""
        cell = np.unpackbits(packed, axis=1, count=self.width * CELL_BITS).reshape(len(packed), self.width, CELL_BITS) @ self.bits
        low, high = np.zeros((2, len(packed), len(self.centroids)))
        for d in range(self.width):
            low += self.least[d].take(cell[:, d], axis=0)
            high += self.greatest[d].take(cell[:, d], axis=0)
        near = low <= high.min(axis=1, keepdims=True) + self.slack
        nearest = near.argmax(axis=1)
        open_ = np.flatnonzero(near.sum(axis=1) > 1)
        row, centroid = np.nonzero(near[open_])
        full = vectors[open_].astype(np.int64)
        distance = np.full((len(open_), len(self.centroids)), np.iinfo(np.int64).max)
        for k in range(len(self.centroids)):
            mine = row[centroid == k]
            distance[mine, k] = ((full[mine] - self.centroids[k]) ** 2).sum(axis=1)
        nearest[open_] = distance.argmin(axis=1)
        return nearest, len(open_)


def _blocks(cells: Cells, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of the file with their vectors and nearest centroids."""
    search = Nearest(cells, centroids)
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(first, BLOCK_ROWS)
            vectors = _values(block.column("vector"), "<i4")
            yield block, vectors, search.find(_values(block.column("cells"), "u1"), block.column("length").to_numpy(), vectors)[0]


def _sums(cells: Cells, centroids: np.ndarray):
    """Per task, the number and the sum of each centroid's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for _, vectors, nearest in _blocks(cells, centroids, batches):
            order = np.argsort(nearest, kind="stable")
            found, first = np.unique(nearest[order], return_index=True)
            n[found] += np.diff(np.append(first, len(order)))
            total[found] += np.add.reduceat(vectors[order].astype(np.int64), first, axis=0)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some]), pa.array(list(total[some]), pa.list_(pa.int64()))], ["cluster", "n", "total"])
    return run


def _assigned(cells: Cells, centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors, nearest in _blocks(cells, centroids, batches):
            distance = ((vectors - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([block.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


class Clustering(NamedTuple):
    #: vec_id, cluster and (squared) distance of every usable vector.
    vectors: DataFrame
    #: The components of each cluster's centroid.
    centroids: np.ndarray


def centroid_clusters(embeddings: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> Clustering:
    """Divide vectors into `k` clusters around centroids in a fixed number of rounds.

    `embeddings` has vec_id and an array of numbers, embedding; other columns are ignored.  Vectors with another number
    of components than `width`, or with a null or non-finite one, are left out.  A component x counts as floor(256 * x),
    and beyond 2**27 in size as that.  The first centroids are the k vectors whose ids have the smallest SHA-256 with
    the seed; each round moves every centroid that has vectors to the floor of their mean.  Ties go to the centroid with
    the smaller number.  Repeated rows each count; with fewer than k vectors each starts a cluster, and without any the
    result is empty.

    The means take up every vector's components once a round; distances are worked out only where the approximations
    leave more than one centroid.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding")
    spread = (rows.mapInArrow(_spread(width), "dimension long, n long, low long, high long, total double, squares double").groupBy("dimension")
              .agg(*[f(c).alias(c) for c, f in (("n", F.sum), ("low", F.min), ("high", F.max), ("total", F.sum), ("squares", F.sum))]).orderBy("dimension").collect())
    if not spread:
        kind = dict(rows.dtypes)["vec_id"]
        return Clustering(spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), np.empty((0, width), dtype=np.int64))
    cells = _cells(spread)
    kind = dict(rows.dtypes)["vec_id"]
    file = stored(rows.mapInArrow(_compress(width, cells), f"vec_id {kind}, cells binary, length long, vector binary"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = file.select("vector", order.alias("order")).orderBy("order", "vector").limit(k).collect()
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in start], dtype=np.int64)
    for _ in range(rounds):
        sums = (file.select("cells", "length", "vector").mapInArrow(_sums(cells, centroids), "cluster long, n long, total array<long>")
                .groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[d]).alias(f"d{d}") for d in range(width)]).collect())
        centroids = centroids.copy()
        for row in sums:
            centroids[row["cluster"]] = [row[f"d{d}"] // row["n"] for d in range(width)]
    return Clustering(stored(file.mapInArrow(_assigned(cells, centroids), f"vec_id {kind}, cluster int, distance long")), centroids)
