"""The clustering with the highest mean silhouette, without comparing all pairs of customers.

Customers are grouped into cells of near neighbours.  From a cell's moments follow the mean and the variance of the squared
distances between any customer and the cell's members, and from these, with the cell's radius, a lower and an upper bound
of the mean distance.  So each clustering's mean silhouette is known to lie in an interval.  Every customer counts in it;
only where the cells lie is taken from a sample, on which the width of the intervals depends, not their truth.  A clustering
that stays below another one's interval is out.  Smaller cells decide among the rest, and all pairs if those do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.features import FEATURE_COLUMNS
from tillwise.operators.segmentation import mean_silhouettes

#: Cells of each attempt.
CELLS = (500, 4000, 16_000)
#: Up to so many customers, comparing all pairs is quicker.
ALL_PAIRS = 100_000
#: Customers and cells whose distances are held at once, since they then stay in a core's cache.
IN_CACHE = 256


def _matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in names])


def _square_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T), 0.0)


def _cells(points: DataFrame, cols: list[str], label_cols: list[str], most: int) -> list:
    """Per cell, whose customers have equal labels: its centre, labels, size, largest square distance from the centre, and
    sums and sums of products of the offsets from the centre and their squared length."""
    sample = points.orderBy(F.xxhash64("customer_id", F.lit(42))).limit(most).select(*cols)
    centres = np.unique(np.array(sample.collect(), dtype=float), axis=0)

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, cols)
            cell = np.concatenate([np.empty(0, dtype=np.int64)] + [
                _square_distances(x[i:i + IN_CACHE], centres).argmin(axis=1) for i in range(0, len(x), IN_CACHE)])
            y = x - centres[cell]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), *[batch.column(c) for c in label_cols], *map(pa.array, y.T.copy()), pa.array((y * y).sum(axis=1))],
                ["cell", *label_cols, *names])

    names = [f"y{i}" for i in range(len(cols) + 1)]
    schema = ", ".join(["cell int", *[f"{c} int" for c in label_cols], *[f"{y} double" for y in names]])
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    found = points.select(*cols, *label_cols).mapInArrow(offsets, schema).groupBy("cell", *label_cols).agg(
        F.count(F.lit(1)), F.max(names[-1]), *map(F.sum, names), *products)
    table = np.array(found.collect(), dtype=float)
    parts = np.split(table, np.cumsum([1, len(label_cols), 1, 1, len(names)]), axis=1)
    return [centres[parts[0][:, 0].astype(int)], parts[1].astype(int), parts[2][:, 0], parts[3][:, 0], *parts[4:]]


def _monomials(x: np.ndarray) -> np.ndarray:
    i, j = np.triu_indices(x.shape[1])
    return np.column_stack([x[:, i] * x[:, j], x, np.ones(len(x))])


def mean_silhouette_bounds(points: DataFrame, ks: list[int], label_cols: list[str], cols: list[str] = FEATURE_COLUMNS,
                           most: int = CELLS[0]) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of each clustering's mean silhouette, from about `most` cells for each combination of labels.

    `points` has customer_id, the features and the labels, `label_cols[i]` from 0 to ks[i] - 1; it is read several times.
    """
    centre, labels, n, largest, sums, products = _cells(points, cols, label_cols, most)
    d = len(cols)
    mean = sums / n[:, None]
    cov = np.zeros((len(n), d + 1, d + 1))
    i, j = np.triu_indices(d + 1)
    cov[:, i, j] = cov[:, j, i] = products / n[:, None] - mean[:, i] * mean[:, j]
    # The variance of the squared distances from a customer is a polynomial in its features.
    inner, mixed = cov[:, :d, :d], cov[:, :d, d]
    i, j = np.triu_indices(d)
    toward = np.einsum("gij,gj->gi", inner, centre)
    spread = np.column_stack([inner[:, i, j] * np.where(i == j, 4.0, 8.0), -8 * toward - 4 * mixed,
                              4 * (toward * centre).sum(axis=1) + 4 * (centre * mixed).sum(axis=1) + cov[:, d, d]]).T.copy()
    middle, trace = centre + mean[:, :d], np.maximum(np.trace(inner, axis1=1, axis2=2), 0.0)
    radius = np.sqrt(largest) + np.sqrt((mean[:, :d] ** 2).sum(axis=1))
    first = np.cumsum([0, *ks])
    member = np.zeros((len(n), first[-1]))
    member[np.arange(len(n))[:, None], labels + first[:-1]] = n[:, None]
    sizes = member.sum(axis=0)

    def distance_bounds(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the summed distances from each customer to every cluster."""
        low, high, terms = np.zeros((len(x), len(sizes))), np.zeros((len(x), len(sizes))), _monomials(x)
        for at in range(0, len(n), IN_CACHE):
            part = slice(at, at + IN_CACHE)
            square = _square_distances(x, middle[part])
            to_middle, root = np.sqrt(square), np.sqrt(square + trace[part])
            np.maximum(root, 1e-12, out=root)
            # sqrt(s) = root + (s - root^2) / (2 root) - (s - root^2)^2 / (2 root (sqrt(s) + root)^2)
            half = np.maximum(terms @ spread[:, part], 0.0) / (2 * root)
            nearest, farthest = np.maximum(to_middle - radius[part], 0.0), to_middle + radius[part]
            low += np.maximum(to_middle, root - half / (nearest + root) ** 2) @ member[part]
            high += (root - half / (farthest + root) ** 2) @ member[part]
        return low, high

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(ks)))
        for batch in batches:
            everyone, own_labels = _matrix(batch, cols), _matrix(batch, label_cols)
            for at in range(0, len(everyone), IN_CACHE):
                low, high = distance_bounds(everyone[at:at + IN_CACHE])
                for c, k in enumerate(ks):
                    of = slice(first[c], first[c] + k)
                    own = np.arange(k) == own_labels[at:at + IN_CACHE, c, None]
                    size = np.broadcast_to(sizes[of], own.shape)[own]
                    other = ~own & (sizes[of] > 0)
                    for side, (a, b) in enumerate(((high, low), (low, high))):
                        a = a[:, of][own] / np.maximum(size - 1, 1)
                        b = np.where(other, b[:, of] / np.maximum(sizes[of], 1), np.inf).min(axis=1)
                        usable = (size > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
                        total[side, c] += ((b - a)[usable] / np.maximum(a, b)[usable]).sum()
        yield pa.RecordBatch.from_arrays([pa.array(total[0]), pa.array(total[1]), pa.array(range(len(ks)), pa.int32())], ["low", "high", "c"])

    found = points.select(*cols, *label_cols).mapInArrow(bounds, "low double, high double, c int").groupBy("c").agg(F.sum("low"), F.sum("high"))
    totals = np.array(sorted(found.collect()), dtype=float)[:, 1:] / n.sum()
    return totals[:, 0], totals[:, 1]


def best_clustering(points: DataFrame, ks: list[int], label_cols: list[str], cols: list[str] = FEATURE_COLUMNS,
                    cells: tuple[int, ...] = CELLS, all_pairs: int = ALL_PAIRS) -> int | None:
    """The k with the highest mean silhouette, the smallest on a tie; none without customers."""
    left = dict(zip(ks, label_cols))
    if points.count() > all_pairs:
        for most in cells:
            low, high = mean_silhouette_bounds(points, list(left), list(left.values()), cols, most)
            left = {k: c for (k, c), h in zip(left.items(), high) if h >= low.max() - 1e-9}
            if len(left) == 1:
                return next(iter(left))
    scores = mean_silhouettes(points.select("customer_id", *cols), points.select("customer_id", *left.values()), list(left), list(left.values()), cols)
    best = scores.orderBy(F.desc("silhouette"), "k").first()
    return best and best["k"]
