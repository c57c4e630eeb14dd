"""Scaling, k-means, silhouette and PCA against NumPy on small inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillwise.operators import segmentation as SG
from tillwise.operators import silhouette_bounds as SB

COLS = ["f0", "f1", "f2"]


def frame(spark, points, cols=COLS):
    rows = [(f"C{i:04d}", *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, ["customer_id", *cols])


def numpy_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i, c in enumerate(labels):
        own = labels == c
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == o].mean() for o in set(labels) if o != c)
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(f"C{i}", v, 3.0) for i, v in enumerate([10.0, 11.0, 14.0, 15.0])],
                               "customer_id string, x double, k double")
    scaled, stats = SG.standardize(df, ["x", "k"])
    assert stats.first()["x_sd"] == pytest.approx(2.061553, abs=1e-6)
    rows = {r.customer_id: r for r in scaled.collect()}
    assert rows["C0"].x == pytest.approx((10 - 12.5) / 2.0615528128)
    assert all(r.k == 0.0 for r in rows.values())


def test_silhouette_four_points(spark):
    df = frame(spark, [[0, 0, 0], [1, 0, 0], [4, 0, 0], [5, 0, 0]])
    labels = spark.createDataFrame([("C0000", 0), ("C0001", 0), ("C0002", 1), ("C0003", 1)],
                                   "customer_id string, label int")
    sil = SG.silhouettes(df, labels, [2], ["label"], COLS)
    assert sil.agg({"silhouette": "avg"}).first()[0] == pytest.approx(0.746032, abs=1e-6)


@pytest.mark.parametrize("stripe_size", [7, 4096])
def test_silhouette_matches_numpy(spark, stripe_size):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(60, 3))
    lab3 = rnd.integers(0, 3, size=60)
    lab4 = rnd.integers(0, 4, size=60)
    lab4[0] = 3  # a lone member scores 0
    lab4[lab4 == 3] = 2
    lab4[0] = 3
    df = frame(spark, x)
    labels = spark.createDataFrame([(f"C{i:04d}", int(a), int(b)) for i, (a, b) in enumerate(zip(lab3, lab4))],
                                   "customer_id string, l3 int, l4 int")
    sil = SG.silhouettes(df, labels, [3, 4], ["l3", "l4"], COLS, stripe_size=stripe_size)
    got = {(r.k, r.customer_id): r.silhouette for r in sil.collect()}
    for k, lab in ((3, lab3), (4, lab4)):
        expected = numpy_silhouette(x, lab)
        assert [got[(k, f"C{i:04d}")] for i in range(60)] == pytest.approx(expected.tolist(), abs=1e-9)


def test_silhouette_bounds_hold_and_narrow(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(400, 3)) * [1, 2, 0.5]
    x[0] = [60, 60, 0]  # far from all others, and alone in its cluster
    two, four = (x[:, 1] > 0).astype(int), rnd.integers(0, 3, size=400)
    four[0] = 3
    points = spark.createDataFrame([(f"C{i:04d}", *map(float, p), int(a), int(b)) for i, (p, a, b) in enumerate(zip(x, two, four))],
                                   "customer_id string, f0 double, f1 double, f2 double, l2 int, l4 int")
    exact = np.array([numpy_silhouette(x, lab).mean() for lab in (two, four)])
    widths = []
    for cells in (20, 150):
        low, high = SB.mean_silhouette_bounds(points, [2, 4], ["l2", "l4"], COLS, cells)
        assert (low <= exact + 1e-9).all() and (exact <= high + 1e-9).all()
        widths.append(high - low)
    assert (widths[1] < widths[0]).all() and widths[1].max() < 0.1


def test_best_clustering_needs_no_pairs_unless_bounds_overlap(spark, monkeypatch):
    x, truth = planted(seed=6, groups=4, dims=3)
    points = spark.createDataFrame([(f"C{i:04d}", *map(float, p), int(t), int(t) // 2) for i, (p, t) in enumerate(zip(x, truth))],
                                   "customer_id string, f0 double, f1 double, f2 double, l4 int, l2 int").withColumn("l5", F.col("l4"))
    compared = []
    all_pairs = SB.mean_silhouettes
    monkeypatch.setattr(SB, "mean_silhouettes", lambda scaled, labels, ks, *rest: compared.append(ks) or all_pairs(scaled, labels, ks, *rest))
    assert SB.best_clustering(points, [2, 4], ["l2", "l4"], COLS, (10, 40), all_pairs=0) == 4
    assert compared == []
    # Two equal clusterings can't be told apart: all pairs show the tie, and the smaller k wins.
    assert SB.best_clustering(points, [2, 4, 5], ["l2", "l4", "l5"], COLS, (10, 40), all_pairs=0) == 4
    assert compared == [[4, 5]]


def planted(seed=5, groups=5, per=40, dims=9):
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(scale=20.0, size=(groups, dims))
    pts = np.vstack([c + rnd.normal(scale=0.5, size=(per, dims)) for c in centres])
    truth = np.repeat(np.arange(groups), per)
    return pts, truth


def test_kmeans_recovers_planted_groups_and_is_stable(spark):
    pts, truth = planted()
    cols = [f"f{i}" for i in range(9)]
    df = frame(spark, pts, cols).withColumnRenamed("f2", "monetary")
    cols = [("monetary" if c == "f2" else c) for c in cols]
    labels, centres = SG.kmeans(df.cache(), 5, cols)
    got = {r.customer_id: r.cluster for r in labels.collect()}
    lab = np.array([got[f"C{i:04d}"] for i in range(len(pts))])
    # Same partition up to relabelling.
    for g in range(5):
        assert len(set(lab[truth == g])) == 1
    assert len(set(lab)) == 5
    # Every point is nearest to its own cluster mean.
    means = np.array([pts[lab == c].mean(axis=0) for c in range(5)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(pts)), lab] <= d.min(axis=1) + 1e-9).all()
    # Clusters are numbered by descending mean of the monetary column.
    mon = [pts[lab == c, 2].mean() for c in range(5)]
    assert mon == sorted(mon, reverse=True)


def test_sweep_picks_planted_k(spark):
    pts, _ = planted(seed=9)
    cols = [f"f{i}" for i in range(9)]
    df = frame(spark, pts, cols).withColumnRenamed("f2", "monetary")
    cols = [("monetary" if c == "f2" else c) for c in cols]
    scores, labels, _ = SG.kmeans_sweep(df.cache(), (3, 4, 5, 6, 7), cols=cols)
    best = scores.where("is_best").collect()
    assert len(best) == 1 and best[0].k == 5
    assert all(-1 <= r.silhouette <= 1 for r in scores.collect())


def test_pca_matches_numpy(spark):
    rnd = np.random.default_rng(11)
    x = rnd.normal(size=(200, 4)) @ np.diag([5.0, 3.0, 1.5, 0.5])
    x = (x - x.mean(0)) / x.std(0) * np.array([1.0, 1.0, 1.0, 1.0])
    x = x @ np.linalg.qr(rnd.normal(size=(4, 4)))[0]
    x = x - x.mean(0)
    cols = ["a", "b", "c", "d"]
    scores, variance = SG.pca(frame(spark, x, cols), 3, cols)
    vals, vecs = np.linalg.eigh(x.T @ x / len(x))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(3):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    expected = x @ vecs[:, :3]
    got = {r.customer_id: (r.pc1, r.pc2, r.pc3) for r in scores.collect()}
    arr = np.array([got[f"C{i:04d}"] for i in range(len(x))])
    assert np.allclose(arr, expected, atol=1e-8)
    ratios = [r.variance_ratio for r in variance.orderBy("component").collect()]
    assert ratios == pytest.approx((vals[:3] / vals.sum()).tolist(), abs=1e-9)
