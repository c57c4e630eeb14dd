"""Laws of the segmentation reports on a real input folder.

k-means labels are not fixed, so these tests check what every valid result
must satisfy: labels 0..k-1 all used, every customer nearest to its own
cluster's mean, clusters numbered by descending mean monetary, a single
best k whose score is the mean of the customer silhouettes, and PCA scores
with mean 0 and non-increasing variance ratios.
"""

from __future__ import annotations

import numpy as np
import pytest

from tillwise.operators.features import FEATURE_COLUMNS
from tillwise.plans import reports


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_segments_obey_the_laws(spark, folder):
    seg = reports.customer_segments(spark, folder).toPandas()
    scaled = reports.standardized_features(spark, folder).toPandas()
    k = int(seg["k"].iloc[0])
    assert 3 <= k <= 7 and sorted(seg["cluster"].unique()) == list(range(k))
    merged = scaled.merge(seg[["customer_id", "cluster", "monetary"]].rename(columns={"monetary": "spend"}),
                          on="customer_id")
    assert len(merged) == len(seg) == len(scaled)
    x = merged[FEATURE_COLUMNS].to_numpy()
    lab = merged["cluster"].to_numpy()
    means = np.array([x[lab == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9).all()
    money = merged.groupby("cluster")["spend"].apply(lambda s: s.astype(float).mean())
    assert list(money) == sorted(money, reverse=True)


def test_scaled_features_are_not_built_from_the_feed_twice(spark, folder):
    assert not [path for path in reports.standardized_features(spark, folder).inputFiles() if "invoice_feed" in path]


def test_sweep_and_silhouettes_agree(spark, folder):
    sweep = reports.kmeans_sweep(spark, folder).toPandas()
    assert sorted(sweep["k"]) == [3, 4, 5, 6, 7] and sweep["is_best"].sum() == 1
    best = sweep[sweep["is_best"]].iloc[0]
    assert best["silhouette"] == sweep["silhouette"].max()
    assert sweep[sweep["silhouette"] == best["silhouette"]]["k"].min() == best["k"]
    sil = reports.customer_silhouettes(spark, folder).toPandas()
    assert sil["silhouette"].between(-1, 1).all()
    assert sil["silhouette"].mean() == pytest.approx(best["silhouette"], abs=1e-9)
    est = reports.silhouette_estimate(spark, folder).first()
    if est.sample_size == len(sil):
        assert est.silhouette_estimate == pytest.approx(best["silhouette"], abs=1e-9)


def test_pca_laws(spark, folder):
    proj = reports.pca_projection(spark, folder).toPandas()
    assert np.allclose(proj[["pc1", "pc2", "pc3"]].mean(), 0, atol=1e-9)
    var = reports.pca_explained_variance(spark, folder).orderBy("component").toPandas()
    ratios = var["variance_ratio"].tolist()
    assert ratios == sorted(ratios, reverse=True) and 0 < sum(ratios) <= 1 + 1e-12
    assert var["cumulative_ratio"].tolist() == pytest.approx(np.cumsum(ratios).tolist())


def test_profiles_and_shares(spark, folder):
    norm = reports.normalized_cluster_profiles(spark, folder).toPandas()
    for _, part in norm.groupby("feature"):
        values = part["value"].dropna()
        assert values.min() == 0.0 and values.max() in (0.0, 1.0)
    shares = reports.cluster_category_share(spark, folder).toPandas()
    assert np.allclose(shares.groupby("cluster")["share"].sum(), 1.0)
    hist = reports.rfm_histograms(spark, folder).toPandas()
    seg = reports.customer_segments(spark, folder).toPandas()
    counts = hist[hist["feature"] == "frequency"].groupby("cluster")["customers"].sum()
    assert counts.to_dict() == seg.groupby("cluster").size().to_dict()
