"""The segmentation run shared by every segment report.

Fitting k-means for k = 3..7 and finding the best k is the most expensive step
of the analysis, so one run per state of an input folder is kept (its tables
written or persisted) and reused by the profile, projection and rule reports of
the same session.  The exact scores of all k need every pair of customers; they
are computed only for the report that returns them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import features as FE
from tillwise.operators import segmentation as SG
from tillwise.operators.silhouette_bounds import best_clustering
from tillwise.plans.inputs import enriched, input_state, shoppers, snapshot
from tillwise.session import full_path, written

KS = (3, 4, 5, 6, 7)


@dataclass
class SegmentRun:
    lines: DataFrame
    features: DataFrame
    scaled: DataFrame
    scaling: DataFrame
    labels: DataFrame
    best_k: int
    centres: dict
    segments: DataFrame  # customer features + k + cluster

    @cached_property
    def scores(self) -> DataFrame:
        """Exact mean silhouette for every k."""
        return SG.sweep_scores(self.scaled, self.labels, list(KS)).persist()


_RUNS: dict[tuple, SegmentRun] = {}


def features_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = enriched(spark, data_dir)
    return lines, FE.customer_features(lines, snapshot(spark, data_dir), shoppers(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Z-scores and their scaling.  The features are written first, since both the scaling and the scores read them."""
    _, features = features_of(spark, data_dir)
    return SG.standardize(FE.feature_matrix(written(features)))


def segment_run(spark: SparkSession, data_dir: str) -> SegmentRun:
    """k-means for every k, the silhouette sweep and the winning labels."""
    key = (spark.sparkContext.applicationId, full_path(data_dir), input_state(spark, data_dir))
    if key in _RUNS:
        return _RUNS[key]
    lines, features = features_of(spark, data_dir)
    # Written tables cut the lineage back to the raw feed: the many k-means and
    # scoring jobs that follow re-read these files, and a lost executor costs a
    # re-read, not a rebuild of the fact.
    features = written(features)
    scaled, scaling = SG.standardize(FE.feature_matrix(features))
    scaled = written(scaled)
    labels, centres = SG.fit_each(scaled, list(KS))
    names = [f"cluster_{k}" for k in KS]
    points = scaled.select("*", *[SG.nearest(FE.FEATURE_COLUMNS, centres[k]).alias(name) for k, name in zip(KS, names)])
    best_k = best_clustering(points, list(KS), names) or KS[0]  # without customers there is nothing to choose by
    segments = features.join(
        labels.select("customer_id", F.lit(best_k).alias("k"), F.col(f"cluster_{best_k}").alias("cluster")),
        "customer_id").persist(StorageLevel.MEMORY_AND_DISK)
    run = SegmentRun(lines, features, scaled, scaling, labels, best_k, centres, segments)
    _RUNS[key] = run
    return run
