"""Bounded samples of labelled texts, from which classifiers are fitted."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LabelledTexts(NamedTuple):
    texts: pa.Array
    labels: np.ndarray
    #: How many labelled documents each row stands for.
    weights: np.ndarray


def labelled_ids(labels: DataFrame, column: str, most_per_class: int) -> DataFrame:
    """Up to `most_per_class` document ids of each class by the order of a hash, with label and weight.

    Rows without an id or label are left out; a document with several labels has the largest.
    """
    clean = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(column).cast("int")).alias("label"))
    sizes = {r["label"]: r["count"] for r in clean.groupBy("label").count().collect()}
    parts = [clean.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class)
             .withColumn("weight", F.lit(max(1.0, sizes.get(k, 0) / most_per_class))) for k in (0, 1)]
    return parts[0].union(parts[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, most_per_class: int) -> LabelledTexts:
    """The texts of a bounded sample of labelled documents; the sample's ids are broadcast, so no text is shuffled."""
    chosen = labelled_ids(labels, column, most_per_class)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "text", "label", "weight").toArrow().sort_by("doc_id"))
    return LabelledTexts(rows.column("text").combine_chunks().fill_null(""), rows.column("label").to_numpy().astype(float),
                         rows.column("weight").to_numpy())


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a small logistic regression by Newton's method; the last one belongs to the constant."""
    x = np.column_stack([x, np.ones(len(y))])
    w, weights = np.zeros(x.shape[1]), weights / max(weights.sum(), 1e-9)
    for _ in range(50):
        p = sigmoid(x @ w)
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (weights * (p - y)) + ridge * w)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
