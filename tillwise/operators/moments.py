"""Count, means and covariances of numeric columns from one aggregate; scaling and principal components follow from them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Means and population covariances of `columns` over n rows; without rows all are 0."""

    columns: list[str]
    n: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.covariance), 0.0))

    def correlation(self) -> np.ndarray:
        """The covariance of the standardised columns; a constant column has 0 with every other and itself."""
        size = np.where(self.deviations > 0, self.deviations, 1.0)
        return self.covariance / np.outer(size, size)

    def standardized(self, rows: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
        """Z-scores of the columns; a constant column becomes 0."""
        return rows.select(*keys, *[
            ((F.col(c) - float(mean)) / float(size) if size > 0 else F.lit(0.0)).alias(c)
            for c, mean, size in zip(self.columns, self.means, self.deviations)])

    def as_table(self, spark) -> DataFrame:
        """One row with the mean and deviation of every column, null if there were no rows."""
        names = [f"{c}_mean" for c in self.columns] + [f"{c}_sd" for c in self.columns]
        values = [float(v) if self.n else None for v in (*self.means, *self.deviations)]
        return spark.createDataFrame([tuple(values)], ", ".join(f"`{name}` double" for name in names))


def moments(rows: DataFrame, columns: list[str]) -> Moments:
    """One pass over the rows.  Parts of the aggregate merge, so Spark combines them before the shuffle."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    first = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, first[1 + len(columns):]):
        covariance[i, j] = covariance[j, i] = value or 0.0
    return Moments(list(columns), first[0], np.array([v or 0.0 for v in first[1:1 + len(columns)]]), covariance)
