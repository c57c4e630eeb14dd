"""Customer segmentation: standardisation, k-means, silhouette and PCA.

* Standardisation and PCA both follow from one aggregate of the features, their
  means and covariances (see ``moments``).
* k-means is MLlib's distributed k-means (k-means|| start, seed 42), followed
  by Lloyd steps until no customer changes cluster, so that every customer ends
  no farther from its own cluster's mean than from any other mean.  Only the k
  centres travel to the driver.  Customers are stored with the gap between their
  nearest and second nearest centre; as long as centres move by less, a customer
  can't change cluster, and a step reads only those for whom they moved more.
* The silhouette needs the distance from every customer to every other one.
  Customers are packed, 128 to a row, as binary matrices.  Each task holds a
  stripe of customers, past which all rows stream, and NumPy sums distances per
  cluster for every clustering at once.  ``silhouette_estimate`` scores a uniform
  sample of targets against all customers for inputs too large for all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.features import FEATURE_COLUMNS
from tillwise.operators.moments import moments
from tillwise.session import written


#: Customers in one packed row, and in a stripe, whose sums a task holds while all rows stream past.
PACKED = 128
STRIPE = 1 << 17
#: Of these, so many at a time, since their distances to a packed row then stay in a core's cache.
IN_CACHE = 512


def standardize(matrix: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Z-scores with the population deviation; a constant column becomes 0.

    Returns the scaled rows and the one-row table of means and deviations
    (the fitted scaling, kept for reuse).
    """
    found = moments(matrix, cols)
    return found.standardized(matrix), found.as_table(matrix.sparkSession)


def _sq_distance(cols: list[str], center: list[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest(cols: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre; the lowest index on a tie."""
    if not len(centers):
        return F.lit(None).cast("int")
    dists = F.array(*[_sq_distance(cols, c) for c in centers])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _with_gap(scaled: DataFrame, cols: list[str], centers: np.ndarray) -> DataFrame:
    """Each customer's nearest centre (`own`), and how much farther away the second nearest is (`gap`)."""
    dists = F.array_sort(F.array(*[F.sqrt(_sq_distance(cols, c)) for c in centers]))
    gap = dists[1] - dists[0] if len(centers) > 1 else F.lit(float("inf"))
    return scaled.select("customer_id", *cols, nearest(cols, centers).alias("own"), gap.alias("gap"))


def _step(stored: DataFrame, cols: list[str], reach: float, last: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """One job over the customers whose gap is within reach.

    Returns how numbers and sums of the clusters differ from those by `own`, and how many customers have another
    nearest centre than among the last ones.
    """
    near = stored.where(F.col("gap") <= reach).select(*cols, "own", nearest(cols, last).alias("a"), nearest(cols, centers).alias("b"))
    rows = near.groupBy("own", "b").agg(F.count(F.lit(1)), F.count_if(F.col("a") != F.col("b")), *[F.sum(c) for c in cols]).collect()
    n, sums, moved = np.zeros(len(centers)), np.zeros((len(centers), len(cols))), 0
    for own, b, count, changed, *total in rows:
        moved += changed
        if own != b:
            n[b] += count
            n[own] -= count
            sums[b] += total
            sums[own] -= total
    return n, sums, moved


def _at_rest(scaled: DataFrame, cols: list[str], centers: np.ndarray, most_steps: int) -> np.ndarray:
    """Lloyd steps, one job each, until no customer changes cluster."""
    steps = 0
    while True:
        # Sorted by gap, so that a step skips most row groups of the files.
        stored = written(_with_gap(scaled, cols, centers).sortWithinPartitions("gap"))
        whole = {r[0]: r[1:] for r in stored.groupBy("own").agg(F.count(F.lit(1)), *[F.sum(c) for c in cols]).collect()}
        n_own = np.array([whole.get(j, [0])[0] for j in range(len(centers))], dtype=float)
        sums_own = np.array([whole[j][1:] if j in whole else [0.0] * len(cols) for j in range(len(centers))])
        origin, last, n, sums, first = centers, centers, n_own, sums_own, True
        while True:
            empty = np.flatnonzero(n < 0.5)
            centers = sums / np.maximum(n, 1)[:, None]
            if len(empty):
                # An empty cluster starts anew at the customer farthest from its centre.
                full = np.delete(centers, empty, axis=0)
                far = scaled.select(*cols, _far_distance(cols, full).alias("d")).orderBy(F.desc("d"), *cols).limit(len(empty)).collect()
                centers[empty] = [[float(r[c]) for c in cols] for r in far]
            shift = np.sqrt(((np.array([centers, last]) - origin) ** 2).sum(axis=2)).max()
            change, more, moved = _step(stored, cols, 2 * shift * (1 + 1e-9) + 1e-12, last, centers)
            n, sums, last, steps = n_own + change, sums_own + more, centers, steps + 1
            if not moved and not len(empty):
                break
            if steps >= most_steps:
                raise RuntimeError(f"k-means with k = {len(centers)} was not at rest after {steps} steps")
            first = False
        if first:  # the centres are the plain means of all their customers, not sums of changes
            return centers


def kmeans(scaled: DataFrame, k: int, cols: list[str] = FEATURE_COLUMNS, seed: int = 42,
           max_iter: int = 300, refine_iter: int = 10_000) -> tuple[DataFrame, list[list[float]]]:
    """Assign each customer to one of k clusters (Euclidean k-means).

    Returns (customer_id, cluster) and the final centres (cluster means).
    Clusters are renumbered by descending mean monetary, ties by the
    smallest customer id.  ``scaled`` is read several times, so it should be a
    written or persisted table.  Customers with fewer than k distinct points get
    one cluster per point; without customers the result is empty.  The steps end
    when no customer changes cluster; if that is not reached in ``refine_iter``
    steps, the run fails rather than return a clustering that is not at rest.
    """
    k = min(k, scaled.select(*cols).distinct().limit(k).count())
    if not k:
        return assign(scaled, [], cols), []
    vectors = scaled.select("customer_id", array_to_vector(F.array(*cols)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:  # fewer starting points than k: start from copies
        centers.append(list(centers[-1]))
    return _renumber(scaled, _at_rest(scaled, cols, np.array(centers), refine_iter), cols)


def _far_distance(cols: list[str], centers: np.ndarray) -> Column:
    return F.array_min(F.array(*[_sq_distance(cols, c) for c in centers]))


def _renumber(scaled: DataFrame, centers: np.ndarray, cols: list[str]) -> tuple[DataFrame, list[list[float]]]:
    order = (scaled.groupBy(nearest(cols, centers).alias("cluster")).agg(F.avg("monetary").alias("m"), F.min("customer_id").alias("first"))
             .orderBy(F.desc("m"), F.asc("first")).collect())
    new_centers = [centers[r["cluster"]].tolist() for r in order]
    # With the centres in their new order, the label is the nearest centre,
    # a plain expression over the features.
    return assign(scaled, new_centers, cols), new_centers


def assign(scaled: DataFrame, centers: list[list[float]], cols: list[str] = FEATURE_COLUMNS,
           name: str = "cluster", keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Label each row with its nearest centre (lowest index on a tie)."""
    return scaled.select(*keys, nearest(cols, centers).alias(name))


# -- silhouette ---------------------------------------------------------------

def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, PACKED):
            part = batch.slice(first, PACKED)
            x, labels = (part.column(c).flatten().to_numpy().tobytes() for c in ("x", "labels"))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("customer_id")), pa.array([x]), pa.array([labels])],
                ["ids", "x", "labels"])


def _packed(points: DataFrame, cols: list[str], label_cols: list[str]) -> DataFrame:
    """Up to PACKED customers in a row: their ids, and features (doubles) and labels (integers) as binary matrices."""
    rows = points.select("customer_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("x"),
                         F.array(*[F.col(c).cast("int") for c in label_cols]).alias("labels"))
    return rows.mapInArrow(_pack, "ids array<string>, x binary, labels binary")


def _stripe_sums(width: int, ks: list[int]):
    """Sum distances from a stripe's customers, which come first, to those of each row that follows."""
    offsets = np.cumsum([0] + ks[:-1])

    def result(ids: list, sums: np.ndarray) -> pa.RecordBatch:
        bounds = np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.ListArray.from_arrays(pa.array(bounds), pa.array(sums.ravel()))], ["customer_id", "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripe, ids, parts, own, sums = None, [], [], None, None
        for batch in batches:
            for i in range(batch.num_rows):
                now, names, x, labels = (batch.column(c)[i] for c in ("stripe", "ids", "x", "labels"))
                x = np.frombuffer(x.as_buffer(), dtype=np.float64).reshape(-1, width)
                if now.as_py() != stripe:
                    if sums is not None:
                        yield result(ids, sums)
                    stripe, ids, parts, own, sums = now.as_py(), [], [], None, None
                if not labels.is_valid:
                    ids.append(names.values)
                    parts.append(x)
                    continue
                if not parts:
                    continue  # no target fell into this stripe
                if own is None:
                    own = np.vstack(parts)
                    # One product of these and the row's columns gives the squared distances.
                    own, sums = np.column_stack([-2.0 * own, np.ones(len(own)), (own * own).sum(axis=1)]), np.zeros((len(own), sum(ks)))
                # Most rows have few combinations of labels, so distances are first summed for each of these.
                of, which = np.unique(np.frombuffer(labels.as_buffer(), dtype=np.int32).reshape(len(x), -1), axis=0, return_inverse=True)
                alike, member = np.zeros((len(x), len(of))), np.zeros((len(of), sum(ks)))
                alike[np.arange(len(x)), which.ravel()] = 1.0
                member[np.arange(len(of))[:, None], of + offsets] = 1.0
                other = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))]).T.copy()
                for first in range(0, len(own), IN_CACHE):
                    part = slice(first, first + IN_CACHE)
                    distance = own[part] @ other
                    # Rounding may leave a tiny negative square.
                    np.sqrt(np.abs(distance, out=distance), out=distance)
                    sums[part] += (distance @ alike) @ member
        if sums is not None:
            yield result(ids, sums)
    return run


def distance_sums(targets: DataFrame, sources: DataFrame, cols: list[str], label_cols: list[str],
                  ks: list[int], stripe_size: int = STRIPE) -> DataFrame:
    """Per target customer, summed Euclidean distances to the source customers
    of each cluster, for several clusterings at once.

    ``label_cols[i]`` holds labels 0..ks[i]-1.  Targets are divided into stripes
    of about ``stripe_size`` customers, one task each, and every stripe gets the
    packed sources: one row for 128 customers, which are read one after another.
    Returns (customer_id, sums) where sums concatenates, for each clustering,
    one sum per cluster.
    """
    left, right = written(_packed(targets, cols, label_cols)), written(_packed(sources.sortWithinPartitions(*label_cols), cols, label_cols))
    n = left.agg(F.sum(F.size("ids"))).first()[0] or 0
    stripes = max(1, math.ceil(n / stripe_size), min(math.ceil(n / PACKED), left.sparkSession.sparkContext.defaultParallelism))
    rows = left.select(F.pmod(F.xxhash64("ids"), F.lit(stripes)).cast("int").alias("stripe"), "ids", "x", F.lit(None).cast("binary").alias("labels")).union(
        right.select(F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))), F.lit(None).cast("array<string>"), "x", "labels"))
    return (rows.repartitionById(stripes, "stripe").sortWithinPartitions("stripe", F.col("labels").isNotNull())
            .mapInArrow(_stripe_sums(len(cols), list(ks)), "customer_id string, sums array<double>"))


def silhouettes(scaled: DataFrame, labels: DataFrame, ks: list[int], label_cols: list[str],
                cols: list[str] = FEATURE_COLUMNS, sample: DataFrame | None = None,
                stripe_size: int = STRIPE) -> DataFrame:
    """Silhouette of every customer (or of a sample of targets) under each
    clustering, with plain Euclidean distance.

    a = mean distance to the other members of the own cluster, b = smallest
    mean distance to another cluster; silhouette = (b - a) / max(a, b), and 0
    for a one-member cluster or a = b = 0.  Returns (customer_id, k, cluster,
    a, b, silhouette).
    """
    points = scaled.join(labels, "customer_id")
    targets = points if sample is None else points.join(sample, "customer_id", "left_semi")
    sums = distance_sums(targets, points, cols, label_cols, ks, stripe_size)
    # Cluster sizes of every clustering in one aggregate (sum(k) numbers).
    size_row = points.agg(*[F.count_if(F.col(lc) == j).alias(f"{lc}_{j}")
                            for lc, k in zip(label_cols, ks) for j in range(k)]).first()
    sizes = {k: [int(size_row[f"{lc}_{j}"]) for j in range(k)] for lc, k in zip(label_cols, ks)}
    offsets = np.cumsum([0] + ks[:-1]).tolist()
    joined = sums.join(targets.select("customer_id", *label_cols), "customer_id")
    per_k = []
    for lc, k, off in zip(label_cols, ks, offsets):
        size_arr = F.array(*[F.lit(float(s)) for s in sizes[k]])
        own = F.col(lc)
        own_size = F.element_at(size_arr, own + 1)
        a = F.when(own_size > 1, F.element_at(F.col("sums"), own + off + 1) / (own_size - 1)).otherwise(F.lit(0.0))
        others = F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                        lambda j: F.when((j != own) & (F.element_at(size_arr, j + 1) > 0),
                                         F.element_at(F.col("sums"), j + off + 1) / F.element_at(size_arr, j + 1))),
            lambda v: v.isNotNull())
        b = F.array_min(others)
        per_k.append(F.struct(F.lit(k).alias("k"), own.alias("cluster"), a.alias("a"), b.alias("b"),
                              own_size.alias("own_size")))
    # One pass over the distance sums yields the rows of every clustering.
    scored = joined.select("customer_id", F.explode(F.array(*per_k)).alias("s")).select("customer_id", "s.*")
    denom = F.greatest("a", "b")
    value = (F.when((F.col("own_size") <= 1) | (denom == 0) | F.col("b").isNull(), F.lit(0.0))
             .otherwise((F.col("b") - F.col("a")) / denom))
    return scored.select("customer_id", "k", F.col("cluster").cast("int").alias("cluster"),
                         "a", "b", value.alias("silhouette"))


def fit_each(scaled: DataFrame, ks: list[int], seed: int = 42, cols: list[str] = FEATURE_COLUMNS,
             parallelism: int | None = None) -> tuple[DataFrame, dict[int, list[list[float]]]]:
    """Cluster for every k.

    Returns (labels, centres): labels has customer_id and one ``cluster_<k>`` column per k.

    The fits for the different k are independent chains of small jobs, so
    up to ``parallelism`` of them (default: all) are submitted at once from
    driver threads, as MLlib's model tuning does; the scheduler interleaves
    their tasks.  Each fit is seeded, so the result does not depend on it.
    """
    fit = inheritable_thread_target(scaled.sparkSession)(lambda k: kmeans(scaled, k, cols, seed)[1])
    with ThreadPoolExecutor(max_workers=max(1, parallelism or len(ks))) as pool:
        centres = dict(zip(ks, pool.map(fit, ks)))
    return scaled.select("customer_id", *[nearest(cols, centres[k]).alias(f"cluster_{k}") for k in ks]).persist(), centres


def mean_silhouettes(scaled: DataFrame, labels: DataFrame, ks: list[int], label_cols: list[str],
                     cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Mean silhouette of each clustering: (k, silhouette), all from one pass over the customer pairs."""
    return silhouettes(scaled, labels, ks, label_cols, cols).groupBy("k").agg(F.avg("silhouette").alias("silhouette"))


def sweep_scores(scaled: DataFrame, labels: DataFrame, ks: list[int], cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Score the clusterings of ``fit_each``: (k, silhouette, is_best), the best
    being the highest mean silhouette and the smallest k on a tie."""
    best = Window.orderBy(F.desc("silhouette"), F.asc("k"))
    scores = mean_silhouettes(scaled, labels, ks, [f"cluster_{k}" for k in ks], cols)
    return scores.withColumn("is_best", F.row_number().over(best) == 1).select("k", "silhouette", "is_best")


def kmeans_sweep(scaled: DataFrame, ks: tuple[int, ...] = (3, 4, 5, 6, 7), seed: int = 42,
                 cols: list[str] = FEATURE_COLUMNS, parallelism: int | None = None,
                 ) -> tuple[DataFrame, DataFrame, dict[int, list[list[float]]]]:
    """Cluster for every k and score each clustering by mean silhouette.

    Returns (scores, labels, centres), as from ``sweep_scores`` and ``fit_each``.
    """
    labels, centres = fit_each(scaled, list(ks), seed, cols, parallelism)
    return sweep_scores(scaled, labels, list(ks), cols), labels, centres


def hashed_sample(df: DataFrame, m: int, seed: int) -> DataFrame:
    """Exactly m customer ids, uniformly chosen: the m smallest values of a
    seeded hash (a distributed top-m; no id list reaches the driver)."""
    return df.select("customer_id").orderBy(F.xxhash64("customer_id", F.lit(seed))).limit(m)


def silhouette_estimate(scaled: DataFrame, labels: DataFrame, k: int, sample_size: int = 10_000,
                        seed: int = 42, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Mean silhouette of a uniform random sample of customers, each scored
    exactly against all customers: O(m * n) distances instead of O(n^2)."""
    n = scaled.count()
    if n <= sample_size:
        sample = None
        m = n
    else:
        sample = hashed_sample(scaled, sample_size, seed)
        m = sample_size
    sil = silhouettes(scaled, labels.select("customer_id", F.col("cluster").alias("label")), [k], ["label"],
                      cols, sample)
    return sil.agg(F.avg("silhouette").alias("silhouette_estimate")).select(
        F.lit(k).alias("k"), F.lit(m).cast("long").alias("sample_size"), "silhouette_estimate")


# -- PCA ----------------------------------------------------------------------

def pca(scaled: DataFrame, k: int = 3, cols: list[str] = FEATURE_COLUMNS,
        covariance: np.ndarray | None = None) -> tuple[DataFrame, DataFrame]:
    """First k principal-component scores per customer and the explained
    variance table.

    Components are unit eigenvectors of the covariance of the standardised
    features, each signed so that its largest-magnitude loading is positive.
    The covariance comes from one aggregate over the customers, unless it is
    known from their moments.  Scores are dot products written as column
    expressions, so the projection stays in generated code.  Without customers
    both results are empty.
    """
    if covariance is None:
        found = moments(scaled, cols)
        covariance = found.covariance if found.n else np.empty((0, 0))
    values, loadings = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:k]
    total, values, loadings = max(values.sum(), 0.0), np.maximum(values[order], 0.0), loadings[:, order]
    for column in loadings.T:
        if column[np.argmax(np.abs(column))] < 0:
            column *= -1
    ratios = values / total if total else values
    variance = scaled.sparkSession.createDataFrame(
        [(j, float(ratio), float(running)) for j, (ratio, running) in enumerate(zip(ratios, np.cumsum(ratios)), 1)],
        "component int, variance_ratio double, cumulative_ratio double")
    weights = loadings.T if len(loadings) else np.zeros((k, len(cols)))
    return scaled.select("customer_id", *[_dot(cols, w).alias(f"pc{j}") for j, w in enumerate(weights, 1)]), variance


def _dot(cols: list[str], weights) -> Column:
    total = None
    for c, w in zip(cols, weights):
        term = F.col(c) * F.lit(float(w))
        total = term if total is None else total + term
    return total
