"""k-means segmentation with MLlib, made reproducible and checkable.

Equal points are grouped first and weigh as much as there are of them, so features
that take few values (ages, scores) stay small input at any table size.  MLlib fits the
model (its k-means|| start is the distributed form of k-means++).  The result is then settled by plain Lloyd steps written as column expressions:
centroids are sorted (lexicographically by feature) and numbered from 0, each point
goes to its nearest centroid (ties to the lower number) and each centroid becomes
its members' mean, until nothing moves.  So every returned labelling satisfies
"nearest centroid" and "centroid = mean of members" exactly.  Features are not scaled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import write_once


def complete(features: list[str]) -> Column:
    """True when none of the features is NULL."""
    expr = F.lit(True)
    for f in features:
        expr = expr & F.col(f).isNotNull()
    return expr


def _sq_dist(features: list[str], center: list[float]) -> Column:
    expr = None
    for f, c in zip(features, center):
        d = F.col(f).cast("double") - F.lit(float(c))
        expr = d * d if expr is None else expr + d * d
    return expr


def assign(df: DataFrame, features: list[str], centers: list[list[float]],
           name: str = "cluster") -> DataFrame:
    """Nearest centroid per row, ties to the lower index, as one array_min expression."""
    cands = F.array(*[F.struct(_sq_dist(features, c).alias("d"), F.lit(j).alias("j"))
                      for j, c in enumerate(centers)])
    best = F.array_min(cands)
    return df.withColumn("_best", best).withColumn(name, F.col("_best.j").cast("int")) \
        .withColumn("_d2", F.col("_best.d")).drop("_best")


def weigh(points: DataFrame, features: list[str]) -> DataFrame:
    """Distinct complete points as doubles with their number of rows, written once."""
    return write_once(points.filter(complete(features)).groupBy(*[F.col(f).cast("double").alias(f) for f in features])
                      .agg(F.count(F.lit(1)).cast("double").alias("weight")), "kmeans-points")


def _member_means(labelled: DataFrame, features: list[str], k: int) -> list[list[float] | None]:
    """Weighted mean of each cluster's members (None without members), in one pass without
    a shuffle: k x d conditional sums, so each Lloyd step is a single-stage job."""
    aggs = []
    for j in range(k):
        weight = F.when(F.col("cluster") == j, F.col("weight"))
        aggs += [F.sum(weight).alias(f"n{j}")] + [F.sum(weight * F.col(f)).alias(f"s{j}_{i}") for i, f in enumerate(features)]
    row = labelled.agg(*aggs).first()
    return [[row[f"s{j}_{i}"] / row[f"n{j}"] for i in range(len(features))] if row[f"n{j}"] else None for j in range(k)]


SETTLE_TOLERANCE = 1e-9  # relative movement below which a centroid has settled


def _moved(old: list[list[float]], new: list[list[float]]) -> bool:
    return any(abs(a - b) > SETTLE_TOLERANCE * (1.0 + abs(a)) for co, cn in zip(old, new) for a, b in zip(co, cn))


def _filled(weighted: DataFrame, features: list[str], centers: list[list[float]], k: int) -> list[list[float]]:
    """Add the point farthest from all centers until there are k."""
    while len(centers) < k:
        far = assign(weighted, features, centers).orderBy(F.desc("_d2"), *features).first()
        centers = [*centers, [far[f] for f in features]]
    return sorted(centers)


def settle(weighted: DataFrame, features: list[str], centers: list[list[float]], k: int) -> list[list[float]]:
    """Lloyd steps until assignments and means agree: exactly k sorted centers.

    A center without members moves to the point farthest from the others, so with at
    least k distinct points no cluster stays empty.  Every step lowers the sum of
    squares, so the steps end.  Means are sums of doubles, whose last bits depend on the
    order partial sums are merged in; a relative 1e-9 counts as no movement."""
    centers = _filled(weighted, features, [list(c) for c in sorted({tuple(map(float, c)) for c in centers})], k)
    while True:
        means = _member_means(assign(weighted, features, centers), features, k)
        new = _filled(weighted, features, sorted(m for m in means if m is not None), k)
        if not _moved(centers, new):
            return new
        centers = new


def fit_weighted(weighted: DataFrame, features: list[str], k: int, seed: int = 42, max_iter: int = 500,
                 starts: int = 1) -> tuple[list[list[float]], float]:
    """Centers and within-cluster sum of squares of the best of ``starts`` settled fits,
    with seeds seed, seed + 1, ...; among equal costs the earliest start wins."""
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(weighted)

    def start(s: int) -> tuple[float, int, list[list[float]]]:
        centers = [[0.0] * len(features)]
        if k > 1:
            model = KMeans(k=k, seed=seed + s, maxIter=max_iter, initMode="k-means||", featuresCol="_features",
                           weightCol="weight").fit(vec)
            centers = [list(map(float, c)) for c in model.clusterCenters()]
        centers = settle(weighted, features, centers, k)
        cost = assign(weighted, features, centers).agg(F.sum(F.col("_d2") * F.col("weight"))).first()[0]
        return float(cost or 0.0), s, centers

    with ThreadPoolExecutor(max_workers=4) as pool:
        cost, _, centers = min(pool.map(start, range(starts if k > 1 else 1)))
    return centers, cost


def fit_kmeans(points: DataFrame, features: list[str], k: int, seed: int = 42,
               max_iter: int = 500, starts: int = 1):
    """Fit k-means and settle it: (labelled rows, centers, within-cluster sum of squares).

    There are exactly min(k, distinct points) clusters.  Rows with a NULL feature are left
    out.  The labelled rows are a plain projection of ``points``; nothing stays cached.
    """
    weighted = weigh(points, features).persist()
    try:
        k = max(1, min(k, weighted.count()))
        centers, cost = ([[0.0] * len(features)], 0.0) if weighted.isEmpty() else fit_weighted(
            weighted, features, k, seed, max_iter, starts)
    finally:
        weighted.unpersist()
    return assign(points.filter(complete(features)), features, centers), centers, cost


def with_centroids(labelled: DataFrame, features: list[str], centers: list[list[float]],
                   prefix: str = "centroid_") -> DataFrame:
    """Add each row's centroid coordinates (k small literals, no join)."""
    out = labelled
    for i, f in enumerate(features):
        expr = None
        for j, c in enumerate(centers):
            cond = F.col("cluster") == F.lit(j)
            expr = F.when(cond, F.lit(c[i])) if expr is None else expr.when(cond, F.lit(c[i]))
        out = out.withColumn(f"{prefix}{f}", expr)
    return out


def centroid_table(spark, features: list[str], centers: list[list[float]]) -> DataFrame:
    rows = [(j, *[float(v) for v in c]) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, ["cluster", *features])


def elbow(points: DataFrame, features: list[str], ks=range(1, 11), seed: int = 42,
          max_iter: int = 500, parallel: int = 4) -> list[tuple[int, float]]:
    """(k, wcss) for each k; 0 once k reaches the number of distinct points.

    The fits for different k are independent Spark jobs and run concurrently from a
    few driver threads over the same distinct points.
    """
    weighted = weigh(points, features).persist()
    try:
        n_distinct = weighted.count()

        def one(k: int) -> tuple[int, float]:
            return k, 0.0 if k >= n_distinct else fit_weighted(weighted, features, k, seed, max_iter)[1]

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return list(pool.map(one, list(ks)))
    finally:
        weighted.unpersist()
