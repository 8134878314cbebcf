"""Shopper jobs: score joins, distributions and spending segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import profiling
from storelens.operators import shoppers as SH
from storelens.operators.segmentation import elbow, fit_kmeans, with_centroids
from storelens.session import new_run_dir
from storelens.sources.tables import read_table

SCORE_FEATURES = ["age", "annual_income", "spending_score"]
FEATURE_SETS = {
    "age,spending_score": ["age", "spending_score"],
    "annual_income,spending_score": ["annual_income", "spending_score"],
    "age,annual_income,spending_score": ["age", "annual_income", "spending_score"],
}


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.score_points(read_table(spark, data_dir, "shopper"), read_table(spark, data_dir, "spend_score"))


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching (shopper, spending score) pair on customer_id."""
    return SH.customer_scores(read_table(spark, data_dir, "shopper"), read_table(spark, data_dir, "spend_score"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the spending score table."""
    return SH.distinct_rows(read_table(spark, data_dir, "spend_score")
                            .select("customer_id", "annual_income", "spending_score"))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-bin density histograms of age, income and score over the distinct score points."""
    return profiling.histogram(_points(spark, data_dir), SCORE_FEATURES)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel densities of age, income and score over the distinct score points."""
    return profiling.density_curve(_points(spark, data_dir), SCORE_FEATURES)


def segment_points(spark: SparkSession, data_dir: str, features: list[str], k: int,
                   out_dir: str | None = None) -> DataFrame:
    """k-means on the distinct score points over ``features``; one row per point with
    its cluster and centroid.  Points, centroids and the per-cluster member lists are
    written when ``out_dir`` is given."""
    labelled, centers, _ = fit_kmeans(_points(spark, data_dir), features, k)
    out = with_centroids(labelled, features, centers).select(
        *SH.SCORE_POINT, "cluster", *[f"centroid_{f}" for f in features])
    if out_dir:
        out.write.mode("overwrite").parquet(f"{out_dir}/points")
        cents = spark.createDataFrame([(j, *c) for j, c in enumerate(centers)],
                                      ["cluster", *features])
        cents.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/centroids")
        out.write.mode("overwrite").partitionBy("cluster").parquet(f"{out_dir}/members")
        return spark.read.parquet(f"{out_dir}/points")
    return out


def spending_segmentation(spark: SparkSession, data_dir: str, k: int = 4,
                          out_dir: str | None = None) -> DataFrame:
    """Four k-means segments on age and spending score; points, centroids and members written."""
    out = out_dir or new_run_dir(spark, "spending_segmentation")
    return segment_points(spark, data_dir, ["age", "spending_score"], k, out)


def segment_income_score(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five k-means segments on income and spending score."""
    return segment_points(spark, data_dir, ["annual_income", "spending_score"], k)


def segment_age_income_score(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Six k-means segments on age, income and spending score."""
    return segment_points(spark, data_dir, SCORE_FEATURES, k)


def kmeans_elbow(spark: SparkSession, data_dir: str, ks=range(1, 11)) -> DataFrame:
    """wcss for k = 1..10 on each feature set; the points are cached once per set."""
    from concurrent.futures import ThreadPoolExecutor

    pts = _points(spark, data_dir).persist()
    try:
        with ThreadPoolExecutor(max_workers=len(FEATURE_SETS)) as pool:
            curves = list(pool.map(lambda fs: elbow(pts, FEATURE_SETS[fs], ks), FEATURE_SETS))
    finally:
        pts.unpersist()
    rows = [(name, k, w) for name, curve in zip(FEATURE_SETS, curves) for k, w in curve]
    return spark.createDataFrame(rows, "feature_set string, k int, wcss double")


def cluster_members(spark: SparkSession, data_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Refit k-means on every customer_scores pair (repeats weigh each time) and list
    members by cluster, then id; members are written one folder per cluster."""
    out = out_dir or new_run_dir(spark, "cluster_members")
    pairs = customer_scores(spark, data_dir)
    labelled, _, _ = fit_kmeans(pairs, SCORE_FEATURES, k)
    members = labelled.select("id", "customer_id", "name", "gender", "age", "annual_income",
                              "spending_score", "cluster")
    members.write.mode("overwrite").partitionBy("cluster").parquet(f"{out}/members")
    return (spark.read.parquet(f"{out}/members")
            .select("id", "customer_id", "name", "gender", "age", "annual_income", "spending_score",
                    F.col("cluster").cast("int"))
            .orderBy("cluster", "id"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

CUSTOMER_SCORES_SQL = (
    "SELECT s.id, s.customer_id, s.name, s.gender, s.age, p.annual_income, p.spending_score "
    "FROM shopper s JOIN spend_score p ON p.customer_id = s.customer_id")
DISTINCT_ROWS_SQL = "SELECT DISTINCT customer_id, annual_income, spending_score FROM spend_score"
