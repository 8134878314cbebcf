"""Rental jobs: audiences, behaviour features, searches and behaviour segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import full_name, id_text, normalize_email
from storelens.operators import affinity as AF
from storelens.operators import rentals as R
from storelens.operators import returns as RF
from storelens.operators.segmentation import fit_kmeans
from storelens.operators.stock import film_stock_peak as _stock_peak
from storelens.session import new_run_dir, write_once
from storelens.sources.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_features(read_table(spark, data_dir, "renter"), read_table(spark, data_dir, "rental"),
                               read_table(spark, data_dir, "inventory"), read_table(spark, data_dir, "film"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental behaviour per renter, with zeros for renters who never rented."""
    return _features(spark, data_dir)


def rentals_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per renter who rented at least once, highest first."""
    return R.rentals_per_customer(read_table(spark, data_dir, "renter"), read_table(spark, data_dir, "rental"))


def customers_by_film(spark: SparkSession, data_dir: str, title: str = "PHIA") -> DataFrame:
    """Renters of the films with a title (case and accents ignored), with rental counts."""
    return R.customers_by_film(read_table(spark, data_dir, "film"), read_table(spark, data_dir, "inventory"),
                               read_table(spark, data_dir, "rental"), read_table(spark, data_dir, "renter"),
                               title)


def customers_by_category(spark: SparkSession, data_dir: str, category: str = "Action") -> DataFrame:
    """Distinct renters of films in a category matched ignoring case and accents."""
    return R.customers_by_category(read_table(spark, data_dir, "film_category"),
                                   read_table(spark, data_dir, "inventory"),
                                   read_table(spark, data_dir, "rental"), read_table(spark, data_dir, "renter"),
                                   category)


def search_customers(spark: SparkSession, data_dir: str, term: str = "an") -> DataFrame:
    """Renters whose name or id contains a term as plain text, case ignored."""
    return R.search_customers(read_table(spark, data_dir, "renter"), term)


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each renter's first name, a space and last name (NULL if either is missing)."""
    return read_table(spark, data_dir, "renter").select("customer_id", full_name().alias("full_name"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed lower-case renter emails and ids as text, for matching."""
    return read_table(spark, data_dir, "renter").select(
        "customer_id", normalize_email("email").alias("email_norm"), id_text("customer_id").alias("id_text"))


def match_records(spark: SparkSession, probes: DataFrame, data_dir: str) -> DataFrame:
    return R.match_records(probes, read_table(spark, data_dir, "renter"))


def segment_renters(spark: SparkSession, data_dir: str, k: int = 4, starts: int = 10, seed: int = 42):
    """Renters with their behaviour cluster (best of ``starts`` k-means fits) and centers."""
    feats = _features(spark, data_dir)
    labelled, centers, _ = fit_kmeans(feats, R.FEATURES, k, seed=seed, starts=starts)
    cols = ["customer_id", "customer_name", *R.FEATURES, "cluster"]
    return labelled.select(*cols), centers


def rental_segmentation(spark: SparkSession, data_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Cluster every renter by behaviour; write renters, the per-cluster summary and the
    ranked members per cluster; return the renters with their cluster."""
    out = out_dir or new_run_dir(spark, "rental_segmentation")
    labelled, _ = segment_renters(spark, data_dir, k)
    labelled.write.mode("overwrite").parquet(f"{out}/renters")
    renters = spark.read.parquet(f"{out}/renters")
    R.cluster_summary(renters).write.mode("overwrite").parquet(f"{out}/summary")
    R.top_per_cluster(renters).write.mode("overwrite").partitionBy("cluster").parquet(f"{out}/members")
    return renters


def cluster_search_summary(spark: SparkSession, data_dir: str, search: str = "an", k: int = 4) -> DataFrame:
    """Cluster all renters first, then keep those matching ``search`` and summarise."""
    labelled, _ = segment_renters(spark, data_dir, k)
    return R.search_cluster_summary(labelled, search)


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten films for each renter, from the films most similar to those they know."""
    films = read_table(spark, data_dir, "film")
    known = write_once(AF.known_films(read_table(spark, data_dir, "renter"), read_table(spark, data_dir, "rental"),
                                      read_table(spark, data_dir, "inventory"), films), "known_films")
    return AF.film_recommendations(known, AF.film_relatives(known), films)


def film_recommendation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well film recommendations foretell the film each renter came to know last."""
    films = read_table(spark, data_dir, "film")
    marked = write_once(AF.hide_latest_film(read_table(spark, data_dir, "renter"), read_table(spark, data_dir, "rental"),
                                            read_table(spark, data_dir, "inventory"), films), "hidden_films")
    return AF.recommendation_check(marked, films)


def renter_return_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """How likely each renter is to rent again within 90 days of ``as_of``; saves the fitted model."""
    rentals = read_table(spark, data_dir, "rental")
    moment = RF.default_as_of(rentals) if as_of is None else F.lit(as_of)
    path = f"{model_dir or new_run_dir(spark, 'return_model')}/model"
    renters = read_table(spark, data_dir, "renter")
    RF.fit_return_model(renters, rentals, moment).write.parquet(path)
    return RF.score_returns(renters, rentals, spark.read.parquet(path), moment)


def film_stock_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most copies of each film out at once in each store, against the copies held."""
    return _stock_peak(read_table(spark, data_dir, "inventory"), read_table(spark, data_dir, "rental"),
                       read_table(spark, data_dir, "film"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

_NAME = "first_name || ' ' || last_name"
CUSTOMER_FEATURES_SQL = (
    f"SELECT r.customer_id, {_NAME} AS customer_name, "
    "CAST(COALESCE(a.total, 0) AS BIGINT) AS total_rentals, CAST(COALESCE(a.films, 0) AS BIGINT) AS unique_films, "
    "COALESCE(a.rate, 0.0) AS avg_rental_rate, "
    "CASE WHEN COALESCE(a.films, 0) = 0 THEN 0.0 ELSE a.total / a.films END AS repeat_ratio "
    "FROM renter r LEFT JOIN (SELECT x.customer_id, count(*) AS total, count(DISTINCT f.film_id) AS films, "
    "avg(CAST(f.rental_rate AS DOUBLE)) AS rate FROM rental x LEFT JOIN inventory i ON i.inventory_id = x.inventory_id "
    "LEFT JOIN film f ON f.film_id = i.film_id GROUP BY x.customer_id) a ON a.customer_id = r.customer_id")
RENTALS_PER_CUSTOMER_SQL = (
    f"SELECT r.customer_id, {_NAME} AS name, n.number_of_total FROM renter r JOIN "
    "(SELECT customer_id, count(*) AS number_of_total FROM rental GROUP BY customer_id) n "
    "ON n.customer_id = r.customer_id ORDER BY number_of_total DESC, customer_id")
CUSTOMERS_BY_FILM_SQL = (
    f"SELECT f.title AS film_title, r.customer_id, {_NAME} AS customer_name, r.email, count(*) AS times_rented "
    "FROM film f JOIN inventory i ON i.film_id = f.film_id JOIN rental x ON x.inventory_id = i.inventory_id "
    "JOIN renter r ON r.customer_id = x.customer_id "
    "WHERE lower(strip_accents(f.title)) = lower(strip_accents('PHIA')) "
    "GROUP BY f.title, r.customer_id, r.first_name, r.last_name, r.email")
CUSTOMERS_BY_CATEGORY_SQL = (
    f"SELECT DISTINCT c.category_name, r.customer_id, {_NAME} AS customer_name, r.email "
    "FROM film_category c JOIN inventory i ON i.film_id = c.film_id JOIN rental x ON x.inventory_id = i.inventory_id "
    "JOIN renter r ON r.customer_id = x.customer_id "
    "WHERE lower(strip_accents(c.category_name)) = lower(strip_accents('Action'))")
SEARCH_CUSTOMERS_SQL = (
    f"SELECT customer_id, {_NAME} AS customer_name FROM renter "
    f"WHERE COALESCE(contains(lower({_NAME}), 'an'), false) OR contains(CAST(customer_id AS VARCHAR), 'an')")
FULL_NAME_SQL = f"SELECT customer_id, {_NAME} AS full_name FROM renter"
NORMALIZE_TEXT_SQL = (
    r"SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, "
    "CAST(customer_id AS VARCHAR) AS id_text FROM renter")
FILM_RECOMMENDATIONS_SQL = """
WITH known AS (SELECT DISTINCT r.customer_id, f.film_id FROM rental r JOIN renter USING (customer_id)
               JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id),
     renters AS (SELECT film_id, count(*) AS n FROM known GROUP BY film_id),
     pairs AS (SELECT a.film_id, b.film_id AS relative, count(*) AS n FROM known a JOIN known b
               ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL),
     relatives AS (SELECT p.film_id, relative FROM pairs p JOIN renters a ON a.film_id = p.film_id JOIN renters b ON b.film_id = relative
                   QUALIFY row_number() OVER (PARTITION BY p.film_id ORDER BY p.n / (a.n + b.n - p.n) DESC, relative) <= 20),
     scored AS (SELECT k.customer_id, r.relative AS film_id, count(*) AS score FROM known k JOIN relatives r USING (film_id) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, n DESC, film_id) AS INTEGER) AS position,
       film_id, title, score
FROM scored JOIN renters USING (film_id) JOIN film USING (film_id) ANTI JOIN known USING (customer_id, film_id)
QUALIFY position <= 10"""
FILM_STOCK_PEAK_SQL = """
WITH valid AS (SELECT inventory_id, rental_date AS began, return_date FROM rental WHERE return_date IS NULL OR return_date > rental_date),
     spans AS (SELECT v.inventory_id, v.began, coalesce(v.return_date, (SELECT min(n.began) FROM valid n
               WHERE n.inventory_id = v.inventory_id AND n.began > v.began), TIMESTAMPTZ '9999-01-01') AS ended FROM valid v),
     moments AS (SELECT DISTINCT i.film_id, i.store_id, s.began AS moment FROM spans s JOIN inventory i USING (inventory_id)),
     levels AS (SELECT m.film_id, m.store_id, m.moment, count(DISTINCT s.inventory_id) AS n FROM moments m
                JOIN inventory i ON i.film_id = m.film_id AND i.store_id = m.store_id
                JOIN spans s ON s.inventory_id = i.inventory_id AND s.began <= m.moment AND m.moment < s.ended GROUP BY ALL),
     peaks AS (SELECT film_id, store_id, max(n) AS peak_out, arg_max(moment, row(n, -epoch_us(moment))) AS peak_from FROM levels GROUP BY ALL),
     held AS (SELECT film_id, store_id, count(DISTINCT inventory_id) AS copies, count(v.inventory_id) AS rentals
              FROM inventory LEFT JOIN valid v USING (inventory_id) GROUP BY ALL)
SELECT film_id, store_id, title, copies, rentals, coalesce(peak_out, 0) AS peak_out, peak_from
FROM held LEFT JOIN peaks USING (film_id, store_id) LEFT JOIN film USING (film_id)"""
