"""Renters and rentals: audiences of a film or category, behaviour features, searches.

The film, category and inventory tables are fixed catalogues, while renters and
rentals grow; rentals are aggregated to one row per renter (or per renter and title)
before they meet the renter table, so the large side never fans out in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.text import blind_equals, contains_literal, full_name


def renters_named(renters: DataFrame) -> DataFrame:
    return renters.select("customer_id", full_name().alias("customer_name"), "email")


def customer_features(renters: DataFrame, rentals: DataFrame, inventory: DataFrame,
                      films: DataFrame) -> DataFrame:
    """Per renter: total_rentals, unique_films, avg_rental_rate, repeat_ratio.

    A rental reaches a film through its inventory copy.  avg_rental_rate averages the
    film's rate over rentals that reach a film (a film rented three times counts three
    times).  Renters who never rented, and ratios over zero films, give 0.
    """
    reached = (rentals.select("customer_id", "inventory_id")
               .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
               .join(films.select("film_id", F.col("rental_rate").alias("rate"),
                                  F.lit(True).alias("_film")), "film_id", "left"))
    per_renter = reached.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.count_distinct(F.when(F.col("_film"), F.col("film_id"))).alias("unique_films"),
        F.avg(F.col("rate").cast("double")).alias("avg_rental_rate"))
    out = renters.select("customer_id", full_name().alias("customer_name")) \
        .join(per_renter, "customer_id", "left")
    total = F.coalesce(F.col("total_rentals"), F.lit(0)).cast("long")
    unique = F.coalesce(F.col("unique_films"), F.lit(0)).cast("long")
    return out.select(
        "customer_id", "customer_name",
        total.alias("total_rentals"), unique.alias("unique_films"),
        F.coalesce(F.col("avg_rental_rate"), F.lit(0.0)).alias("avg_rental_rate"),
        F.coalesce(F.try_divide(total.cast("double"), unique.cast("double")),
                   F.lit(0.0)).alias("repeat_ratio"))


FEATURES = ["total_rentals", "unique_films", "avg_rental_rate", "repeat_ratio"]


def customers_by_film(films: DataFrame, inventory: DataFrame, rentals: DataFrame,
                      renters: DataFrame, title: str) -> DataFrame:
    """Renters of the films whose title equals ``title`` ignoring case and accents.

    One row per (stored title, renter) with how many matching rentals they made.
    """
    matching = films.filter(blind_equals("title", title)).select("film_id", F.col("title").alias("film_title"))
    copies = inventory.select("inventory_id", "film_id").join(matching, "film_id")
    per_renter = (rentals.select("inventory_id", "customer_id")
                  .join(copies, "inventory_id")
                  .groupBy("film_title", "customer_id")
                  .agg(F.count(F.lit(1)).alias("times_rented")))
    return (per_renter.join(renters_named(renters), "customer_id")
            .select("film_title", "customer_id", "customer_name", "email", "times_rented"))


def customers_by_category(film_categories: DataFrame, inventory: DataFrame, rentals: DataFrame,
                          renters: DataFrame, category: str = "Action") -> DataFrame:
    """Distinct renters who rented a film of a category matched ignoring case and accents."""
    films = (film_categories.filter(blind_equals("category_name", category))
             .select("category_name", "film_id").distinct())
    copies = inventory.select("inventory_id", "film_id").join(films, "film_id") \
        .select("inventory_id", "category_name")
    audience = (rentals.select("inventory_id", "customer_id")
                .join(copies, "inventory_id")
                .select("category_name", "customer_id").distinct())
    return (audience.join(renters_named(renters), "customer_id")
            .select("category_name", "customer_id", "customer_name", "email"))


def rentals_per_customer(renters: DataFrame, rentals: DataFrame) -> DataFrame:
    """Rentals per renter who rented at least once, highest first, ties by id."""
    counts = rentals.groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_total"))
    return (counts.join(renters.select("customer_id", full_name().alias("name")), "customer_id")
            .select("customer_id", "name", "number_of_total")
            .orderBy(F.desc("number_of_total"), F.asc("customer_id")))


def search_renters(named: DataFrame, term: str | None, name_col: str = "customer_name",
                   id_col: str = "customer_id") -> DataFrame:
    """Rows whose lower-cased name contains the lower-cased term as plain text, or whose
    id written in decimal contains it.  A blank term keeps every row."""
    t = (term or "").strip()
    if not t:
        return named
    by_name = F.coalesce(contains_literal(F.lower(F.col(name_col)), t.lower()), F.lit(False))
    by_id = contains_literal(F.col(id_col).cast("string"), t)
    return named.filter(by_name | by_id)


def search_customers(renters: DataFrame, term: str | None) -> DataFrame:
    named = renters.select("customer_id", full_name().alias("customer_name"))
    return search_renters(named, term)


def match_records(probes: DataFrame, renters: DataFrame) -> DataFrame:
    """For each (probe_id, email, store_id) probe, the lowest renter id with that email
    (case ignored, spaces kept) and store, and whether any matched.

    Renters are first reduced to one row per (email, store) key, so a probe meets at
    most one partner and a popular address cannot multiply rows.
    """
    keyed = (renters.filter(F.col("email").isNotNull())
             .groupBy(F.lower("email").alias("_email"), F.col("store_id").alias("_store"))
             .agg(F.min("customer_id").alias("customer_id")))
    joined = probes.join(keyed, (F.lower(probes["email"]) == keyed["_email"])
                         & (probes["store_id"] == keyed["_store"]), "left")
    return joined.select("probe_id", "customer_id", F.col("customer_id").isNotNull().alias("matched"))


def cluster_summary(labelled: DataFrame, features=tuple(FEATURES)) -> DataFrame:
    """Per cluster: members and the mean of each feature, two places, halves to even."""
    aggs = [F.count(F.lit(1)).alias("customers")] + \
        [F.bround(F.avg(F.col(f).cast("double")), 2).alias(f) for f in features]
    return labelled.groupBy("cluster").agg(*aggs).orderBy("cluster")


def top_per_cluster(labelled: DataFrame, limit: int | None = None) -> DataFrame:
    """Members of each cluster by total_rentals, then unique_films (both descending),
    then customer_id; positions from 1, kept up to ``limit`` when given.

    With a limit Spark plans a per-partition group limit before the shuffle; without
    one, positions come from range partitioning so that a large cluster is spread over
    many tasks.
    """
    cols = ["cluster", "customer_id", "customer_name", "total_rentals", "unique_films",
            "repeat_ratio"]
    order = [F.desc("total_rentals"), F.desc("unique_films"), F.asc("customer_id")]
    if limit is not None:
        w = Window.partitionBy("cluster").orderBy(*order)
        ranked = labelled.select(*cols, F.row_number().over(w).alias("position")) \
            .filter(F.col("position") <= limit)
    else:
        from storelens.operators.positions import with_position
        ranked = with_position(labelled.select(*cols), order, group_by=["cluster"])
    return ranked.select(F.col("cluster").cast("int"), F.col("position").cast("int"),
                         "customer_id", "customer_name", "total_rentals", "unique_films",
                         "repeat_ratio")


def search_cluster_summary(labelled: DataFrame, search: str | None) -> DataFrame:
    """Keep clustered renters matching ``search``, then per cluster: customers,
    avg_rentals and avg_unique (two places, halves to even)."""
    kept = search_renters(labelled, search)
    return (kept.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.bround(F.avg(F.col("total_rentals").cast("double")), 2).alias("avg_rentals"),
        F.bround(F.avg(F.col("unique_films").cast("double")), 2).alias("avg_unique"))
        .orderBy("cluster"))
