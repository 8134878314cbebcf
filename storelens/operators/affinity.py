"""What is bought or rented together: item pairs in common groups, and film recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.positions import with_position

GROUP_ROWS = 500     # items of one group that meet all others in one task


def pairs_in_common(held: DataFrame, group: str, item: str, group_rows: int = GROUP_ROWS) -> DataFrame:
    """How many groups hold both items, for each pair that some group holds.

    ``held`` has distinct (group, item) rows.  The pairs are counted where they arise, before
    anything is shuffled.  A group with more than ``group_rows`` items is cut into that many
    parts as needed: each part meets the whole group in a task of its own.
    """
    parts = F.ceil(F.col("items") / group_rows).cast("int")
    large = held.groupBy(group).agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > group_rows) \
        .select(group, parts.alias("parts"))
    rows = held.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = rows.select(group, F.col(item).alias("item_a"), F.pmod(F.xxhash64(item), F.col("parts")).cast("int").alias("part"))
    right = rows.select(group, F.col(item).alias("item_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (left.join(right, [group, "part"]).where("item_a < item_b")
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with support, confidence and lift.

    An order holds a product once, however many lines name it.  Lines without an order or a
    product are left out.
    """
    held = lines.select("order_id", "product_id").dropna().distinct()
    orders = held.agg(F.count_distinct("order_id")).scalar()
    holding = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    both = (pairs_in_common(held, "order_id", "product_id").withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
            .join(holding.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(holding.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b"))
    together = F.col("together")
    return both.select(
        "product_a", "product_b", together.alias("orders_together"), (together / orders).alias("support"),
        (together / F.col("n_a")).alias("confidence_a_b"), (together / F.col("n_b")).alias("confidence_b_a"),
        (together / F.col("n_a") / (F.col("n_b") / orders)).alias("lift"))


def known_films(renters: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct (customer_id, film_id): the films that each renter has rented at least once."""
    return (rentals.select("customer_id", "inventory_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .select("customer_id", "film_id").distinct()
            .join(films.select("film_id"), "film_id", "left_semi")
            .join(renters.select("customer_id"), "customer_id", "left_semi"))


def film_relatives(known: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` films most similar to each film, as (film_id, relative).

    Similarity is the share of renters who know both among those who know either; ties go to
    the lower film_id.
    """
    renters = known.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (pairs_in_common(known, "customer_id", "film_id")
             .join(renters.select(F.col("film_id").alias("item_a"), F.col("n").alias("n_a")), "item_a")
             .join(renters.select(F.col("film_id").alias("item_b"), F.col("n").alias("n_b")), "item_b")
             .select("item_a", "item_b", (F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))).alias("alike")))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("item_a").alias("film_id"), F.col("item_b").alias("relative"), "alike"),
        F.struct(F.col("item_b").alias("film_id"), F.col("item_a").alias("relative"), "alike"))))
    order = Window.partitionBy("film_id").orderBy(F.desc("alike"), F.asc("relative"))
    return both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("film_id", "relative")


def film_recommendations(known: DataFrame, relatives: DataFrame, films: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` films for each renter that they don't know but whose relatives they do.

    A film's score is the number of known films that have it among their relatives.  Ties go
    to the film known by more renters, then to the lower film_id.  Scores and known films meet
    in one aggregation, so known films are dropped without a further join.
    """
    renters = known.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"))
    votes = known.join(relatives, "film_id").select("customer_id", F.col("relative").alias("film_id"), F.lit(False).alias("known"))
    scored = (votes.unionByName(known.withColumn("known", F.lit(True)))
              .groupBy("customer_id", "film_id").agg(F.max("known").alias("known"), F.count(F.lit(1)).alias("score"))
              .where("NOT known").join(renters, "film_id"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.desc("renters"), F.asc("film_id"))
    return (scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
            .join(films.select("film_id", "title"), "film_id")
            .select("customer_id", "position", "film_id", "title", "score"))


def hide_latest_film(renters: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Films that each renter knows, with ``hidden`` set on the one they came to know last.

    Only renters who know two films or more have one; ties go to the higher film_id.
    """
    first = (rentals.select("customer_id", "inventory_id", "rental_date")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id")
             .groupBy("customer_id", "film_id").agg(F.min("rental_date").alias("first"))
             .join(films.select("film_id"), "film_id", "left_semi")
             .join(renters.select("customer_id"), "customer_id", "left_semi"))
    latest = (first.groupBy("customer_id").agg(F.max(F.struct("first", "film_id")).alias("last"), F.count(F.lit(1)).alias("films"))
              .where("films > 1").select("customer_id", F.col("last.film_id").alias("film_id"), F.lit(True).alias("hidden")))
    return first.drop("first").join(latest, ["customer_id", "film_id"], "left").withColumn("hidden", F.coalesce("hidden", F.lit(False)))


def popular_places(hidden: DataFrame, known: DataFrame) -> DataFrame:
    """Place of each renter's hidden film among the films they don't know, most popular first.

    A film's place for a renter is its place among all films less the films before it that
    the renter knows, so no list of films is built for anyone.
    """
    renters = known.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"))
    ranked = with_position(renters, [F.desc("renters"), F.asc("film_id")], "rank").select("film_id", "rank")
    aims = hidden.join(ranked, "film_id").select("customer_id", F.col("rank").alias("aim"))
    before = (known.join(ranked, "film_id").join(aims, "customer_id").where("rank < aim")
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("before")))
    return aims.join(before, "customer_id", "left").select(
        "customer_id", (F.col("aim") - F.coalesce("before", F.lit(0))).alias("position"))


def recommendation_check(marked: DataFrame, films: DataFrame, lengths: Sequence[int] = (1, 5, 10)) -> DataFrame:
    """How often a hidden film is among the first films offered: similar ones against popular ones."""
    hidden, known = marked.where("hidden").drop("hidden"), marked.where("NOT hidden").drop("hidden")
    similar = film_recommendations(known, film_relatives(known), films, max(lengths)).join(hidden, ["customer_id", "film_id"], "left_semi")
    places = (similar.select(F.lit("similar").alias("method"), "position")
              .unionByName(popular_places(hidden, known).select(F.lit("popular").alias("method"), "position")))
    found = places.groupBy("method").agg(*[F.count_if(F.col("position") <= n).alias(f"within_{n}") for n in lengths])
    methods = hidden.agg(F.count(F.lit(1)).alias("renters")).withColumn("method", F.explode(F.array(F.lit("similar"), F.lit("popular"))))
    rows = F.inline(F.array(*[F.struct(F.lit(n).alias("list_length"), F.coalesce(f"within_{n}", F.lit(0)).alias("hits")) for n in lengths]))
    return (methods.join(found, "method", "left").select("method", "renters", rows)
            .select("method", "list_length", "renters", "hits", F.try_divide(F.col("hits").cast("double"), F.col("renters").cast("double")).alias("hit_rate")))
