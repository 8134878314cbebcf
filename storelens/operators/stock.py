"""How many copies of a film are out at the same time.

Histories are cut into periods of ``PERIOD`` microseconds.  Ordered work runs within one period
of one copy or film, and a small row for each period carries the state across the cuts.  So a
copy or film with very many rentals is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 7 * 24 * 3600 * 1_000_000
FOR_GOOD = 2 ** 62


def _period(at: str) -> Column:
    return F.floor(F.col(at) / F.lit(PERIOD))


def times_out(rentals: DataFrame) -> DataFrame:
    """When each copy was out: (inventory_id, began, ended), in microseconds, not overlapping.

    ``rentals`` has (inventory_id, began, ended).  A rental without an end lasts until the
    copy's next later rental, or for good.
    """
    starts = rentals.groupBy("inventory_id", "began").agg(
        F.max("ended").alias("ended"), F.max(F.col("ended").isNull()).alias("open")).withColumn("period", _period("began"))
    within = Window.partitionBy("inventory_id", "period").orderBy("began")
    across = Window.partitionBy("inventory_id").orderBy("period")
    following = starts.groupBy("inventory_id", "period").agg(F.min("began").alias("first")).select(
        "inventory_id", "period", F.lead("first").over(across).alias("following"))
    until = F.coalesce(F.lead("began").over(within), "following", F.lit(FOR_GOOD))
    closed = starts.join(following, ["inventory_id", "period"]).select(
        "inventory_id", "period", "began", F.when(F.col("open"), F.greatest("ended", until)).otherwise(F.col("ended")).alias("ended"))
    earlier = closed.groupBy("inventory_id", "period").agg(F.max("ended").alias("last")).select(
        "inventory_id", "period", F.max("last").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    # What an earlier rental of the copy covers already is cut off.
    covered = F.greatest(F.max("ended").over(within.rowsBetween(Window.unboundedPreceding, -1)), "earlier")
    return (closed.join(earlier, ["inventory_id", "period"])
            .select("inventory_id", F.greatest("began", covered).alias("began"), "ended").where("began < ended"))


def most_at_once(times: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the most rows of ``times`` that hold at one moment and the first such moment."""
    changes = times.select(*keys, F.inline(F.array(
        F.struct(F.col("began").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ended").alias("at"), F.lit(-1).alias("change")))))
    steps = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).withColumn("period", _period("at"))
    within = Window.partitionBy(*keys, "period").orderBy("at")
    level = steps.withColumn("level", F.sum("change").over(within))
    periods = level.groupBy(*keys, "period").agg(
        F.sum("change").alias("change"), F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top"))
    earlier = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    out = F.col("top.level") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (periods.select(*keys, F.struct(out.alias("most"), F.col("top.before").alias("before")).alias("top"))
            .groupBy(*keys).agg(F.max("top").alias("top"))
            .select(*keys, F.col("top.most").alias("most"), (-F.col("top.before")).alias("first_at")))


def film_stock_peak(inventory: DataFrame, rentals: DataFrame, films: DataFrame) -> DataFrame:
    """Per film and store: copies held, rentals, and the most copies out at one moment.

    Rentals that end at or before their start, and those of unknown copies, are left out.  A
    copy counts once at any moment and is back at the moment of its return.
    """
    keys = ["film_id", "store_id"]
    valid = (rentals.where("return_date IS NULL OR return_date > rental_date")
             .select("inventory_id", F.unix_micros("rental_date").alias("began"), F.unix_micros("return_date").alias("ended")))
    per_copy = valid.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    held = (inventory.join(per_copy, "inventory_id", "left").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("n"), F.lit(0)).alias("rentals")))
    peaks = most_at_once(times_out(valid.join(inventory.select("inventory_id"), "inventory_id", "left_semi"))
                         .join(inventory, "inventory_id").select(*keys, "began", "ended"), keys)
    return (held.join(peaks, keys, "left").join(films.select("film_id", "title"), "film_id", "left")
            .select(*keys, "title", "copies", "rentals", F.coalesce("most", F.lit(0)).alias("peak_out"),
                    F.timestamp_micros("first_at").alias("peak_from")))
