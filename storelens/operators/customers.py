"""Customers over time: retention by cohort, and what each customer is worth.

Both take clean purchase lines.  Lines are first summed per customer and month (or invoice,
day and category), so an account with very many lines is summed where its lines are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import TOTAL2, exact_sum, line_amount


def customer_retention(clean: DataFrame) -> DataFrame:
    """Per cohort and month with activity: active customers, their share and their sales.

    A cohort is the customers who first bought in a month; ``months_since`` counts from it.
    """
    month = F.year("invoice_day") * 12 + F.month("invoice_day") - 1
    active = clean.select("customer_id", month.alias("month"), line_amount().alias("amount")).groupBy("customer_id", "month").agg(
        exact_sum(F.col("amount")).alias("sales"))
    # At most one row per month and customer is left, so the window stays small.
    joined = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    cells = joined.groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("sales").cast(TOTAL2).alias("sales"))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("active"))).over(Window.partitionBy("first"))
    return cells.withColumn("customers", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"), "customers", "active",
        (F.col("active") / F.col("customers")).alias("retention"), "sales")


def customer_value_profile(clean: DataFrame) -> DataFrame:
    """Per customer: first and last day, invoices, buying days, spending and favourite category.

    The favourite is the category with the most lines, ties to the first in code-point order.
    """
    latest = clean.agg(F.max("invoice_day")).scalar()
    lines = clean.select("customer_id", "invoice_no", "invoice_day", "category", line_amount().alias("amount"))
    whole = lines.groupBy("customer_id").agg(
        F.min("invoice_day").alias("first_day"), F.max("invoice_day").alias("last_day"),
        F.count_distinct("invoice_no").alias("invoices"), F.count_distinct("invoice_day").alias("buying_days"),
        exact_sum(F.col("amount")).alias("spent"))
    favourite = (lines.dropna(subset=["category"]).groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("less"), "category")).alias("best"))
                 .select("customer_id", F.col("best.category").alias("favourite_category")))
    gap = F.try_divide(F.datediff("last_day", "first_day").cast("double"), (F.col("buying_days") - 1).cast("double"))
    return whole.join(favourite, "customer_id", "left").select(
        "customer_id", "first_day", "last_day", F.datediff(latest, "last_day").alias("days_since_last"), "invoices",
        "buying_days", gap.alias("mean_gap_days"), "spent", "favourite_category")
