"""Sales by month looked at over time: when a month's figures are complete, and what comes next.

Both take clean purchase lines and first sum them per month, so all further steps run on a
few rows for each category or sales month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import TOTAL2, exact_sum, line_amount
from storelens.session import write_once

YEAR = 12           # months in a season, in the trial period and in the forecast
RULES = ("last_year", "mean", "trend")    # in the order in which they win ties
CENT = 0.01


def month_number(day: Column | str) -> Column:
    """Months since year 0 of a date."""
    return F.year(day) * 12 + F.month(day) - 1


def first_of_month(number: Column) -> Column:
    """First day of a month given as its number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def utc_day(moment: str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(moment)) / 86_400_000_000).cast("int"))


def sales_completeness(clean: DataFrame) -> DataFrame:
    """How much of each month's sales was known by the end of each month in which lines came in."""
    cells = (clean.select(month_number("invoice_day").alias("sold"), month_number(utc_day("ingested_at")).alias("known"),
                          line_amount().alias("amount"))
             .groupBy("sold", "known").agg(F.count(F.lit(1)).alias("new_lines"), exact_sum(F.col("amount")).alias("sales")))
    month = Window.partitionBy("sold")
    so_far = F.sum("sales").over(month.orderBy("known")).cast(TOTAL2)
    share = F.try_divide(so_far.cast("double"), F.sum("sales").over(month).cast("double"))
    return cells.select(first_of_month(F.col("sold")).alias("sales_month"), (F.col("known") - F.col("sold")).alias("months_since"),
                        "new_lines", so_far.alias("sales_known"), share.alias("share_known"))


def sales_forecast(clean: DataFrame) -> DataFrame:
    """Sales of each category in the 12 months after the last whole month of the lines.

    Three rules compete: the sales of a year before, the mean of the last 12 months, and the
    least-squares line through all months (never below 0).  Each forecasts the last 12 known
    months from those before; the one with the lowest mean absolute error makes the forecast.
    Months without lines count as 0.  With fewer than 24 whole months there is no forecast.
    """
    sums = write_once(clean.dropna(subset=["category"]).groupBy("category", month_number("invoice_day").alias("month"))
                      .agg(exact_sum(line_amount()).alias("sales"), F.min("invoice_day").alias("first_day"),
                           F.max("invoice_day").alias("last_day")), "monthly_category_sales")
    first_day, last_day = F.min("first_day"), F.max("last_day")
    ends = sums.agg((month_number(first_day) + F.when(F.day(first_day) > 1, 1).otherwise(0)).alias("first"),
                    (month_number(last_day) + F.when(last_day == F.last_day(last_day), 1).otherwise(0)).alias("after")).first()
    months = ends["after"] - ends["first"] if ends["first"] is not None else 0
    none = months < 2 * YEAR
    after = 0 if none else ends["after"]
    known = sums.where(F.lit(False) if none else F.col("month").between(ends["first"], after - 1)).select("category", "month", "sales")
    every = known.select("category").distinct().withColumn(
        "month", F.explode(F.sequence(F.lit(after - max(months, 1)), F.lit(after - 1))))
    series = every.join(known, ["category", "month"], "left").select(
        "category", "month", F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"))

    # Each series is continued twice: from a year before its end, as a trial, and from its end.
    views = series.withColumn("start", F.explode(F.array(F.lit(after - YEAR), F.lit(after)))).where("month < start")
    last = F.col("month") >= F.col("start") - YEAR
    place = F.col("month") - F.lit(after)   # small numbers keep the line exact
    fitted = views.groupBy("category", "start").agg(
        F.avg(F.when(last, F.col("sales"))).alias("mean"),
        F.regr_slope("sales", place).alias("slope"), F.regr_intercept("sales", place).alias("base"))
    ahead = views.where(last).join(fitted, ["category", "start"]).select(
        "category", "start", (F.col("month") + YEAR).alias("month"), F.col("sales").alias("last_year"), "mean",
        F.greatest(F.lit(0.0), F.col("base") + F.col("slope") * (F.col("month") + YEAR - after)).alias("trend"))

    trial = ahead.where(F.col("start") < after).join(series, ["category", "month"]).groupBy("category").agg(
        *[F.avg(F.abs(F.col(r) - F.col("sales"))).alias(r) for r in RULES])
    lowest = F.least(*RULES)
    best = F.coalesce(*[F.when(F.col(r) <= lowest + CENT, F.struct(F.lit(r).alias("rule"), F.col(r).alias("error"))) for r in RULES])
    chosen = trial.select("category", best.alias("best")).select("category", "best.*")
    return ahead.where(F.col("start") == after).join(chosen, "category").select(
        "category", first_of_month(F.col("month")).alias("month"), "rule", "error",
        F.coalesce(*[F.when(F.col("rule") == r, F.col(r)) for r in RULES]).alias("forecast"))
