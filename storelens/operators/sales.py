"""Sales lines and invoices: product revenue, order totals, best products and customers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import PRICE, RATE, TOTAL2, TOTAL4, exact_sum, net_line_value


def product_revenue(lines: DataFrame) -> DataFrame:
    """Exact net sales value per product; lines with a NULL part add nothing."""
    return (lines.select("product_id", net_line_value().alias("net"))
            .groupBy("product_id")
            .agg(exact_sum(F.col("net"), TOTAL4).alias("revenue")))


def top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest revenue, ties to the lower product_id, ranked 1..k.

    The limit is a top-k (``TakeOrderedAndProject``): each task keeps its best k rows
    and only those reach the final merge.
    """
    best = product_revenue(lines).orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return best.select("product_id", "revenue", F.row_number().over(w).cast("int").alias("rank"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Exact net total per order; an order whose lines all have NULL parts totals 0."""
    return (lines.select("order_id", net_line_value().alias("net"))
            .groupBy("order_id")
            .agg(exact_sum(F.col("net"), TOTAL4).alias("total")))


def orders_within_range(lines: DataFrame, min_value: Decimal | float | str = Decimal("1000"),
                        max_value: Decimal | float | str = Decimal("5000")) -> DataFrame:
    """Orders whose total lies in [min_value, max_value], compared exactly."""
    lo = F.lit(Decimal(str(min_value))).cast(TOTAL4)
    hi = F.lit(Decimal(str(max_value))).cast(TOTAL4)
    return order_totals(lines).filter(F.col("total").between(lo, hi))


def split_customer_name(c_name: str = "c_name"):
    """(first_name, last_name): the name split at its first '#'; no '#' gives NULL last."""
    pos = F.instr(F.col(c_name), "#")
    first = F.when(pos > 0, F.substring_index(F.col(c_name), "#", 1)).otherwise(F.col(c_name))
    last = F.when(pos > 0, F.expr(f"substr({c_name}, instr({c_name}, '#') + 1)"))
    return first, last


def top_customers(customers: DataFrame, invoices: DataFrame, nations: DataFrame,
                  k: int = 10) -> DataFrame:
    """The k customers with the highest invoiced total, with name and country.

    Invoices are summed per customer *before* the join, so the join sees one row per
    customer.  All-NULL totals rank last; ties go to the lower customer_id.
    """
    spent = (invoices.select(F.col("o_custkey").alias("customer_id"),
                             F.col("o_totalprice").cast(PRICE).alias("amount"))
             .groupBy("customer_id")
             .agg(F.sum("amount").cast(TOTAL2).alias("total_spent")))
    first, last = split_customer_name()
    people = customers.select(F.col("c_custkey").alias("customer_id"),
                              first.alias("first_name"), last.alias("last_name"),
                              F.col("c_nationkey"))
    named = (people.join(spent, "customer_id")
             .join(nations.select(F.col("n_nationkey").alias("c_nationkey"),
                                  F.col("n_name").alias("country")), "c_nationkey", "left"))
    return (named.orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")).limit(k)
            .select("customer_id", "first_name", "last_name", "country", "total_spent"))


def lines_of_orders(lines: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """The lines whose order is in ``orders`` (a semi-join: each line at most once)."""
    return lines.join(orders.select(key), key, "left_semi")


def product_sales_report(lines: DataFrame, named_lines: DataFrame) -> DataFrame:
    """Orders, units and net revenue per product over both tables, with the usual product name.

    ``named_lines`` also has ``product_name``.  An order id found in both tables counts once.
    The name is the one that most lines carry, ties to the first in code-point order.
    """
    columns = ["product_id", "order_id", "quantity", "unit_price", "discount"]
    every = lines.select(*columns).unionByName(named_lines.select(*columns)).where("product_id IS NOT NULL")
    sums = every.select("product_id", "order_id", "quantity", net_line_value().alias("net")).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        exact_sum(F.col("net"), TOTAL4).alias("revenue"))
    names = (named_lines.select("product_id", "product_name").dropna().groupBy("product_id", "product_name")
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("product_id").agg(F.min(F.struct((-F.col("n")).alias("less"), "product_name")).alias("best")))
    return sums.join(names, "product_id", "left").select(
        "product_id", F.col("best.product_name").alias("product_name"), "orders", "units", "revenue")


def price_response(lines: DataFrame) -> DataFrame:
    """Price elasticity of each product: the slope of ln(quantity) on ln(net unit price).

    Lines with a missing part, no quantity or no positive net price are left out.  Products
    with a single price have no slope; ``r2`` is also NULL where all quantities are equal.
    """
    net = F.expr(f"try_cast(unit_price AS {PRICE}) * (1 - try_cast(discount AS {RATE}))")
    rows = lines.select("product_id", "quantity", net.alias("net")).where("quantity >= 1 AND net > 0")
    x, y = F.ln(F.col("net").cast("double")), F.ln(F.col("quantity").cast("double"))
    fitted = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("net").alias("n_prices"),
        F.regr_slope(y, x).alias("slope"), F.regr_r2(y, x).alias("fit"),
        (F.min("quantity") < F.max("quantity")).alias("varied"))
    priced = F.col("n_prices") > 1
    return fitted.select("product_id", "n_lines", "n_prices", F.when(priced, F.round("slope", 6)).alias("elasticity"),
                         F.when(priced & F.col("varied"), F.round("fit", 6)).alias("r2"))
