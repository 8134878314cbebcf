"""Exact money arithmetic.

Prices arrive as doubles.  Sums over doubles depend on the order rows are added in,
which changes with partitioning, so every amount is taken as a two-place decimal
first and summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,2)"      # a unit price or line price, two places
RATE = "decimal(10,2)"       # a discount fraction, as stored (may exceed 1)
TOTAL2 = "decimal(38,2)"     # a sum of two-place amounts
TOTAL4 = "decimal(38,4)"     # a sum of price x quantity x (1 - discount)


def as_money(c: Column | str) -> Column:
    """A double amount as an exact two-place decimal."""
    return F.col(c).cast(PRICE) if isinstance(c, str) else c.cast(PRICE)


def net_line_value(unit_price: str = "unit_price", quantity: str = "quantity",
                   discount: str = "discount") -> Column:
    """unit_price x quantity x (1 - discount), exact; NULL when any part is NULL."""
    up = F.col(unit_price).cast(PRICE)
    disc = F.col(discount).cast(RATE)
    return up * F.col(quantity) * (F.lit(1).cast("decimal(1,0)") - disc)


def line_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """quantity x price, exact to two places; NULL when either is NULL."""
    return (F.col(quantity) * F.col(price).cast(PRICE)).cast(TOTAL2)


def exact_sum(c: Column, result_type: str = TOTAL2) -> Column:
    """Sum that is 0 rather than NULL for a group whose values are all NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(result_type)
