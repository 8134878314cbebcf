"""Spellings of stored names, and price elasticities, against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np

from storelens.operators.sales import price_response
from storelens.operators.spellings import column_spellings
from storelens.plans import purchases
from tests.helpers import assert_same_rows, rows_of


def test_spellings_of_a_name_share_the_most_frequent_one(spark):
    cafe, food = ["Café", "café ", "CAFE", "\tCafé"], ["Food &amp; Drink", "food & drink", "FOOD & DRINK"]
    rows = [(v, None) for v, n in zip(cafe + food, (3, 1, 3, 1, 2, 1, 2)) for _ in range(n)] + [("Cafes", "CAFE"), (None, "&amp;lt;"), ("", "<")]
    got = {(r.column_name, r.value): r for r in column_spellings(spark.createDataFrame(rows, "a string, b string"), ["a", "b"]).collect()}
    assert len(got) == len(cafe) + len(food) + 2 + 3
    assert {got["a", v].main_value for v in cafe} == {"CAFE"} and got["a", "CAFE"].n_spellings == 4
    assert {got["a", v].main_value for v in food} == {"FOOD & DRINK"}
    assert all(got[k].main_value == k[1] and got[k].n_spellings == 1 for k in [("a", "Cafes"), ("a", ""), ("b", "CAFE"), ("b", "&amp;lt;"), ("b", "<")])


def test_spelling_counts_add_up(spark, sf001):
    rows = purchases.purchase_spellings(spark, sf001).collect()
    raw = purchases._raw(spark, sf001)
    own = {(r.column_name, r.value): r.main_value for r in rows}
    for column in ("category", "shopping_mall"):
        assert sum(r.n_lines for r in rows if r.column_name == column) == raw.where(f"{column} IS NOT NULL").count()
    assert all(own[c, main] == main for (c, _), main in own.items())


def responses(lines):
    rows = defaultdict(list)
    for product, price, quantity, discount in lines:
        if None in (price, quantity, discount) or math.isnan(price) or math.isnan(discount) or quantity < 1:
            continue
        net = Decimal(f"{price:.2f}") * (1 - Decimal(f"{discount:.2f}"))
        if net > 0:
            rows[product].append((net, quantity))
    out = []
    for product, own in rows.items():
        x, y = np.log([float(n) for n, _ in own]), np.log([q for _, q in own])
        prices, slope, fit = len({n for n, _ in own}), None, None
        if prices > 1:
            slope = round(float(np.polyfit(x, y, 1)[0]), 6)
            if len({q for _, q in own}) > 1:
                fit = round(float(np.corrcoef(x, y)[0, 1] ** 2), 6)
        out.append((product, len(own), prices, slope, fit))
    return out


def test_price_response_equals_brute_force(spark):
    rng = random.Random(5)
    lines = []
    for _ in range(2000):
        product, price = rng.choice([0, rng.randrange(30)]), rng.choice([5.0, 7.5, 9.99, 20.0])
        lines.append((product, price, max(0, int(60 / price) + rng.randrange(-2, 3)), rng.choice([0.0, 0.1, 0.25, 1.0])))
    lines += [(90, 5.0, 3, 0.0), (90, 5.0, 9, 0.0), (91, 5.0, 2, 0.0), (91, 6.0, 2, 0.0), (92, math.nan, 2, 0.0), (92, 5.0, None, 0.0),
              (93, 1e300, 2, 0.0), (94, 10.0, 2, 0.5), (94, 5.0, 4, 0.0)]
    df = spark.createDataFrame(lines, "product_id long, unit_price double, quantity int, discount double")
    got = rows_of(price_response(df))
    assert_same_rows(got, responses([x for x in lines if x[0] != 93]), rel=2e-6)
    assert Counter(r[3] is None for r in got)[True] >= 2
    doubled = rows_of(price_response(df.union(df)))
    assert_same_rows([(r[0], *r[2:]) for r in doubled], [(r[0], *r[2:]) for r in got], rel=2e-6)
