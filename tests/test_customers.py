"""Retention and value profiles of customers against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from storelens.operators import customers as C
from storelens.plans import purchases
from tests.helpers import assert_same_rows, rows_of

SCHEMA = "customer_id string, invoice_no string, invoice_day date, category string, quantity int, price double"


def made_lines(rng, rows):
    """Made-up lines; customer c0 has half of them."""
    return [(rng.choice(["c0", f"c{rng.randrange(30)}"]), f"i{rng.randrange(rows // 2)}",
             dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(500)), rng.choice([None, "Đồ", "b", "a", "B"]),
             rng.randint(1, 9), rng.randrange(100_000) / 100) for _ in range(rows)]


def amount(line):
    return line[4] * Decimal(str(line[5]))


def retention(lines):
    months = defaultdict(lambda: defaultdict(Decimal))
    for line in lines:
        months[line[0]][line[2].year * 12 + line[2].month - 1] += amount(line)
    size, cells = Counter(), defaultdict(lambda: [0, Decimal(0)])
    for own in months.values():
        first = min(own)
        size[first] += 1
        for m, s in own.items():
            cells[first, m][0] += 1
            cells[first, m][1] += s
    return [(dt.date(f // 12, f % 12 + 1, 1), m - f, size[f], n, n / size[f], s) for (f, m), (n, s) in cells.items()]


def profiles(lines):
    own = defaultdict(list)
    for line in lines:
        own[line[0]].append(line)
    latest, out = max(x[2] for x in lines), []
    for c, rows in own.items():
        days = sorted({r[2] for r in rows})
        named = Counter(r[3] for r in rows if r[3] is not None)
        out.append((c, days[0], days[-1], (latest - days[-1]).days, len({r[1] for r in rows}), len(days),
                    (days[-1] - days[0]).days / (len(days) - 1) if len(days) > 1 else None, sum(map(amount, rows)),
                    min(named, key=lambda k: (-named[k], k)) if named else None))
    return out


def test_equal_brute_force(spark):
    lines = made_lines(random.Random(1), 900) + [("x", "i1", dt.date(2022, 5, 5), None, 1, 0.1), ("y", "i1", dt.date(2022, 5, 5), "b", 2, 2.5)]
    df = spark.createDataFrame(lines, SCHEMA)
    assert_same_rows(rows_of(C.customer_retention(df)), retention(lines))
    assert_same_rows(rows_of(C.customer_value_profile(df)), profiles(lines))


def test_a_late_line_moves_a_customer_to_an_earlier_cohort(spark):
    lines = [("a", "i1", dt.date(2023, 3, 2), "b", 1, 5.0), ("a", "i2", dt.date(2023, 4, 2), "b", 1, 5.0)]
    late = [*lines, ("a", "i0", dt.date(2022, 12, 31), "b", 1, 5.0)]
    before, after = ({(r.cohort, r.months_since) for r in C.customer_retention(spark.createDataFrame(x, SCHEMA)).collect()} for x in (lines, late))
    assert before == {(dt.date(2023, 3, 1), 0), (dt.date(2023, 3, 1), 1)}
    assert after == {(dt.date(2022, 12, 1), m) for m in (0, 3, 4)}


def test_laws_on_data(spark, sf001):
    clean = purchases.clean_purchases(spark, sf001).select("customer_id", "quantity", "price").collect()
    total = sum(r.quantity * Decimal(str(round(r.price, 2))) for r in clean)
    cells = purchases.customer_retention(spark, sf001).collect()
    assert all(r.active == r.customers for r in cells if r.months_since == 0)
    assert sum(r.sales for r in cells) == total
    people = purchases.customer_value_profile(spark, sf001).collect()
    assert sum(r.spent for r in people) == total and len(people) == len({r.customer_id for r in clean})
    assert sum(r.customers for r in cells if r.months_since == 0) == len(people)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert C.customer_retention(none).count() == 0 and C.customer_value_profile(none).count() == 0
