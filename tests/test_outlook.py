"""Completeness of monthly sales, and the forecast, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from storelens.operators import outlook as O
from storelens.plans import purchases
from tests.helpers import assert_same_rows, rows_of

SCHEMA = "invoice_day date, category string, quantity int, price double, ingested_at timestamp"
UTC = dt.timezone.utc


def month(day):
    return day.year * 12 + day.month - 1


def first(number):
    return dt.date(number // 12, number % 12 + 1, 1)


def made_lines(rng, rows, start, days):
    """Made-up lines; category 'a' grows, 'b' has a season, 'c' is seldom bought."""
    out = []
    for _ in range(rows):
        day = start + dt.timedelta(days=rng.randrange(days))
        category = rng.choice(["a", "a", "b", "b", None] + ["c"] * (rng.random() < 0.05))
        level = {"a": 1 + (day - start).days // 30, "b": 40 if day.month in (11, 12) else 2}.get(category, 5)
        late = dt.datetime(day.year, day.month, day.day, 23, 59, tzinfo=UTC) + dt.timedelta(days=rng.randrange(-3, 90))
        out.append((day, category, level, rng.randrange(100, 2000) / 100, late))
    return out


def forecast(lines):
    lines = [x for x in lines if x[1] is not None]
    lo, hi = min(x[0] for x in lines), max(x[0] for x in lines)
    begin = month(lo) + (lo.day > 1)
    end = month(hi) + ((hi + dt.timedelta(days=1)).day == 1)
    if end - begin < 24:
        return []
    sums = defaultdict(lambda: [0.0] * (end - begin))
    for day, category, quantity, price, _ in lines:
        if begin <= month(day) < end:
            sums[category][month(day) - begin] += quantity * price

    def rules(known):
        slope, base = np.polyfit(range(len(known)), known, 1)
        return {"last_year": known[-12:], "mean": [np.mean(known[-12:])] * 12,
                "trend": [max(0.0, base + slope * (len(known) + k)) for k in range(12)]}

    out = []
    for category, known in sums.items():
        errors = {r: float(np.mean(np.abs(np.subtract(v, known[-12:])))) for r, v in rules(known[:-12]).items()}
        rule = next(r for r in errors if errors[r] <= min(errors.values()) + 0.01)
        out += [(category, first(end + k), rule, errors[rule], float(v)) for k, v in enumerate(rules(known)[rule])]
    return out


@pytest.mark.parametrize("start, days", [(dt.date(2021, 1, 1), 1095), (dt.date(2020, 5, 17), 900), (dt.date(2021, 1, 2), 740), (dt.date(2023, 2, 3), 20)])
def test_forecast_equals_brute_force(spark, start, days):
    lines = made_lines(random.Random(days), 1500, start, days) + [(start, "d", 1, 5.0, None), (start + dt.timedelta(days=days), "d", 1, 5.0, None)]
    got, expected = rows_of(O.sales_forecast(spark.createDataFrame(lines, SCHEMA))), forecast(lines)
    assert_same_rows(got, expected, rel=1e-6)
    assert bool(got) == (days > 800)


def test_completeness_equals_brute_force(spark):
    lines = made_lines(random.Random(3), 800, dt.date(2022, 1, 1), 200) + [
        (dt.date(2024, 1, 31), "a", 1, 0.0, dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC))]
    new, sales = Counter(), defaultdict(Decimal)
    for day, _, quantity, price, known in lines:
        new[month(day), month(known)] += 1
        sales[month(day), month(known)] += quantity * Decimal(str(price))
    expected = []
    for sold, known in new:
        so_far = sum(v for (s, k), v in sales.items() if s == sold and k <= known)
        total = sum(v for (s, _), v in sales.items() if s == sold)
        expected.append((first(sold), known - sold, new[sold, known], so_far, float(so_far / total) if total else None))
    assert_same_rows(rows_of(O.sales_completeness(spark.createDataFrame(lines, SCHEMA))), expected)


def test_all_sales_become_known(spark, sf001):
    rows = purchases.sales_completeness(spark, sf001).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.sales_month, r.months_since)):
        assert r.share_known >= last.get(r.sales_month, 0)
        last[r.sales_month] = r.share_known
    assert set(last.values()) == {1.0}
    assert sum(r.new_lines for r in rows) == purchases.clean_purchases(spark, sf001).count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert O.sales_forecast(none).count() == 0 and O.sales_completeness(none).count() == 0
