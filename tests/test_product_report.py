"""The product report over the sales table and the received files."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from storelens.operators import sales as S
from storelens.plans import sales
from storelens.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of

LINES = "order_id long, product_id long, unit_price double, quantity int, discount double"


def report(lines, named):
    orders, units, revenue, names = defaultdict(set), Counter(), defaultdict(Decimal), defaultdict(Counter)
    for r in [*lines, *named]:
        if r["product_id"] is None:
            continue
        p = r["product_id"]
        orders[p] |= {r["order_id"]} - {None}
        units[p] += r["quantity"] or 0
        revenue[p] += 0
        if None not in (r["unit_price"], r["quantity"], r["discount"]):
            two = [Decimal(str(v)).quantize(Decimal("0.01"), "ROUND_HALF_UP") for v in (r["unit_price"], r["discount"])]
            revenue[p] += two[0] * r["quantity"] * (1 - two[1])
    for r in named:
        if r["product_name"] is not None:
            names[r["product_id"]][r["product_name"]] += 1
    best = {p: min(c, key=lambda k: (-c[k], k)) for p, c in names.items()}
    return [(p, best.get(p), len(orders[p]), units[p], revenue[p]) for p in orders]


def test_an_order_in_both_sources_counts_once(spark):
    lines = spark.createDataFrame([(1, 7, 2.0, 3, 0.1), (1, 7, 2.0, 3, 0.1), (2, 7, None, 4, 0.0), (3, 8, 1.0, None, 0.0)], LINES)
    named = spark.createDataFrame([(1, 7, 5.0, 1, 0.0, "b"), (None, 7, 5.0, 1, 0.0, "a"), (9, 7, 1e12, 1, 0.0, None), (9, None, 5.0, 1, 0.0, "z")],
                                  LINES + ", product_name string")
    got = S.product_sales_report(lines, named)
    assert_same_rows(rows_of(got), report(lines.collect(), named.collect()))
    assert {r.product_id: (r.product_name, r.orders) for r in got.collect()} == {7: ("a", 3), 8: (None, 1)}


def test_report_equals_brute_force_on_data(spark, sf001, tmp_out):
    lines = read_table(spark, sf001, "sales_transactions").collect()
    named = sales.sales_feed_ingest(spark, sf001, tmp_out + "/a").collect()
    assert_same_rows(rows_of(sales.product_sales_report(spark, sf001, tmp_out + "/b")), report(lines, named))
