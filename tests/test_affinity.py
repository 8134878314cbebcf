"""Items bought or rented together against brute force, with one very large group."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from storelens.operators import affinity as AF
from storelens.plans import rentals, sales
from tests.helpers import assert_same_rows, duck, rows_of, sql_rows


def counted(groups):
    return Counter(p for items in groups.values() for p in combinations(sorted(items), 2))


@pytest.mark.parametrize("group_rows", [3, 500])
def test_pairs_equal_brute_force(spark, group_rows):
    rng = random.Random(1)
    groups = {g: set(rng.sample(range(60), rng.choice([1, 2, 5, 9]))) for g in range(200)}
    groups[999] = set(range(60))
    held = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g long, i long")
    got = AF.pairs_in_common(held, "g", "i", group_rows).collect()
    assert {(r.item_a, r.item_b): r.together for r in got} == counted(groups) and len(got) == len(counted(groups))


def test_an_order_of_thousands_of_products(spark):
    lines = spark.range(1500).selectExpr("1 AS order_id", "id AS product_id").union(
        spark.createDataFrame([(2, 5), (2, 7), (2, 7), (3, 5), (None, 5), (3, None)], "order_id long, product_id long"))
    out = AF.products_bought_together(lines)
    assert out.count() == 1500 * 1499 // 2
    r = out.where("product_a = 5 AND product_b = 7").first()
    assert (r.orders_together, r.support, r.confidence_a_b, r.confidence_b_a) == (2, 2 / 3, 2 / 3, 1.0)
    assert r.lift == pytest.approx((2 / 3) / (2 / 3))


def recommended(known, titles, relatives=20, most=10):
    """Plain recommendation: every pair of films, every renter."""
    who = defaultdict(set)
    for c, f in known:
        who[f].add(c)
    near = {}
    for f in who:
        alike = [(-len(who[f] & who[g]) / len(who[f] | who[g]), g) for g in who if g != f and who[f] & who[g]]
        near[f] = {g for _, g in sorted(alike)[:relatives]}
    films = defaultdict(set)
    for c, f in known:
        films[c].add(f)
    out = []
    for c, own in films.items():
        score = Counter(g for f in own for g in near[f] if g not in own)
        best = sorted(score, key=lambda g: (-score[g], -len(who[g]), g))[:most]
        out += [(c, i, g, titles[g], score[g]) for i, g in enumerate(best, 1)]
    return out


def test_recommendations_equal_brute_force_with_ties_and_one_busy_renter(spark):
    rng = random.Random(2)
    titles = {f: f"film {f}" for f in range(45)}
    known = {(c, f) for c in range(80) for f in rng.sample(range(45), rng.choice([1, 2, 3, 8]))} | {(500, f) for f in range(40)}
    rows = spark.createDataFrame(sorted(known), "customer_id long, film_id long")
    films = spark.createDataFrame(list(titles.items()), "film_id long, title string")
    for relatives, most in [(20, 10), (3, 2)]:
        got = AF.film_recommendations(rows, AF.film_relatives(rows, relatives), films, most)
        assert_same_rows(rows_of(got), recommended(known, titles, relatives, most))


def test_unknown_renters_copies_and_films_are_left_out(spark):
    renters = spark.createDataFrame([(1,), (2,)], "customer_id long")
    films = spark.createDataFrame([(10, "a"), (11, "b")], "film_id long, title string")
    inventory = spark.createDataFrame([(100, 10), (101, 11), (102, 12)], "inventory_id long, film_id long")
    rentals_made = spark.createDataFrame([(1, 100), (1, 100), (2, 102), (3, 100), (2, 999), (2, 101)], "customer_id long, inventory_id long")
    assert sorted(map(tuple, AF.known_films(renters, rentals_made, inventory, films).collect())) == [(1, 10), (2, 11)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
                                      (rentals.film_recommendations, rentals.FILM_RECOMMENDATIONS_SQL)])
def test_jobs_match_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = job(spark, data_dir)
    cols, expected = sql_rows(duck(data_dir), sql)
    assert df.columns == cols
    assert_same_rows(rows_of(df), expected)
