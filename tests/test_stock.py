"""Copies out at the same time against a replay of every moment."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from storelens.operators import stock
from storelens.plans import rentals as jobs
from tests.helpers import assert_same_rows, duck, rows_of, sql_rows

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def hour(h):
    return None if h is None else START + dt.timedelta(hours=h)


def replay(inventory, rentals, titles):
    """Peak per film and store: look at every moment at which a copy goes out."""
    spans = {}
    for copy, out, back in rentals:
        if copy in inventory and (back is None or back > out):
            spans.setdefault(copy, []).append((out, back))
    whole = {c: [(o, b if b is not None else min((x for x, _ in s if x > o), default=10 ** 9)) for o, b in s] for c, s in spans.items()}
    rows = []
    for key in sorted(set(inventory.values())):
        copies = [c for c, k in inventory.items() if k == key]
        peak, at = 0, None
        for moment in sorted({o for c in copies for o, _ in whole.get(c, [])}):
            n = sum(any(o <= moment < b for o, b in whole.get(c, [])) for c in copies)
            if n > peak:
                peak, at = n, moment
        rows.append((*key, titles.get(key[0]), len(copies), sum(len(spans.get(c, [])) for c in copies), peak,
                     None if at is None else hour(at).replace(tzinfo=None)))
    return rows


@pytest.mark.parametrize("period", [stock.PERIOD, 5 * 3600 * 1_000_000])
def test_peaks_equal_a_replay(spark, monkeypatch, period):
    """Short periods cut histories in many places; copy 0 has most of all rentals."""
    monkeypatch.setattr(stock, "PERIOD", period)
    rng = random.Random(3)
    inventory = {c: (c % 5, 1 + c % 2) for c in range(24)}
    rentals = []
    for _ in range(500):
        out = rng.randrange(60)
        rentals.append((rng.choice([0, 0, 0, *range(23), 99]), out, rng.choice([None, out, out - 2, out + 1, out + rng.randrange(30)])))
    titles = {0: "a", 1: "b", 2: "c", 3: None}
    got = stock.film_stock_peak(
        spark.createDataFrame([(c, *k) for c, k in inventory.items()], "inventory_id long, film_id long, store_id int"),
        spark.createDataFrame([(c, hour(o), hour(b)) for c, o, b in rentals], "inventory_id long, rental_date timestamp, return_date timestamp"),
        spark.createDataFrame(list(titles.items()), "film_id long, title string"))
    assert_same_rows(rows_of(got), replay(inventory, rentals, titles))


def test_a_return_frees_the_copy_at_that_moment(spark):
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1)], "inventory_id long, film_id long, store_id int")
    out = spark.createDataFrame([(1, hour(0), hour(5)), (2, hour(5), hour(9))], "inventory_id long, rental_date timestamp, return_date timestamp")
    films = spark.createDataFrame([(7, "x")], "film_id long, title string")
    got = {r.film_id: r for r in stock.film_stock_peak(inventory, out, films).collect()}
    assert (got[7].peak_out, got[7].copies, got[7].rentals) == (1, 2, 2)
    assert (got[8].peak_out, got[8].peak_from, got[8].title) == (0, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = jobs.film_stock_peak(spark, data_dir)
    cols, expected = sql_rows(duck(data_dir), jobs.FILM_STOCK_PEAK_SQL)
    assert df.columns == cols and all(r.peak_out <= r.copies for r in df.collect())
    assert_same_rows(rows_of(df), expected)
