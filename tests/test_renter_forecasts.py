"""Checks of film recommendations, and forecasts of returning renters."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from storelens.operators import affinity as AF
from storelens.plans import rentals as plans
from storelens.sources.tables import read_table

DAY = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def made_store(spark, rng, people=40, films=25, rentals=500):
    """Made-up rentals; renter 0 has a third of them, and two copies exist of each film."""
    rows = [(k, DAY + dt.timedelta(hours=rng.randrange(3000)), rng.randrange(2 * films), rng.choice([0, rng.randrange(people), rng.randrange(people)]))
            for k in range(rentals)]
    return (rows, spark.createDataFrame([(k,) for k in range(people + 3)], "customer_id long"),
            spark.createDataFrame(rows, "rental_id long, rental_date timestamp, inventory_id long, customer_id long"),
            spark.createDataFrame([(k, k // 2) for k in range(2 * films)], "inventory_id long, film_id long"),
            spark.createDataFrame([(k, f"film {k}") for k in range(films)], "film_id long, title string"))


def test_hidden_films_and_popular_hits_equal_brute_force(spark):
    rows, renters, rentals, inventory, films = made_store(spark, random.Random(2))
    first = defaultdict(dict)
    for _, date, copy, renter in rows:
        first[renter][copy // 2] = min(date, first[renter].get(copy // 2, date))
    hidden = {c: max(own, key=lambda f: (own[f], f)) for c, own in first.items() if len(own) > 1}
    known = {c: {f for f in own if f != hidden.get(c)} for c, own in first.items()}
    marked = AF.hide_latest_film(renters, rentals, inventory, films).checkpoint()
    assert {r.customer_id: r.film_id for r in marked.where("hidden").collect()} == hidden

    popular = Counter(f for own in known.values() for f in own)
    order = sorted(popular, key=lambda f: (-popular[f], f))
    offers = {c: [f for f in order if f not in known[c]] for c in hidden}
    similar = defaultdict(list)
    left = marked.where("NOT hidden").drop("hidden")
    for r in AF.film_recommendations(left, AF.film_relatives(left), films).orderBy("position").collect():
        similar[r.customer_id].append(r.film_id)
    got = {(r.method, r.list_length): (r.renters, r.hits) for r in AF.recommendation_check(marked, films).collect()}
    assert got == {(m, n): (len(hidden), sum(f in lists[c][:n] for c, f in hidden.items()))
                   for m, lists in (("popular", offers), ("similar", similar)) for n in (1, 5, 10)}


def test_check_without_rentals_has_six_rows(spark):
    _, renters, rentals, inventory, films = made_store(spark, random.Random(2))
    rows = AF.recommendation_check(AF.hide_latest_film(renters, rentals.limit(0), inventory, films), films).collect()
    assert len(rows) == 6 and all(r.renters == r.hits == 0 and r.hit_rate is None for r in rows)


def test_return_forecast_beats_the_overall_share(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = plans.renter_return_forecast(spark, data).collect()
    assert len(rows) == read_table(spark, data, "renter").count()
    share = sum(r.returned for r in rows) / len(rows)
    error = sum((r.probability - r.returned) ** 2 for r in rows) / len(rows)
    assert all(0 <= r.probability <= 1 for r in rows) and error <= 0.8 * share * (1 - share)
