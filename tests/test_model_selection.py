"""Cross-validation from per-fold sums against fitting each fold by itself."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storelens.operators import model_selection as MS
from storelens.plans import regression

SETS = (("a",), ("a", "b"), ("a", "b", "c"))
SCHEMA = "a int, b int, c int, price double, fold int"


def made_rows(rng, n):
    out = []
    for _ in range(n):
        a, b, c = rng.randrange(2), rng.randrange(18, 90), rng.randrange(5)
        out.append((a, b, c, round(1000 + 30 * a - 2.5 * b + rng.gauss(0, 40), 2), rng.randrange(5)))
    return out


def fold_by_fold(rows, columns):
    x = np.array([[1, *[r["abc".index(c)] for c in columns]] for r in rows], float)
    y, fold = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    off = np.empty(len(rows))
    for k in set(fold):
        b = np.linalg.lstsq(x[fold != k], y[fold != k], rcond=None)[0]
        off[fold == k] = y[fold == k] - x[fold == k] @ b
    return np.abs(off).mean(), (off ** 2).mean() ** 0.5, 1 - (off ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_equals_fitting_each_fold(spark):
    rows = made_rows(random.Random(1), 700)
    got = MS.cross_validate(spark.createDataFrame(rows, SCHEMA), SETS).collect()
    for r, s in zip(got, SETS):
        assert (r.feature_set, r.n_rows) == (",".join(s), 700)
        assert (r.mae, r.rmse, r.r2) == pytest.approx(fold_by_fold(rows, s), rel=1e-6)
    assert [r.best for r in got] == [r.rmse == min(x.rmse for x in got) for r in got] and sum(r.best for r in got) == 1


def test_does_not_depend_on_how_rows_are_spread(spark):
    df = spark.createDataFrame(made_rows(random.Random(2), 500), SCHEMA)
    assert MS.cross_validate(df.repartition(7), SETS).collect() == MS.cross_validate(df.orderBy("price").coalesce(1), SETS).collect()


def test_constant_features_and_empty_tables(spark):
    """A feature that never changes adds nothing; the set named first wins the tie."""
    rows = [(a, 5, 5, price, fold) for a, _, _, price, fold in made_rows(random.Random(3), 200)]
    got = MS.cross_validate(spark.createDataFrame(rows, SCHEMA), SETS).collect()
    assert got[0].rmse == pytest.approx(got[2].rmse)
    empty = MS.cross_validate(spark.createDataFrame([], SCHEMA), SETS).collect()
    assert [(r.n_rows, r.rmse, r.best) for r in empty] == [(0, None, False)] * 3


def test_ranks_follow_code_points(spark):
    df = spark.createDataFrame([("b", "x"), ("B", "x"), ("Đ", None), ("b", "a")], "s string, t string")
    ranks = {(r["name"], r["value"]): r["rank"] for r in MS.rank_values(df, ["s", "t"]).where("value IS NOT NULL").collect()}
    assert [ranks["s", v] for v in ("B", "b", "Đ")] == [0, 1, 2] and ranks["t", "x"] - ranks["t", "a"] == 1


def test_job_prefers_the_full_feature_set(spark, sf001):
    rows = regression.price_model_selection(spark, sf001).collect()
    assert len({r.n_rows for r in rows}) == 1 and [r.best for r in rows] == [False, False, True]
    assert rows == regression.price_model_selection(spark, sf001).collect()
