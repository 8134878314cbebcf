"""Regression and k-means: planted data, normal equations, laws of the result."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import regression as RG
from storelens.operators import segmentation as SG
from storelens.plans import regression as PR


def test_fit_recovers_exact_linear_target(spark, tmp_out):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        g = ["Female", "Male"][i % 2]
        age = int(rng.integers(18, 80))
        pay = ["Cash", "Credit Card", "Debit Card"][i % 3]
        price = 100.0 + 25.0 * (g == "Male") - 1.5 * age + 7.0 * ["Cash", "Credit Card", "Debit Card"].index(pay)
        rows.append((g, age, pay, price))
    df = spark.createDataFrame(rows, "gender string, age int, payment_method string, price double").repartition(7)
    model = RG.fit_price_model(df, ["gender", "age", "payment"])
    scored = model.score(df)
    resid = scored.select(F.max(F.abs(F.col("price") - F.col("prediction")))).first()[0]
    assert resid < 1e-6
    # the coefficients on z-scored features are the raw slopes times the population deviation
    x = np.array([[r[0] == "Male", r[1], ["Cash", "Credit Card", "Debit Card"].index(r[2])] for r in rows], float)
    assert model.coefficients == pytest.approx(list(np.array([25.0, -1.5, 7.0]) * x.std(axis=0)), rel=1e-6)
    model.save(spark, f"{tmp_out}/m")
    again = RG.PriceModel.load(spark, f"{tmp_out}/m")
    assert again == model
    metrics = RG.regression_metrics(scored).first()
    assert metrics["mae"] < 1e-6 and metrics["r2"] == pytest.approx(1.0)


def test_training_solves_normal_equations(spark, sf001, tmp_out):
    model, metrics = PR.train_and_evaluate(spark, sf001, ["gender", "age"], tmp_out)
    rows = PR._eligible(spark, sf001, ["gender", "age"], 0, 0.2).filter(~F.col("is_test")) \
        .select("gender", "age", "price").collect()
    x = np.array([[r.gender == "Male", r.age] for r in rows], float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    a = np.column_stack([np.ones(len(z)), z])
    coef, *_ = np.linalg.lstsq(a, np.array([r.price for r in rows]), rcond=None)
    assert [model.intercept, *model.coefficients] == pytest.approx(list(coef), rel=1e-6, abs=1e-6)
    m = metrics.first()
    assert m["n_test"] / m["n_rows"] == pytest.approx(0.2, abs=0.02)
    assert m["rmse"] == pytest.approx(m["mse"] ** 0.5)


def test_split_is_stable_and_seeded(spark, sf001):
    a = PR.train_test_split(spark, sf001).repartition(7)
    b = PR.train_test_split(spark, sf001).repartition(1)
    key = ["invoice_no", "customer_id", "category", "quantity", "price", "invoice_day", "ingested_at"]
    ja = {tuple(r[:-1]): r[-1] for r in a.select(*key, "is_test").collect()}
    jb = {tuple(r[:-1]): r[-1] for r in b.select(*key, "is_test").collect()}
    assert ja == jb
    other = {tuple(r[:-1]): r[-1] for r in PR.train_test_split(spark, sf001, seed=1).select(*key, "is_test").collect()}
    assert other != ja


def _laws(labelled, features, centers):
    rows = labelled.collect()
    pts = np.array([[r[f] for f in features] for r in rows], float)
    cent = np.array(centers)
    d = ((pts[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    assert [r["cluster"] for r in rows] == list(d.argmin(axis=1))
    for j in range(len(centers)):
        members = pts[[r["cluster"] == j for r in rows]]
        if len(members):
            assert members.mean(axis=0) == pytest.approx(cent[j])
    assert [list(c) for c in centers] == sorted(list(c) for c in centers)


def test_kmeans_recovers_blobs_and_obeys_laws(spark):
    rng = np.random.default_rng(0)
    centres = [(10, 10), (60, 20), (30, 80)]
    rows = [(float(cx + rng.normal()), float(cy + rng.normal())) for cx, cy in centres for _ in range(50)]
    df = spark.createDataFrame(rows, "x double, y double")
    labelled, centers, wcss = SG.fit_kmeans(df, ["x", "y"], 3)
    _laws(labelled, ["x", "y"], centers)
    found = sorted(tuple(round(v) for v in c) for c in centers)
    assert all(abs(a - b) <= 1 for f, c in zip(found, sorted(centres)) for a, b in zip(f, c))


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (5.0, 5.0)], "x double, y double")
    labelled, centers, wcss = SG.fit_kmeans(df, ["x", "y"], 4)
    assert len(centers) == 2 and wcss == 0.0
    _laws(labelled, ["x", "y"], centers)


def test_elbow_k1_is_exact(spark):
    rows = [(float(i), float(i * i % 7)) for i in range(30)]
    df = spark.createDataFrame(rows, "x double, y double")
    curve = dict(SG.elbow(df, ["x", "y"], ks=[1, 2, 30]))
    pts = np.array(rows)
    assert curve[1] == pytest.approx(((pts - pts.mean(axis=0)) ** 2).sum())
    assert curve[30] == 0.0 and curve[2] < curve[1]


def test_as_many_clusters_as_distinct_points_under_heavy_repeats(spark):
    distinct = [(0, 0), (0, 1), (5, 5), (5, 6), (9, 0), (9, 1)]
    rows = [p for i, p in enumerate(distinct) for _ in range(1 if i else 5000)]
    df = spark.createDataFrame(rows, "x int, y int")
    for seed in range(4):
        labelled, centers, wcss = SG.fit_kmeans(df, ["x", "y"], 6, seed=seed)
        assert len(centers) == 6 and wcss == 0.0
        assert labelled.select("cluster").distinct().count() == 6


def test_the_price_model_does_not_depend_on_partitioning(spark):
    rows = [("Female" if i % 3 else "Male", 18 + i % 50, float(i * 37 % 1000) + 0.07) for i in range(3000)]
    df = spark.createDataFrame(rows, "gender string, age int, price double")
    models = [RG.fit_price_model(df.repartition(n), ["gender", "age"]) for n in (1, 7, 16)]
    assert models[0] == models[1] == models[2]
