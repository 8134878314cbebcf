"""Statistics against numpy on the same values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storelens.operators import profiling as PF


def test_histogram_and_density(spark):
    vals = [1, 2, 2, 3, 5, 8, 13, 21, None, 34]
    df = spark.createDataFrame([(v, 7) for v in vals], "a int, c int")
    hist = {(r.column_name, r.bin): r for r in PF.histogram(df, ["a", "c"]).collect()}
    x = np.array([v for v in vals if v is not None], float)
    counts, edges = np.histogram(x, bins=32)
    assert [hist[("a", i)]["count"] for i in range(32)] == list(counts)
    w = edges[1] - edges[0]
    assert hist[("a", 0)]["density"] == pytest.approx(counts[0] / (len(x) * w))
    assert hist[("c", 0)]["lower"] == 6.5 and sum(hist[("c", i)]["count"] for i in range(32)) == 10
    dens = {r.point: r for r in PF.density_curve(df, ["a", "c"]).collect()}
    assert len(dens) == 100
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 100)
    expect = [np.exp(-((g - x) / h) ** 2 / 2).sum() / (len(x) * h * math.sqrt(2 * math.pi)) for g in grid]
    assert [dens[i]["density"] for i in range(100)] == pytest.approx(expect, rel=1e-9)
    assert [dens[i]["x"] for i in range(100)] == pytest.approx(list(grid))


def test_describe_and_correlation(spark):
    rows = [(float(i), float(i % 4), 3.0, None if i % 5 == 0 else float(2 * i + 1)) for i in range(21)]
    df = spark.createDataFrame(rows, "a double, b double, k double, n double")
    d = {r.column_name: r for r in PF.describe_numeric(df, ["a", "n"]).collect()}
    a = np.arange(21.0)
    assert d["a"]["q25"] == np.quantile(a, 0.25) and d["a"]["std"] == pytest.approx(a.std(ddof=1))
    approx = {r.column_name: r for r in PF.describe_numeric(df, ["a"], exact=False).collect()}
    assert approx["a"]["q50"] in set(a)
    corr = {(r.col_a, r.col_b): r.corr for r in PF.correlation_matrix(df, ["a", "b", "k", "n"]).collect()}
    assert corr[("a", "k")] is None and corr[("k", "k")] is None
    assert corr[("a", "a")] == pytest.approx(1.0)
    assert corr[("a", "b")] == pytest.approx(np.corrcoef(a, a % 4)[0, 1])
    assert corr[("a", "b")] == pytest.approx(corr[("b", "a")])


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_quantiles_match_numpy(spark, parts):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, 501)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(parts)
    x = np.array([v for v in vals if v is not None])
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert PF.exact_quantiles(df, "x", probs) == pytest.approx(list(np.quantile(x, probs)))
    cum = {r.v: r._before for r in PF.running_totals(
        df.groupBy("x").count().withColumnRenamed("x", "v").filter("v IS NOT NULL"), "v", num_partitions=parts).collect()}
    assert cum == {v: int((x < v).sum()) for v in set(x)}


def test_histogram_counts_agree_with_reported_edges(spark):
    vals = [round(0.1 * i, 1) for i in range(0, 97)] + [3.3, 6.6, 9.6]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    bins = sorted(PF.histogram(df, ["a"]).collect(), key=lambda r: r.bin)
    for r in bins:
        last = r.bin == len(bins) - 1
        inside = [v for v in vals if r.lower <= v < r.upper or (last and v == r.upper)]
        assert r["count"] == len(inside), r
    assert sum(r["count"] for r in bins) == len(vals)
