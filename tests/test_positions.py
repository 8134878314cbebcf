"""Global positions do not depend on partitioning and match a plain sort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.operators.positions import with_position


@pytest.mark.parametrize("parts", [1, 7])
def test_positions_match_sort(spark, parts):
    rows = [(i, (i * 37) % 11 if i % 5 else None, f"g{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v int, g string").repartition(parts)
    got = {r.id: r.position for r in with_position(df, [F.asc_nulls_first("v"), F.asc("id")],
                                                    num_partitions=parts).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


@pytest.mark.parametrize("parts", [1, 7])
def test_grouped_positions(spark, parts):
    rows = [(i, (i * 13) % 7, "hot" if i % 3 else f"g{i % 2}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v int, g string").repartition(parts)
    got = {r.id: r.p for r in with_position(df, [F.desc("v"), F.asc("id")], name="p", group_by=["g"],
                                             num_partitions=parts).collect()}
    for g in {r[2] for r in rows}:
        members = sorted([r for r in rows if r[2] == g], key=lambda r: (-r[1], r[0]))
        assert [got[r[0]] for r in members] == list(range(1, len(members) + 1))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_hold_beyond_the_size_that_range_bounds_are_sampled_from(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 300_000
        df = spark.range(n).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"), F.lit("wide text").alias("t")).repartition(7)
        got = with_position(df, [F.asc("v"), F.asc("id")], num_partitions=16).toPandas().sort_values("position")
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert got["position"].tolist() == list(range(1, n + 1))
    assert got["id"].tolist() == got.sort_values(["v", "id"])["id"].tolist()
