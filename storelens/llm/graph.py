"""Connected components over links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import stage


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component_id``.

    ``links`` has two bigint columns ``a`` and ``b``; self links, repeats and nulls are
    ignored.  Ids without a link to another id are left out.  Each round points every
    neighbour of an id at the smallest id around it (large star, then small star), until
    all components are stars; the rounds grow with the logarithm of the longest chain.
    Only one row of sums per round reaches the driver.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct(), job)
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.col("lo").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(
                edges.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct())
        before = now
        around = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = (around.join(lowest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                .distinct())
        wide = stage(wide, job)
        least = wide.groupBy("hi").agg(F.min("lo").alias("m"))
        narrow = wide.join(least, "hi")
        edges = stage(narrow.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                      .union(least.select("hi", F.col("m").alias("lo"))).distinct(), job)
