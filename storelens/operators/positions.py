"""Global row positions without moving every row to one task.

An unpartitioned ``row_number()`` window sends the whole table through a single
task.  Instead the rows are range-partitioned on the ordering, sorted within each
partition, numbered locally and written once to the shared work folder; a small table
of per-partition counts then gives each partition its starting offset.  Counting and
numbering must see the same ranges, and Spark draws new range bounds whenever it plans a
range partitioning again, so both read the written rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import write_once

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def with_position(df: DataFrame, order_by: Sequence[Column], name: str = "position",
                  group_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position following ``order_by`` (within each ``group_by`` group).

    ``order_by`` must be a total order, or rows it cannot tell apart must be identical,
    so that positions do not depend on how rows arrive.  Group columns sort ascending
    with NULLs first.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_by] + list(order_by)
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)))
    ranged = write_once(ranged, "positions")
    groups = list(group_by)
    counts = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"))
    # start of each group inside its partition, and rows of the group in earlier partitions
    in_part = Window.partitionBy("_pid").orderBy(*[F.col(g).asc_nulls_first() for g in groups]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    across = (Window.partitionBy(*[F.col(g) for g in groups]) if groups else Window.partitionBy()) \
        .orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *groups,
        F.coalesce(F.sum("_n").over(in_part), F.lit(0)).alias("_start"),
        F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before"))
    join_keys = ["_pid"] + groups
    if groups:
        joined = ranged.join(offsets.withColumnsRenamed({k: f"_o{k}" for k in join_keys}),
                             [ranged["_pid"] == F.col("_o_pid")] +
                             [ranged[g].eqNullSafe(F.col(f"_o{g}")) for g in groups])
        joined = joined.drop(*[f"_o{k}" for k in join_keys])
    else:
        joined = ranged.join(offsets, "_pid")
    pos = F.col("_before") + F.col("_local") - F.col("_start") + F.lit(1)
    return joined.withColumn(name, pos.cast("long")).drop("_pid", "_local", "_start", "_before")
