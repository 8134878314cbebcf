"""Column profiles and statistics: counts, summaries, histograms, densities, correlations.

Each statistic is one aggregation pass over the rows (several columns side by side),
followed by small reshaping of the aggregated result.  Nothing per row reaches the
driver.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import write_once

HIST_BINS = 32
DENSITY_POINTS = 100


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table; one count job per table, unioned."""
    parts = [df.select(F.lit(name.lower()).alias("table_name"),
                       F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null and rows for every column, in one pass."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(cols)]))
    return counts.select(stack, F.col("_rows").alias("rows"))


def running_totals(counts: DataFrame, key: str, weight: str = "count", group_by: tuple[str, ...] = (),
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``_before``: the total ``weight`` of the rows with a smaller ``key`` (within
    the same ``group_by`` group).

    Rows are range-partitioned on (group, key); a window over each range partition adds
    up its own rows in order, and a small table of per-partition totals (one row per
    partition and group) gives each partition its offset.  No task sees more than its
    range, and nothing leaves the JVM.
    """
    spark = counts.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_by)
    ranged = counts.repartitionByRange(n, *groups, key).withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid", *groups).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    # written once: planned twice, the range partitioning would draw two sets of bounds
    local = write_once(ranged.withColumn("_local", F.coalesce(F.sum(weight).over(local_w), F.lit(0))), "running_totals")
    totals = local.groupBy("_pid", *groups).agg(F.sum(weight).alias("_t"))
    across = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups, F.coalesce(F.sum("_t").over(across), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), ["_pid", *groups]) \
        .select(*counts.columns, (F.col("_off") + F.col("_local")).cast("long").alias("_before"))


def exact_quantiles_by_column(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list]:
    """Quantiles (linear interpolation at (count - 1) x p between sorted values) of
    several columns together.

    Works on (column, value, multiplicity) rows and their running totals, so no task
    holds all values of a column; only the values at the needed ranks (two per
    probability and column) reach the driver.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]))) \
        .filter(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("count"))
    totals = {r[0]: r[1] for r in counts.groupBy("column_name").agg(F.sum("count")).collect()}
    out: dict[str, list] = {c: [None] * len(probs) for c in columns}
    wanted = {c: sorted({r for p in probs for r in (math.floor((n - 1) * p), math.ceil((n - 1) * p))})
              for c, n in totals.items() if n}
    if not wanted:
        return out
    cum = running_totals(counts, "v", group_by=("column_name",))
    hit = F.lit(False)
    for c, ranks in wanted.items():
        for r in ranks:
            hit = hit | ((F.col("column_name") == c) & (F.col("_before") <= r) & (F.col("_before") + F.col("count") > r))
    found = cum.filter(hit).select("column_name", "v", "_before", "count").collect()

    def at(c: str, rank: int) -> float:
        for name, v, before, cnt in found:
            if name == c and before <= rank < before + cnt:
                return v
        raise ValueError(f"rank {rank} of {c} not found")

    for c, n in totals.items():
        if not n:
            continue
        vals = []
        for p in probs:
            pos = (n - 1) * p
            lo, hi = math.floor(pos), math.ceil(pos)
            vals.append(at(c, lo) + (at(c, hi) - at(c, lo)) * (pos - lo))
        out[c] = vals
    return out


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles of one column (see ``exact_quantiles_by_column``)."""
    return exact_quantiles_by_column(df, [column], probs)[column]


def describe_numeric(df: DataFrame, columns: list[str], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max for each column.

    Exact quartiles interpolate linearly at (count - 1) x p (``exact_quantiles``, which
    stays distributed); with ``exact=False`` they come from ``percentile_approx``, a
    value of the column within about 1/accuracy of the rank, in the same single pass.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        parts = [F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                 F.stddev_samp(x).alias("std"), F.min(x).alias("min")]
        if not exact:
            parts.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"))
        aggs.append(F.struct(*parts, F.max(x).alias("max")).alias(f"_s{i}"))
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(columns))])))
    if exact:
        spark = df.sparkSession
        by_col = exact_quantiles_by_column(df, columns, [0.25, 0.5, 0.75])
        qs = [(c, *by_col[c]) for c in columns]
        quart = spark.createDataFrame(qs, "column_name string, q25 double, q50 double, q75 double")
        return long.join(F.broadcast(quart), "column_name").select(
            "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    return long.select("column_name", "count", "mean", "std", "min",
                       F.col("q")[0].cast("double").alias("q25"), F.col("q")[1].cast("double").alias("q50"),
                       F.col("q")[2].cast("double").alias("q75"), "max")


def histogram(df: DataFrame, columns: list[str], bins: int = HIST_BINS) -> DataFrame:
    """Equal-width density histograms with every bin present, one block per column.

    The range is [min, max] (widened by 0.5 each side when min = max); the last bin
    also holds the maximum.  One pass finds the ranges, a second counts per bin; the
    bin grid is generated from the range, so empty bins appear with 0.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns]))) \
        .filter(F.col("x").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("x").alias("mn"), F.max("x").alias("mx"),
                                             F.count(F.lit(1)).alias("n"))
    ranges = ranges.select(
        "column_name", "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # one row per column and per distinct value: the bin search runs on distinct values
    values = long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c"))
    # the division can round across an edge; nudge the bin so that the value lies in
    # [lo + bin w, lo + (bin + 1) w), the same edges the output reports
    raw_bin = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int")
    lower = F.col("lo") + F.col("_b") * F.col("w")
    upper = F.col("lo") + (F.col("_b") + 1) * F.col("w")
    fixed = F.when(F.col("x") < lower, F.col("_b") - 1).when(F.col("x") >= upper, F.col("_b") + 1) \
        .otherwise(F.col("_b"))
    binned = values.join(F.broadcast(ranges), "column_name").withColumn("_b", raw_bin) \
        .select("column_name", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"), "c")
    counts = binned.groupBy("column_name", "bin").agg(F.sum("c").alias("count"))
    grid = ranges.select("column_name", "n", "lo", "w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    out = out.join(ranges.select("column_name", "n", "w"), "column_name")
    return out.select("column_name", "bin", "lower", "upper", "count",
                      (F.col("count") / (F.col("n") * F.col("w"))).alias("density")) \
        .orderBy("column_name", "bin")


def density_curve(df: DataFrame, columns: list[str], points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` from min - 3h to max + 3h.

    Bandwidth h = s x n^(-1/5) (Scott's rule, s the sample deviation).  Values are
    first reduced to (value, multiplicity); each distinct value then adds its kernel to
    the fixed grid points, and partial aggregation sums per point before the shuffle.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns]))) \
        .filter(F.col("x").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
        F.min("x").alias("mn"), F.max("x").alias("mx"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)) \
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.select(
        "column_name", "n", "h", (F.col("mn") - 3 * F.col("h")).alias("g0"),
        ((F.col("mx") - F.col("mn") + 6 * F.col("h")) / (points - 1)).alias("step"))
    # (value, multiplicity) per column; stats has one row per column, so it is broadcast
    values = long.groupBy("column_name", F.col("x").alias("xi")).agg(F.count(F.lit(1)).alias("m"))
    spread = values.join(F.broadcast(stats), "column_name").select(
        "column_name", "xi", "m", "n", "h", "g0", "step",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("g0") + F.col("point") * F.col("step")
    z = (x - F.col("xi")) / F.col("h")
    kern = F.col("m") * F.exp(-z * z / 2) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    dens = spread.groupBy("column_name", "point").agg(
        F.sum(kern).alias("density"), F.first(x).alias("x"))
    return dens.select("column_name", F.col("point").cast("int"), "x", "density") \
        .orderBy("column_name", "point")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    NULL with fewer than 2 such rows or a constant column (division by a zero deviation
    is caught instead of raising).  One aggregation computes every pair.
    """
    aggs = []
    for a, b in product(columns, columns):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        corr = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
        aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.when(F.count(xa) >= 2, corr).alias("corr")).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[F.col(f"{a}__{b}") for a, b in product(columns, columns)])))
