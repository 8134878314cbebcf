"""Cross-validation of price regressions on several feature sets.

Least squares needs only sums of products.  One aggregation gives these sums per fold and for
all features at once; the fit that leaves a fold out uses the sums of the others, and a smaller
feature set uses fewer of them.  A second pass scores every row under all feature sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURE_SETS = (("gender", "age"), ("gender", "age", "payment_method"),
                ("gender", "age", "payment_method", "category", "shopping_mall", "quantity", "month", "year"))
FOLDS = 5


def rank_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of text columns with their 0-based rank in code-point order: (name, value, rank)."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns]))
    return df.select(pairs).distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("name").orderBy("value")) - 1)


def encode_ranks(df: DataFrame, columns: list[str], ranks: DataFrame) -> DataFrame:
    """Replace each text column by the rank of its value."""
    for c in columns:
        own = ranks.where(F.col("name") == c).select(F.col("value").alias(c), F.col("rank").alias("_rank"))
        df = df.join(own, c).drop(c).withColumnRenamed("_rank", c)
    return df


def fold_of(columns: list[str], folds: int = FOLDS, seed: int = 0) -> Column:
    """A row's fold: a seeded hash of its values, whatever its place in the table."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(folds)).cast("int")


def _fit(sums: dict[tuple[int, int], int], chosen: list[int], target: int) -> list[float]:
    """Intercept and slopes from sums of products; index 0 is the constant 1.

    The sums are whole numbers, so nothing is lost before the division.
    """
    n = sums[0, 0]
    if not n:
        return [0.0] * (len(chosen) + 1)

    def covariance(i: int, j: int) -> float:
        return (n * sums[min(i, j), max(i, j)] - sums[0, i] * sums[0, j]) / n ** 2

    left = np.array([[covariance(i, j) for j in chosen] for i in chosen])
    slopes = np.linalg.lstsq(left, np.array([covariance(i, target) for i in chosen]), rcond=None)[0].tolist()
    return [sums[0, target] / n - sum(b * sums[0, i] / n for b, i in zip(slopes, chosen)), *slopes]


def cross_validate(rows: DataFrame, feature_sets=FEATURE_SETS, target: str = "price", folds: int = FOLDS) -> DataFrame:
    """Errors of each feature set over all rows, every row predicted without its own fold.

    ``rows`` has whole-number features, the target with two decimals and ``fold``, none NULL.
    ``best`` marks the lowest rmse, ties to the set named first.  Without rows the errors are NULL.
    """
    names = list(dict.fromkeys(f for s in feature_sets for f in s))
    whole = [F.lit(1), *[F.col(f) for f in names], F.col(target).cast("decimal(18,2)") * 100]
    size = len(whole)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    values = rows.select("fold", *[c.cast("decimal(18,0)").alias(f"v{i}") for i, c in enumerate(whole)])
    found = {r["fold"]: r for r in values.groupBy("fold").agg(
        *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"s{i}_{j}") for i, j in pairs]).collect()}
    by_fold = {k: {(i, j): int(r[f"s{i}_{j}"]) for i, j in pairs} for k, r in found.items()}
    total = {p: sum(s[p] for s in by_fold.values()) for p in pairs}
    n = total[0, 0]
    y = F.col(target).cast("decimal(18,2)").cast("double")
    errors = []
    for k, features in enumerate(feature_sets):
        chosen = [1 + names.index(f) for f in features]
        predicted = F.lit(None).cast("double")
        for fold, own in by_fold.items():
            intercept, *slopes = _fit({p: total[p] - own[p] for p in pairs}, chosen, size - 1)
            line = F.lit(intercept / 100)
            for b, f in zip(slopes, features):
                line = line + F.lit(b / 100) * F.col(f)
            predicted = F.when(F.col("fold") == fold, line).otherwise(predicted)
        off = y - predicted
        # Rounded to decimals, the sums don't depend on how the rows are spread.
        errors += [F.sum(F.abs(off).cast("decimal(28,8)")).alias(f"abs{k}"), F.sum((off * off).cast("decimal(38,8)")).alias(f"sq{k}")]
    sums = rows.agg(*errors).first()
    spread = (n * total[size - 1, size - 1] - total[0, size - 1] ** 2) / n / 10_000 if n else 0
    out = []
    for k, features in enumerate(feature_sets):
        squares = float(sums[f"sq{k}"]) if n else None
        out.append((",".join(features), n, float(sums[f"abs{k}"]) / n if n else None, (squares / n) ** 0.5 if n else None,
                    1 - squares / spread if spread else None))
    best = min(range(len(out)), key=lambda k: out[k][3]) if n else None
    return rows.sparkSession.createDataFrame([(*r, k == best) for k, r in enumerate(out)],
                                             "feature_set string, n_rows long, mae double, rmse double, r2 double, best boolean")
