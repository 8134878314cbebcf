"""Price regression: encode, split, scale, fit, evaluate, save, load and score.

* Encoding uses fixed codes (Female 0, Male 1; Cash 0, Credit Card 1, Debit Card 2).
* The split is a seeded hash of the row's values, so it does not depend on
  partitioning, row order or reruns.
* Features are z-scored with the *training* mean and population deviation (a zero
  deviation counts as 1) and the fit is ordinary least squares with intercept, solved
  from the normal equations built by one aggregation (only a d x d system reaches the
  driver).
* The saved model is a one-row table of parameters; scoring is a column expression,
  so it runs inside whole-stage code generation with no Python on executors.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GENDER_CODES = {"Female": 0, "Male": 1}
PAYMENT_CODES = {"Cash": 0, "Credit Card": 1, "Debit Card": 2}
FEATURE_SOURCES = {"gender": ("gender", GENDER_CODES), "payment": ("payment_method", PAYMENT_CODES)}


def code_column(column: str, codes: dict[str, int]) -> Column:
    expr = None
    for label, code in codes.items():
        cond = F.col(column) == F.lit(label)
        expr = F.when(cond, F.lit(float(code))) if expr is None else expr.when(cond, F.lit(float(code)))
    return expr


def encode(df: DataFrame, features: list[str]) -> DataFrame:
    """Add a numeric ``f_<name>`` column per feature: coded categories, ages as doubles."""
    out = df
    for f in features:
        if f in FEATURE_SOURCES:
            src, codes = FEATURE_SOURCES[f]
            out = out.withColumn(f"f_{f}", code_column(src, codes))
        else:
            out = out.withColumn(f"f_{f}", F.col(f).cast("double"))
    return out


def split_flag(df: DataFrame, seed: int = 0, test_share: float = 0.2,
               columns: list[str] | None = None) -> Column:
    """is_test: a fixed function of the seed and the row's values.

    xxhash64 of (seed, values) taken modulo 10,000 and compared with the share gives
    about ``test_share`` of rows in the test split; a different seed moves rows.
    """
    cols = columns or df.columns
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(10000))
    return bucket < F.lit(int(round(test_share * 10000)))


@dataclass
class PriceModel:
    features: list[str]
    means: list[float]
    scales: list[float]
    intercept: float
    coefficients: list[float]
    target: str = "price"
    codes: dict = field(default_factory=lambda: {"gender": GENDER_CODES, "payment": PAYMENT_CODES})

    def prediction(self) -> Column:
        """intercept + sum of coefficient x (feature - mean) / scale, as an expression."""
        expr = F.lit(self.intercept)
        for f, m, s, b in zip(self.features, self.means, self.scales, self.coefficients):
            expr = expr + F.lit(b) * (F.col(f"f_{f}") - F.lit(m)) / F.lit(s)
        return expr

    def score(self, df: DataFrame) -> DataFrame:
        return encode(df, self.features).withColumn("prediction", self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters (codes, scaling constants, coefficients, names) as JSON."""
        spark.range(0, 1, 1, 1).select(F.lit(json.dumps(asdict(self))).alias("model")) \
            .write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PriceModel":
        text = spark.read.text(path).first()[0]
        return PriceModel(**json.loads(text))


def fit_price_model(train: DataFrame, features: list[str], target: str = "price") -> PriceModel:
    """Least squares with intercept on z-scored features of the training rows.

    Features are whole numbers and the target has two decimals, so one aggregation of
    exact sums of products gives the same means, deviations and covariances however the
    rows are partitioned.  The normal equations Cov(x) b = Cov(x, y) are then a d x d
    system solved on the driver.  On z-scored features the slopes are b times the
    deviations and the intercept is the mean target.
    """
    import numpy as np

    d = len(features)
    whole = [F.col(f"f_{f}").cast("decimal(18,0)") for f in features] + [(F.col(target).cast("decimal(18,2)") * 100).cast("decimal(18,0)")]
    enc = encode(train, features).select(*[c.alias(f"v{i}") for i, c in enumerate(whole)]).dropna()
    pairs = [(i, j) for i in range(d + 1) for j in range(i, d + 1)]
    row = enc.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"v{i}").alias(f"s{i}") for i in range(d + 1)],
                  *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"s{i}_{j}") for i, j in pairs]).first()
    n = row["n"]
    if not n:
        raise ValueError("no training rows")
    total = [int(row[f"s{i}"]) for i in range(d + 1)]
    # whole numbers until the division, so nothing is lost to cancellation
    cov = {(i, j): (n * int(row[f"s{i}_{j}"]) - total[i] * total[j]) / n ** 2 for i, j in pairs}
    means = [total[i] / n for i in range(d)]
    scales = [cov[i, i] ** 0.5 or 1.0 for i in range(d)]
    left = np.array([[cov[min(i, j), max(i, j)] for j in range(d)] for i in range(d)])
    slopes = np.linalg.lstsq(left, np.array([cov[i, d] / 100 for i in range(d)]), rcond=None)[0]
    return PriceModel(features=features, means=means, scales=scales, intercept=total[d] / n / 100,
                      coefficients=[float(b * sc) for b, sc in zip(slopes, scales)], target=target)


def regression_metrics(scored: DataFrame, target: str = "price") -> DataFrame:
    """mae, mse, rmse and r2 = 1 - SSE/SST over the scored rows, in one pass."""
    y = F.col(target).cast("double")
    r = y - F.col("prediction")
    agg = scored.agg(F.avg(F.abs(r)).alias("mae"), F.avg(r * r).alias("mse"),
                     F.sum(r * r).alias("sse"), F.var_pop(y).alias("vy"), F.count(y).alias("n"))
    return agg.select("mae", "mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("vy") * F.col("n"))).alias("r2"))


def label_encode(df: DataFrame, columns: list[str], suffix: str = "") -> DataFrame:
    """Replace each category by its 0-based rank among the column's values in sorted
    order (MLlib ``StringIndexer``; labels are counted on executors, only the sorted
    label list reaches the driver).  NULLs stay NULL."""
    from pyspark.ml.feature import StringIndexer

    outs = [f"_{c}_idx" for c in columns]
    model = StringIndexer(inputCols=columns, outputCols=outs, stringOrderType="alphabetAsc",
                          handleInvalid="keep").fit(df)
    coded = model.transform(df)
    for c, o in zip(columns, outs):
        coded = coded.withColumn(c + suffix, F.when(F.col(c).isNotNull(), F.col(o).cast("int"))).drop(o)
    return coded


def purchase_features(clean: DataFrame) -> DataFrame:
    """Model inputs from purchase lines: the invoice date split into text day, month and
    year, of which month and year are kept; ids and the date dropped; gender, category,
    payment method and mall label-encoded."""
    from storelens.functions.dates import split_date_parts

    text_date = F.date_format("invoice_day", "d/M/yyyy")
    parts = split_date_parts(text_date)
    out = clean.select("*", *parts).drop("customer_id", "invoice_no", "day", "invoice_day", "invoice_date")
    out = out.drop(*[c for c in ("ingested_at",) if c in out.columns])
    return label_encode(out, ["gender", "category", "payment_method", "shopping_mall"])
