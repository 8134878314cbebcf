"""Price regression jobs over the clean purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import model_selection as MS
from storelens.operators import purchases as P
from storelens.operators import regression as RG
from storelens.session import new_run_dir, write_once
from storelens.sources.tables import read_table

SPLIT_COLUMNS = ["invoice_no", "customer_id", "category", "quantity", "price", "invoice_day", "ingested_at"]


def split_purchases(spark: SparkSession, data_dir: str, seed: int = 0, test_share: float = 0.2) -> DataFrame:
    """Every clean purchase line once, with is_test from a seeded hash of its values."""
    clean = P.clean_purchases(read_table(spark, data_dir, "purchase_history"))
    return clean.withColumn("is_test", RG.split_flag(clean, seed, test_share, P.CLEAN_COLUMNS))


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase lines as model inputs: text day/month/year, label-encoded categories."""
    clean = P.clean_purchases(read_table(spark, data_dir, "purchase_history")).drop("month", "year")
    return RG.purchase_features(clean)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 0, test_share: float = 0.2) -> DataFrame:
    """Every clean purchase line with a seeded, partition-independent is_test flag."""
    return split_purchases(spark, data_dir, seed, test_share).select(*SPLIT_COLUMNS, "is_test")


def _eligible(spark, data_dir, features, seed, test_share):
    rows = split_purchases(spark, data_dir, seed, test_share)
    for f in features:
        rows = rows.filter(F.col(RG.FEATURE_SOURCES.get(f, (f,))[0]).isNotNull())
    return rows


def train_and_evaluate(spark: SparkSession, data_dir: str, features: list[str], out_dir: str,
                       seed: int = 0, test_share: float = 0.2):
    """Fit on the training rows, score the test rows; save the model, the split and the
    metrics row.  The eligible rows with their is_test flag are written once (this is
    the record of the split) and every later step reads them back."""
    path = f"{out_dir}/split"
    _eligible(spark, data_dir, features, seed, test_share).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    model = RG.fit_price_model(rows.filter(~F.col("is_test")), features)
    model.save(spark, f"{out_dir}/model")
    m = RG.regression_metrics(model.score(rows.filter(F.col("is_test")))).first()
    counts = rows.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count(F.when(F.col("is_test"), 1)).alias("n_test")).first()
    coef = {f"coef_{f}": float(b) for f, b in zip(features, model.coefficients)}
    row = {"n_rows": int(counts["n_rows"]), "n_test": int(counts["n_test"]),
           "intercept": float(model.intercept), **coef,
           **{k: (None if m[k] is None else float(m[k])) for k in ["mae", "mse", "rmse", "r2"]}}
    cols = ["n_rows", "n_test", "intercept", *coef.keys(), "mae", "mse", "rmse", "r2"]
    schema = ", ".join(f"{c} {'bigint' if c.startswith('n_') else 'double'}" for c in cols)
    result = spark.createDataFrame([tuple(row[c] for c in cols)], schema)
    result.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return model, spark.read.parquet(f"{out_dir}/metrics")


def price_regression_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, evaluate and save the price model on gender and age; the metrics row."""
    out = out_dir or new_run_dir(spark, "price_regression")
    return train_and_evaluate(spark, data_dir, ["gender", "age"], out)[1]


def regression_fit_payment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price model on gender, age and an ordinal payment code; the metrics row."""
    out = out_dir or new_run_dir(spark, "price_regression_payment")
    return train_and_evaluate(spark, data_dir, ["gender", "age", "payment"], out)[1]


def price_regression_score(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every distinct valid (gender, age) with the saved model, loaded from storage,
    and write the scored rows.

    Without ``model_dir`` the training job runs first and its saved model is loaded.
    """
    if model_dir is None:
        model_dir = new_run_dir(spark, "price_regression")
        train_and_evaluate(spark, data_dir, ["gender", "age"], model_dir)
    model = RG.PriceModel.load(spark, f"{model_dir}/model")
    pairs = (P.normalise_purchases(read_table(spark, data_dir, "purchase_history"))
             .select("gender", "age").filter(F.col("gender").isNotNull() & F.col("age").isNotNull())
             .distinct())
    return write_once(model.score(pairs).select("gender", "age", F.col("prediction").alias("predicted_price")),
                      "price_scores")


def price_payment_score(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every distinct (gender, age, payment method) with the saved payment model, and
    write the scored rows.  An unknown gender or payment method counts as code 0.

    Without ``model_dir`` the training job runs first and its saved model is loaded.
    """
    if model_dir is None:
        model_dir = new_run_dir(spark, "price_regression_payment")
        train_and_evaluate(spark, data_dir, ["gender", "age", "payment"], model_dir)
    model = RG.PriceModel.load(spark, f"{model_dir}/model")
    keys = ["gender", "age", "payment_method"]
    found = (P.normalise_purchases(read_table(spark, data_dir, "purchase_history"))
             .select(*keys).filter(F.col("age").isNotNull()).distinct())
    coded = RG.encode(found, model.features).fillna(0.0, ["f_gender", "f_payment"])
    return write_once(coded.select(*keys, model.prediction().alias("predicted_price")), "price_payment_scores")


def actual_vs_predicted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Actual and predicted price of every training row of the gender-and-age model.

    The model is fitted on the training rows and saved; the same cached rows are then
    scored, so the clean purchase lines are computed once.
    """
    out = out_dir or new_run_dir(spark, "price_regression")
    features = ["gender", "age"]
    train = _eligible(spark, data_dir, features, 0, 0.2).filter(~F.col("is_test"))
    cols = ["invoice_no", "customer_id", "category", "gender", "age", "price"]
    train.select(*cols).write.mode("overwrite").parquet(f"{out}/training_rows")
    rows = spark.read.parquet(f"{out}/training_rows")
    model = RG.fit_price_model(rows, features)
    model.save(spark, f"{out}/model")
    return model.score(rows).select("invoice_no", "customer_id", "category", "gender", "age",
                                    F.col("price").alias("actual"), F.col("prediction").alias("predicted"))


def price_model_selection(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cross-validated errors of price regressions on three sets of purchase features."""
    features = list(dict.fromkeys(f for s in MS.FEATURE_SETS for f in s))
    clean = P.clean_purchases(read_table(spark, data_dir, "purchase_history")).dropna(subset=features)
    rows = write_once(clean.select(*features, "price", MS.fold_of(P.LINE_COLUMNS, seed=seed).alias("fold")), "price_folds")
    texts = ["gender", "payment_method", "category", "shopping_mall"]
    ranks = write_once(MS.rank_values(rows, texts), "price_ranks")
    return MS.cross_validate(write_once(MS.encode_ranks(rows, texts, ranks), "price_features"))
