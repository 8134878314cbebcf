"""Purchase jobs: ingest of raw purchase lines, the eleven reports and column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import customers as C
from storelens.operators import outlook as O
from storelens.operators import profiling
from storelens.operators import purchases as P
from storelens.operators.records import head_rows as _head, load_order, tail_rows as _tail
from storelens.operators.spellings import column_spellings
from storelens.session import new_run_dir, write_once
from storelens.sources.tables import read_table

NUMERIC_COLUMNS = ["age", "quantity", "price"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_history")


# --- ingest -----------------------------------------------------------------------------

def run_purchase_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the clean purchase table and the quarantine under ``out_dir``.

    Both are plain overwrites of derived data, so a rerun on the same input leaves the
    same tables.
    """
    raw = _raw(spark, data_dir)
    clean = P.clean_purchases(raw)
    quarantine = P.quarantine_rows(raw)
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}
    clean.write.mode("overwrite").parquet(paths["clean"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def purchase_history_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean purchase lines (normalised, validated, repeated deliveries merged), as written."""
    out = out_dir or new_run_dir(spark, "purchase_history_ingest")
    paths = run_purchase_ingest(spark, data_dir, out)
    return spark.read.parquet(paths["clean"]).select(*P.CLEAN_COLUMNS)


def purchase_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw purchase rows each validation rule rejected, per load month."""
    return P.quarantine_summary(_raw(spark, data_dir))


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean purchase lines, computed without writing (for jobs built on them)."""
    return P.clean_purchases(_raw(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase: how many bought again in each later month."""
    return C.customer_retention(clean_purchases(spark, data_dir))


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recently, how often and how much each customer bought, and what they buy most."""
    return C.customer_value_profile(write_once(clean_purchases(spark, data_dir).select(
        "customer_id", "invoice_no", "invoice_day", "category", "quantity", "price"), "customer_lines"))


def sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's sales was known how many months later."""
    return O.sales_completeness(clean_purchases(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each category in the coming twelve months, by the rule that did best last year."""
    return O.sales_forecast(clean_purchases(spark, data_dir))


def purchase_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories and malls as stored, with the main spelling of each."""
    return column_spellings(_raw(spark, data_dir), ["category", "shopping_mall"])


# --- reports over the table as stored ----------------------------------------------------

def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per gender value as stored, most frequent first."""
    return P.gender_distribution(_raw(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per age, by age (every stored row counts)."""
    return P.age_distribution(_raw(spark, data_dir))


def age_distribution_range(spark: SparkSession, data_dir: str, from_age: int = 30,
                           to_age: int = 50) -> DataFrame:
    """Purchase lines per age within [from_age, to_age], by age."""
    return P.age_distribution_range(_raw(spark, data_dir), from_age, to_age)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per category as stored, most frequent first."""
    return P.category_distribution(_raw(spark, data_dir))


def category_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of the price column per category (quantity not applied)."""
    return P.category_spending(_raw(spark, data_dir))


def gender_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per stored (gender, category) pair."""
    return P.gender_category_counts(_raw(spark, data_dir))


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per payment method as stored, most frequent first."""
    return P.payment_distribution(_raw(spark, data_dir))


def mall_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per shopping mall as stored, most frequent first."""
    return P.mall_distribution(_raw(spark, data_dir))


def gender_category_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of the price column per (gender, category)."""
    return P.gender_category_spending(_raw(spark, data_dir))


def age_gender_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines (not distinct invoices) per age and gender."""
    return P.age_gender_frequency(_raw(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales amount per calendar month, all years pooled."""
    return P.monthly_sales(_raw(spark, data_dir))


def year_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales amount per year and month."""
    return P.year_month_sales(_raw(spark, data_dir))


def sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line with its exact sales amount, quantity x price."""
    return P.with_sales_amount(_raw(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all purchase lines, in percent."""
    return P.share_of_total(P.count_by(_raw(spark, data_dir), "category", order=None))


def series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line price per category and gender."""
    return P.series_mean(_raw(spark, data_dir))


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar month with Jan ... Dec labels."""
    return P.month_labels(_raw(spark, data_dir))


REPORTS = {
    "gender_distribution": P.gender_distribution,
    "age_distribution_range": P.age_distribution_range,
    "category_distribution": P.category_distribution,
    "category_spending": P.category_spending,
    "gender_category_counts": P.gender_category_counts,
    "payment_distribution": P.payment_distribution,
    "mall_distribution": P.mall_distribution,
    "gender_category_spending": P.gender_category_spending,
    "age_gender_frequency": P.age_gender_frequency,
    "monthly_sales": P.monthly_sales,
    "year_month_sales": P.year_month_sales,
}


def purchase_report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the eleven purchase reports, write each as its own table, and return
    (report, rows, path) for what was written.

    All reports come from one grouping-sets aggregation over the raw table, written
    once; each report table is then a filter of that small aggregated table.
    """
    out = out_dir or new_run_dir(spark, "purchase_report_suite")
    P.report_aggregates(_raw(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/_aggregates")
    agg = spark.read.parquet(f"{out}/_aggregates")
    written = []
    for name, report in P.reports_from_aggregates(agg).items():
        path = f"{out}/{name}"
        report.coalesce(1).write.mode("overwrite").parquet(path)
        written.append((name, path))
    parts = [spark.read.parquet(p).select(F.lit(n).alias("report"), F.count(F.lit(1)).alias("rows"),
                                          F.lit(p).alias("path")) for n, p in written]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- listings and statistics -------------------------------------------------------------

def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n purchase lines in load order, with positions."""
    raw = _raw(spark, data_dir)
    return _head(raw, load_order(raw, ["ingested_at", "invoice_no"]), n)


def tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last n purchase lines in load order, with their positions in the whole order."""
    raw = _raw(spark, data_dir)
    return _tail(raw, load_order(raw, ["ingested_at", "invoice_no"]), n)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every purchase column."""
    return profiling.profile_columns(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of age, quantity and price."""
    return profiling.describe_numeric(_raw(spark, data_dir), NUMERIC_COLUMNS, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles, in one pass."""
    return profiling.describe_numeric(_raw(spark, data_dir), NUMERIC_COLUMNS, exact=False)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of age, quantity and price."""
    return profiling.correlation_matrix(_raw(spark, data_dir), NUMERIC_COLUMNS)


# --- reference SQL (DuckDB dialect, tables registered as views under their names) ----------

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DAY = ("CASE WHEN regexp_matches(" + _TRIM.format(c="invoice_date") + ", '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        "THEN CAST(try_strptime(" + _TRIM.format(c="invoice_date") + ", '%d/%m/%Y') AS DATE) END").format()
_AMOUNT = "CAST(quantity * CAST(price AS DECIMAL(12,2)) AS DECIMAL(38,2))"


def _count_sql(keys: str, where: str = "", order: str = "") -> str:
    conds = " AND ".join([f"{k.strip()} IS NOT NULL" for k in keys.split(",")] + ([where] if where else []))
    return (f"SELECT {keys}, count(*) AS count FROM purchase_history WHERE {conds} "
            f"GROUP BY {keys}" + (f" ORDER BY {order}" if order else ""))


GENDER_DISTRIBUTION_SQL = _count_sql("gender", order="count DESC, gender")
AGE_DISTRIBUTION_SQL = _count_sql("age", order="age")
AGE_DISTRIBUTION_RANGE_SQL = _count_sql("age", where="age BETWEEN 30 AND 50", order="age")
CATEGORY_DISTRIBUTION_SQL = _count_sql("category", order="count DESC, category")
GENDER_CATEGORY_COUNTS_SQL = _count_sql("gender, category")
PAYMENT_DISTRIBUTION_SQL = _count_sql("payment_method", order="count DESC, payment_method")
MALL_DISTRIBUTION_SQL = _count_sql("shopping_mall", order="count DESC, shopping_mall")
AGE_GENDER_FREQUENCY_SQL = _count_sql("age, gender", order="age, gender")
CATEGORY_SPENDING_SQL = (
    "SELECT category, CAST(COALESCE(SUM(CAST(price AS DECIMAL(12,2))), 0) AS DECIMAL(38,2)) AS price "
    "FROM purchase_history WHERE category IS NOT NULL GROUP BY category")
GENDER_CATEGORY_SPENDING_SQL = (
    "SELECT gender, category, CAST(COALESCE(SUM(CAST(price AS DECIMAL(12,2))), 0) AS DECIMAL(38,2)) AS price "
    "FROM purchase_history WHERE gender IS NOT NULL AND category IS NOT NULL GROUP BY gender, category")
MONTHLY_SALES_SQL = (
    f"SELECT CAST(month(d) AS INTEGER) AS month, CAST(COALESCE(SUM(a), 0) AS DECIMAL(38,2)) AS sales_amount "
    f"FROM (SELECT {_DAY} AS d, {_AMOUNT} AS a FROM purchase_history) WHERE d IS NOT NULL "
    f"GROUP BY 1 ORDER BY 1")
YEAR_MONTH_SALES_SQL = (
    f"SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    f"CAST(COALESCE(SUM(a), 0) AS DECIMAL(38,2)) AS sales_amount "
    f"FROM (SELECT {_DAY} AS d, {_AMOUNT} AS a FROM purchase_history) WHERE d IS NOT NULL "
    f"GROUP BY 1, 2 ORDER BY 1, 2")
MONTH_LABELS_SQL = (
    f"SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_label, sales_amount "
    f"FROM ({MONTHLY_SALES_SQL}) ORDER BY month")
SALES_AMOUNT_SQL = f"SELECT *, {_AMOUNT} AS sales_amount FROM purchase_history"
SERIES_MEAN_SQL = (
    "SELECT category, gender, avg(price) AS mean_price, count(price) AS n FROM purchase_history "
    "WHERE category IS NOT NULL AND gender IS NOT NULL GROUP BY category, gender")
SHARE_OF_TOTAL_SQL = (
    "SELECT category, count, CAST(round_even(100.0 * count / sum(count) OVER (), 2) AS DECIMAL(5,2)) "
    f"AS share_pct FROM ({_count_sql('category')})")
_ALL_KEYS = ("ingested_at, invoice_no, customer_id, gender, age, category, quantity, price, "
             "payment_method, invoice_date, shopping_mall")
_ASC = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in _ALL_KEYS.split(","))
HEAD_ROWS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_ASC}) AS INTEGER) AS position, * "
    f"FROM purchase_history ORDER BY {_ASC} LIMIT 5")
TAIL_ROWS_SQL = (
    f"SELECT * FROM (SELECT row_number() OVER (ORDER BY {_ASC}) AS position, * FROM purchase_history) "
    f"WHERE position > (SELECT count(*) FROM purchase_history) - 5 ORDER BY position")


def _describe_sql(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{col}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM purchase_history")


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(_describe_sql(c) for c in NUMERIC_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp({xa}) > 0 "
            f"AND stddev_samp({xb}) > 0 THEN covar_samp({xa}, {xb}) / (stddev_samp({xa}) * stddev_samp({xb})) "
            f"END AS corr FROM purchase_history WHERE {both}")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_sql(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)
PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS rows FROM purchase_history"
    for i, (c, t) in enumerate([("invoice_no", "string"), ("customer_id", "string"), ("gender", "string"),
                                ("age", "int"), ("category", "string"), ("quantity", "int"),
                                ("price", "double"), ("payment_method", "string"),
                                ("invoice_date", "string"), ("shopping_mall", "string"),
                                ("ingested_at", "timestamp")]))
PURCHASE_QUARANTINE_SUMMARY_SQL = (
    f"SELECT reject_reason, load_month, count(*) AS rows FROM (SELECT CASE WHEN ({_DAY}) IS NULL "
    "THEN 'invalid_date' WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' "
    "WHEN price IS NULL OR price < 0 THEN 'bad_price' END AS reject_reason, "
    "strftime(ingested_at, '%Y-%m') AS load_month FROM purchase_history) "
    "WHERE reject_reason IS NOT NULL GROUP BY 1, 2 ORDER BY load_month, reject_reason")
