"""Purchase lines: cleaning for ingest, and the purchase reports.

Reports run over the table *as stored*: every row counts (repeats included) and group
values compare exactly as stored.  Rows with a NULL group value are left out, and a
sum over a group whose values are all NULL is 0.  Amounts are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import month_label, parse_dmy
from storelens.functions.money import as_money, exact_sum, line_amount
from storelens.functions.text import compose_unicode, trim_ws

# Canonical spellings the cleaning maps onto.
GENDERS = {"female": "Female", "f": "Female", "male": "Male", "m": "Male"}
PAYMENT_METHODS = ["Cash", "Credit Card", "Debit Card"]

# Columns that identify a purchase line once cleaned; repeated deliveries of a line
# agree on all of them and differ only in ingested_at.
LINE_COLUMNS = ["invoice_no", "customer_id", "gender", "age", "category", "quantity", "price",
                "payment_method", "invoice_day", "month", "year", "shopping_mall"]
CLEAN_COLUMNS = LINE_COLUMNS + ["ingested_at"]


def _lookup(value: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for raw, canonical in mapping.items():
        cond = value == F.lit(raw)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr


def reject_reason(invoice_date: Column | str = "invoice_date") -> Column:
    """The first validation rule a raw purchase row breaks, or NULL for a good row.

    ``invalid_date`` (NULL, malformed or impossible day), ``bad_quantity`` (NULL or
    below 1), ``bad_price`` (NULL or negative).
    """
    day = parse_dmy(invoice_date)
    return (F.when(day.isNull(), F.lit("invalid_date"))
            .when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity"))
            .when(F.col("price").isNull() | (F.col("price") < 0), F.lit("bad_price")))


def normalise_purchases(raw: DataFrame) -> DataFrame:
    """Trim and canonicalise every field; add invoice_day, month, year and the reject rule.

    gender becomes Female / Male (from any case of female, f, male, m) or NULL;
    payment_method becomes Cash / Credit Card / Debit Card (any case) or NULL;
    category and shopping_mall are trimmed and put in Unicode NFC, case kept;
    ages outside 0-120 become NULL.
    """
    gender_key = F.lower(trim_ws("gender"))
    pay_key = F.lower(trim_ws("payment_method"))
    pay = None
    for m in PAYMENT_METHODS:
        cond = pay_key == F.lit(m.lower())
        pay = F.when(cond, F.lit(m)) if pay is None else pay.when(cond, F.lit(m))
    day = parse_dmy("invoice_date")
    return raw.select(
        trim_ws("invoice_no").alias("invoice_no"),
        trim_ws("customer_id").alias("customer_id"),
        _lookup(gender_key, GENDERS).alias("gender"),
        F.when(F.col("age").between(0, 120), F.col("age")).alias("age"),
        compose_unicode(trim_ws("category")).alias("category"),
        F.col("quantity"),
        F.col("price"),
        pay.alias("payment_method"),
        day.alias("invoice_day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        compose_unicode(trim_ws("shopping_mall")).alias("shopping_mall"),
        F.col("ingested_at"),
        reject_reason().alias("reject_reason"),
    )


def merge_deliveries(good: DataFrame) -> DataFrame:
    """One row per distinct cleaned line, carrying its earliest ingested_at.

    The grouping key is the whole line, so no single value (such as a guest account
    holding many rows) concentrates work; partial aggregation merges copies before
    the shuffle.
    """
    return (good.groupBy(*LINE_COLUMNS)
            .agg(F.min("ingested_at").alias("ingested_at"))
            .select(*CLEAN_COLUMNS))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows, exactly as received, that fail validation, with the rule they broke."""
    return (raw.withColumn("reject_reason", reject_reason())
            .filter(F.col("reject_reason").isNotNull()))


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Normalised, validated purchase lines with repeated deliveries merged."""
    norm = normalise_purchases(raw)
    return merge_deliveries(norm.filter(F.col("reject_reason").isNull()))


# --- reports over the table as stored -------------------------------------------------

def count_by(df: DataFrame, *keys: str, order: str = "count") -> DataFrame:
    """Rows per distinct non-NULL key combination.

    ``order='count'`` sorts most frequent first with ties by key; ``order='key'`` sorts
    by key; ``order=None`` leaves the rows unordered.
    """
    kept = df.select(*keys)
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    out = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if order == "count":
        return out.orderBy(F.desc("count"), *[F.asc(k) for k in keys])
    if order == "key":
        return out.orderBy(*keys)
    return out


def sum_price_by(df: DataFrame, *keys: str) -> DataFrame:
    """Exact sum of the price column per key; quantity deliberately not applied."""
    kept = df.select(*keys, "price")
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(exact_sum(as_money("price")).alias("price"))


def gender_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, "gender")


def age_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, "age", order="key")


def age_distribution_range(df: DataFrame, from_age: int = 30, to_age: int = 50) -> DataFrame:
    return count_by(df.filter(F.col("age").between(from_age, to_age)), "age", order="key")


def category_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, "category")


def category_spending(df: DataFrame) -> DataFrame:
    return sum_price_by(df, "category")


def gender_category_counts(df: DataFrame) -> DataFrame:
    return count_by(df, "gender", "category", order=None)


def payment_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, "payment_method")


def mall_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, "shopping_mall")


def gender_category_spending(df: DataFrame) -> DataFrame:
    return sum_price_by(df, "gender", "category")


def age_gender_frequency(df: DataFrame) -> DataFrame:
    """Lines (not distinct invoices) per (age, gender)."""
    return count_by(df, "age", "gender", order="key")


def with_sales_amount(df: DataFrame) -> DataFrame:
    """Every row unchanged, plus sales_amount = quantity x price (exact; NULL if a part is)."""
    return df.withColumn("sales_amount", line_amount())


def _dated_amounts(df: DataFrame) -> DataFrame:
    day = parse_dmy("invoice_date")
    return (df.select(day.alias("d"), line_amount().alias("amount"))
            .filter(F.col("d").isNotNull()))


def monthly_sales(df: DataFrame) -> DataFrame:
    """Sales amount per calendar month, all years pooled; valid dates only."""
    return (_dated_amounts(df).groupBy(F.month("d").alias("month"))
            .agg(exact_sum(F.col("amount")).alias("sales_amount"))
            .orderBy("month"))


def year_month_sales(df: DataFrame) -> DataFrame:
    """Sales amount per (year, month) with rows; empty months are absent."""
    return (_dated_amounts(df)
            .groupBy(F.year("d").alias("year"), F.month("d").alias("month"))
            .agg(exact_sum(F.col("amount")).alias("sales_amount"))
            .orderBy("year", "month"))


def month_labels(df: DataFrame) -> DataFrame:
    """monthly_sales with Jan ... Dec labels for chart axes."""
    return (monthly_sales(df)
            .select("month", month_label(F.col("month")).alias("month_label"), "sales_amount")
            .orderBy("month"))


def share_of_total(counts: DataFrame, key: str = "category") -> DataFrame:
    """Each group's percentage of all rows, two places, halves to even (pie labels).

    The total is a scalar subquery over the already aggregated rows, so no row has to
    move to a single task.
    """
    total = counts.select(F.sum("count")).scalar()
    pct = F.bround(F.col("count") * F.lit(100.0).cast("decimal(5,2)") / total, 2)
    return counts.select(key, "count", pct.cast("decimal(5,2)").alias("share_pct"))


def series_mean(df: DataFrame, x: str = "category", hue: str = "gender",
                y: str = "price") -> DataFrame:
    """Mean of y per (x, hue) with both non-NULL, as a grouped bar chart estimates it."""
    kept = df.filter(F.col(x).isNotNull() & F.col(hue).isNotNull())
    return kept.groupBy(x, hue).agg(F.avg(y).alias(f"mean_{y}"), F.count(y).alias("n"))


# --- all reports from one aggregation ----------------------------------------------------

REPORT_SETS = {
    "gender": ["gender"], "age": ["age"], "category": ["category"],
    "payment_method": ["payment_method"], "shopping_mall": ["shopping_mall"],
    "gender,category": ["gender", "category"], "age,gender": ["age", "gender"],
    "month": ["month"], "year,month": ["year", "month"],
}


def report_aggregates(df: DataFrame) -> DataFrame:
    """Row counts, price sums and sales amounts for every report grouping in one pass.

    A single ``GROUPING SETS`` aggregation: each input row is expanded once per set and
    combined map-side, so only partial aggregates cross the shuffle.  ``grouping_set``
    names the set a row belongs to.
    """
    day = parse_dmy("invoice_date")
    base = df.select("gender", "age", "category", "payment_method", "shopping_mall",
                     as_money("price").alias("_price"), line_amount().alias("_amount"),
                     F.month(day).alias("month"), F.year(day).alias("year"))
    keys = ["gender", "age", "category", "payment_method", "shopping_mall", "month", "year"]
    sets = [[F.col(k) for k in ks] for ks in REPORT_SETS.values()]
    agg = base.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("count"), exact_sum(F.col("_price")).alias("price"),
        exact_sum(F.col("_amount")).alias("sales_amount"), F.grouping_id().alias("_gid"))
    # grouping_id has one bit per key, set when the key is rolled up (first key = high bit)
    name = None
    for label, ks in REPORT_SETS.items():
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in ks)
        cond = F.col("_gid") == F.lit(gid)
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    return agg.withColumn("grouping_set", name).drop("_gid")


def reports_from_aggregates(agg: DataFrame, from_age: int = 30, to_age: int = 50) -> dict[str, DataFrame]:
    """The eleven purchase reports, each a filter of ``report_aggregates`` output."""
    def part(label: str, cols: list[str]) -> DataFrame:
        keys = REPORT_SETS[label]
        out = agg.filter(F.col("grouping_set") == label)
        for k in keys:
            out = out.filter(F.col(k).isNotNull())
        return out.select(*keys, *cols)

    by_count = lambda label: part(label, ["count"]).orderBy(
        F.desc("count"), *[F.asc(k) for k in REPORT_SETS[label]])
    return {
        "gender_distribution": by_count("gender"),
        "age_distribution_range": part("age", ["count"]).filter(F.col("age").between(from_age, to_age))
        .orderBy("age"),
        "category_distribution": by_count("category"),
        "category_spending": part("category", ["price"]),
        "gender_category_counts": part("gender,category", ["count"]),
        "payment_distribution": by_count("payment_method"),
        "mall_distribution": by_count("shopping_mall"),
        "gender_category_spending": part("gender,category", ["price"]),
        "age_gender_frequency": part("age,gender", ["count"]).orderBy("age", "gender"),
        "monthly_sales": part("month", ["sales_amount"]).select(F.col("month").cast("int"), "sales_amount")
        .orderBy("month"),
        "year_month_sales": part("year,month", ["sales_amount"])
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "sales_amount").orderBy("year", "month"),
    }


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Rejected purchase rows per rule and per load month (yyyy-MM of ingested_at)."""
    return (quarantine_rows(raw)
            .groupBy("reject_reason", F.date_format("ingested_at", "yyyy-MM").alias("load_month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("load_month", "reject_reason"))
