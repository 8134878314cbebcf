"""The data set as a SQL catalog: register tables as views, list them, run statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import CASE_ACCENT_BLIND
from storelens.sources.tables import RETAIL_TABLES, read_table


def register_tables(spark: SparkSession, data_dir: str, names=tuple(RETAIL_TABLES)) -> list[str]:
    """Register each table of the data set as a temporary view under its lower-case name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name.lower())
    return [n.lower() for n in names]


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the tables registered from the data set."""
    names = set(register_tables(spark, data_dir))
    shown = spark.sql("SHOW TABLES").filter(F.col("isTemporary"))
    return shown.filter(F.col("tableName").isin(*names)).select(F.lower("tableName").alias("table_name"))


def sql_query(spark: SparkSession, data_dir: str,
              statement: str = "SELECT category, count(*) AS lines, sum(quantity) AS units "
                               "FROM purchase_history GROUP BY category") -> DataFrame:
    """Run a caller's SELECT over the registered tables."""
    register_tables(spark, data_dir)
    return spark.sql(statement)


FILM_BY_TITLE_SQL = (
    "SELECT film_id, title, rental_rate FROM film "
    f"WHERE collate(title, '{CASE_ACCENT_BLIND}') = collate(:title, '{CASE_ACCENT_BLIND}')")


def sql_parameterized(spark: SparkSession, data_dir: str, title: str = "PHIA",
                      first_only: bool = False) -> DataFrame:
    """Films whose title equals a bound parameter ignoring case and accents.

    The value is bound as a named parameter, never spliced into the statement text.
    """
    register_tables(spark, data_dir, ["film"])
    out = spark.sql(FILM_BY_TITLE_SQL, args={"title": title})
    if first_only:
        out = out.orderBy("film_id").limit(1)
    return out


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table of the retail data set."""
    from storelens.operators.profiling import row_counts
    return row_counts({n: read_table(spark, data_dir, n) for n in RETAIL_TABLES})


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in RETAIL_TABLES)
LIST_TABLES_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name" for n in RETAIL_TABLES)
FILM_BY_TITLE_REFERENCE_SQL = (
    "SELECT film_id, title, rental_rate FROM film WHERE lower(strip_accents(title)) = lower(strip_accents('PHIA'))")
