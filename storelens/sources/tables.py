"""Declared schemas of the data set's tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so the scan always carries a
declared schema (no inference pass over the data) and Catalyst can prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS, _B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                           T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASE_HISTORY = _schema(
    ("invoice_no", _S), ("customer_id", _S), ("gender", _S), ("age", _I), ("category", _S),
    ("quantity", _I), ("price", _D), ("payment_method", _S), ("invoice_date", _S),
    ("shopping_mall", _S), ("ingested_at", _TS))

SALES_TRANSACTIONS = _schema(
    ("order_id", _L), ("product_id", _L), ("unit_price", _D), ("quantity", _I), ("discount", _D))

SALES_FEEDS = _schema(
    ("feed_id", _L), ("file_name", _S), ("format", _S), ("received_at", _TS), ("body", _S))

FILM = _schema(
    ("film_id", _L), ("title", _S), ("description", _S), ("rental_rate", T.DecimalType(4, 2)),
    ("length_min", _I), ("release_year", _I))

FILM_CATEGORY = _schema(("film_id", _L), ("category_id", _I), ("category_name", _S))

INVENTORY = _schema(("inventory_id", _L), ("film_id", _L), ("store_id", _I))

RENTER = _schema(
    ("customer_id", _L), ("store_id", _I), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("active", _B), ("create_date", _TS))

RENTAL = _schema(
    ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
    ("return_date", _TS), ("staff_id", _I))

SHOPPER = _schema(("id", _L), ("customer_id", _L), ("name", _S), ("gender", _S), ("age", _I))

SPEND_SCORE = _schema(("customer_id", _L), ("annual_income", _I), ("spending_score", _I))

STUDENT = _schema(
    ("id", _L), ("code", _S), ("name", _S), ("age", _I), ("avatar", _S), ("intro", _S))

STUDENT_CHANGES = _schema(
    ("seq", _L), ("batch_id", _L), ("op", _S), ("id", _L), ("fields", T.ArrayType(_S)),
    ("code", _S), ("name", _S), ("age", _I), ("avatar", _S), ("intro", _S), ("changed_at", _TS))

CUSTOMER = _schema(
    ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D), ("c_mktsegment", _S))

ORDERS = _schema(
    ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
    ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S))

NATION = _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I))

# The retail data set, in the order reports list it.
RETAIL_TABLES: dict[str, T.StructType] = {
    "purchase_history": PURCHASE_HISTORY,
    "sales_transactions": SALES_TRANSACTIONS,
    "sales_feeds": SALES_FEEDS,
    "film": FILM,
    "film_category": FILM_CATEGORY,
    "inventory": INVENTORY,
    "renter": RENTER,
    "rental": RENTAL,
    "shopper": SHOPPER,
    "spend_score": SPEND_SCORE,
    "student": STUDENT,
    "student_changes": STUDENT_CHANGES,
}

# Customer, order and nation tables used by the invoice reports.
ORDER_TABLES: dict[str, T.StructType] = {
    "customer": CUSTOMER,
    "orders": ORDERS,
    "nation": NATION,
}

SCHEMAS: dict[str, T.StructType] = {**RETAIL_TABLES, **ORDER_TABLES}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: one Parquet file or folder named after it."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of the data set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
