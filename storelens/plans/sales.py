"""Sales jobs: best products, order ranges, best customers and the sales-file feeds."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storelens.operators import affinity as AF
from storelens.operators import sales as S
from storelens.session import new_run_dir
from storelens.sources import feeds as FD
from storelens.sources.tables import read_table


def top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k products with the highest exact net sales value."""
    return S.top_products(read_table(spark, data_dir, "sales_transactions"), k)


def orders_within_range(spark: SparkSession, data_dir: str, min_value=Decimal("1000"),
                        max_value=Decimal("5000")) -> DataFrame:
    """Orders whose exact net total lies in [min_value, max_value]."""
    return S.orders_within_range(read_table(spark, data_dir, "sales_transactions"), min_value, max_value)


def lines_of_orders_within_range(spark: SparkSession, data_dir: str, min_value=Decimal("1000"),
                                 max_value=Decimal("5000")) -> DataFrame:
    """Every sales line of the orders whose net total lies in [min_value, max_value]."""
    lines = read_table(spark, data_dir, "sales_transactions")
    return S.lines_of_orders(lines, S.orders_within_range(lines, min_value, max_value))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest invoiced total, with name and country."""
    return S.top_customers(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"),
                           read_table(spark, data_dir, "nation"), k)


def product_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the quantity ordered of each product reacts to its net price."""
    return S.price_response(read_table(spark, data_dir, "sales_transactions"))


def run_feed_ingest(spark: SparkSession, feeds: DataFrame, out_dir: str) -> str:
    """Parse every file not loaded before into ``<out_dir>/records/run=<id>``, partitioned
    by status (``ok``: typed lines; ``quarantined``: unreadable records with feed_id,
    record_no and reason), then commit the run in the registry ``<out_dir>/loaded``.

    A rerun parses only files whose (name, body digest) the registry does not hold, so
    files already loaded are skipped.  A run that stopped before its commit is not in
    the registry: readers ignore its folder and the next run parses those files again.
    Returns the records folder.
    """
    registry, records = f"{out_dir}/loaded", f"{out_dir}/records"
    ids = FD.first_delivery_ids(feeds)
    try:
        seen = spark.read.parquet(registry)
        ids = ids.join(seen.select("file_name", "_digest"), ["file_name", "_digest"], "left_anti")
    except AnalysisException:
        pass
    run = uuid.uuid4().hex[:12]
    pending = f"{out_dir}/_pending/run={run}"
    ids.write.parquet(pending)
    ids = spark.read.parquet(pending)
    FD.write_sales_records(FD.first_deliveries(feeds, ids), f"{records}/run={run}", already_first=True)
    ids.withColumn("run", F.lit(run)).write.mode("append").parquet(registry)
    return records


def committed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed lines of every committed run (the run list is one entry per run)."""
    runs = [r[0] for r in spark.read.parquet(f"{out_dir}/loaded").select("run").distinct().collect()]
    recs = spark.read.parquet(f"{out_dir}/records")
    return recs.filter(F.col("run").isin(runs) & (F.col(FD.STATUS) == "ok")).select(*FD.LINE_COLUMNS)


def sales_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed sales lines from every received sales file, as written."""
    out = out_dir or new_run_dir(spark, "sales_feed_ingest")
    run_feed_ingest(spark, read_table(spark, data_dir, "sales_feeds"), out)
    return committed_lines(spark, out)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that share an order, with support, confidence both ways and lift."""
    return AF.products_bought_together(read_table(spark, data_dir, "sales_transactions"))


def product_sales_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders, units and revenue of every product over the sales table and all received files."""
    return S.product_sales_report(read_table(spark, data_dir, "sales_transactions"), sales_feed_ingest(spark, data_dir, out_dir))


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable and non-numeric sales-file records per format and reason."""
    return FD.quarantine_summary(read_table(spark, data_dir, "sales_feeds"))


def scan_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every csv sales file, all fields as text."""
    return FD.csv_text_records(read_table(spark, data_dir, "sales_feeds"))


def scan_xml_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each xml sales file as one row holding its list of sales items."""
    return FD.xml_nested(read_table(spark, data_dir, "sales_feeds"))


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """OrderID of the second SalesItem of every xml sales file."""
    return FD.xml_second_order_id(read_table(spark, data_dir, "sales_feeds"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

_NET = ("CAST(unit_price AS DECIMAL(12,2)) * quantity * (1 - CAST(discount AS DECIMAL(10,2)))")
TOP_PRODUCTS_SQL = (
    f"SELECT product_id, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank "
    f"FROM (SELECT product_id, CAST(COALESCE(SUM({_NET}), 0) AS DECIMAL(38,4)) AS revenue "
    f"FROM sales_transactions GROUP BY product_id) ORDER BY revenue DESC, product_id LIMIT 3")
ORDERS_WITHIN_RANGE_SQL = (
    f"SELECT order_id, total FROM (SELECT order_id, CAST(COALESCE(SUM({_NET}), 0) AS DECIMAL(38,4)) AS total "
    f"FROM sales_transactions GROUP BY order_id) WHERE total BETWEEN 1000 AND 5000")
TOP_CUSTOMERS_SQL = (
    "SELECT c.c_custkey AS customer_id, "
    "CASE WHEN strpos(c.c_name, '#') > 0 THEN split_part(c.c_name, '#', 1) ELSE c.c_name END AS first_name, "
    "CASE WHEN strpos(c.c_name, '#') > 0 THEN substr(c.c_name, strpos(c.c_name, '#') + 1) END AS last_name, "
    "n.n_name AS country, s.total_spent FROM customer c "
    "JOIN (SELECT o_custkey, CAST(SUM(CAST(o_totalprice AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS total_spent "
    "FROM orders GROUP BY o_custkey) s ON s.o_custkey = c.c_custkey "
    "LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey "
    "ORDER BY s.total_spent DESC NULLS LAST, customer_id LIMIT 10")
LINES_OF_ORDERS_WITHIN_RANGE_SQL = (
    f"SELECT * FROM sales_transactions WHERE order_id IN (SELECT order_id FROM ({ORDERS_WITHIN_RANGE_SQL}))")
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM sales_transactions),
     total AS (SELECT count(DISTINCT order_id) AS n FROM held),
     holding AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, orders_together / total.n AS support, orders_together / a.n AS confidence_a_b,
       orders_together / b.n AS confidence_b_a, (orders_together / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b, total"""
