"""Continuous purchase ingest and continuously updated sales per year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import parse_dmy
from storelens.functions.money import exact_sum, line_amount
from storelens.operators import purchases as P
from storelens.session import new_run_dir
from storelens.sources.tables import PURCHASE_HISTORY
from storelens.streaming.common import batch_path, run_available, table_source


def purchase_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Purchase files arriving in the folder ``source`` as a stream, with the declared
    schema; ``file_glob`` restricts which file names belong to the stream."""
    reader = spark.readStream.schema(PURCHASE_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def ingest_batch(spark: SparkSession, out_dir: str):
    """foreachBatch body: quarantine bad rows and write the batch's lines, copies merged.

    A copy may arrive in a later batch with an earlier load time, so copies from different
    batches are merged when the lines are read (``read_clean``), not here.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        P.quarantine_rows(batch).write.mode("overwrite").parquet(batch_path(f"{out_dir}/quarantine", batch_id))
        P.clean_purchases(batch).write.mode("overwrite").parquet(batch_path(f"{out_dir}/clean", batch_id))

    return process


def run_purchase_stream_ingest(spark: SparkSession, source: str, out_dir: str,
                               max_files_per_trigger: int | None = None,
                               file_glob: str | None = None) -> DataFrame:
    """Load all purchase files available now; rerunning continues where it stopped."""
    stream = purchase_stream(spark, source, max_files_per_trigger, file_glob)
    run_available(stream, ingest_batch(spark, out_dir), f"{out_dir}/_checkpoint", "purchase_stream_ingest")
    return read_clean(spark, out_dir)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every clean line once, with its earliest load time, whatever order the files came in."""
    return P.merge_deliveries(spark.read.parquet(f"{out_dir}/clean"))


def purchase_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchase ingest as a stream over the table's folder; the clean lines written so far."""
    out = out_dir or new_run_dir(spark, "purchase_stream_ingest")
    source, glob = table_source(spark, data_dir, "purchase_history")
    return run_purchase_stream_ingest(spark, source, out, file_glob=glob)


def run_year_month_sales_stream(spark: SparkSession, source: str, out_dir: str,
                                max_files_per_trigger: int | None = None,
                                file_glob: str | None = None) -> DataFrame:
    """Sales per (year, month) kept in streaming state; after each batch the whole
    (small, calendar-bounded) table is rewritten, late rows included."""
    stream = purchase_stream(spark, source, max_files_per_trigger, file_glob)
    day = parse_dmy("invoice_date")
    totals = (stream.select(day.alias("d"), line_amount().alias("amount"))
              .filter(F.col("d").isNotNull())
              .groupBy(F.year("d").alias("year"), F.month("d").alias("month"))
              .agg(exact_sum(F.col("amount")).alias("sales_amount")))
    table = f"{out_dir}/monthly"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table)

    query = (totals.writeStream.queryName("year_month_sales_stream").outputMode("complete")
             .foreachBatch(process).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(table).select("year", "month", "sales_amount").orderBy("year", "month")


def year_month_sales_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales per year and month kept up to date by a stream over the table's folder."""
    out = out_dir or new_run_dir(spark, "year_month_sales_stream")
    source, glob = table_source(spark, data_dir, "purchase_history")
    return run_year_month_sales_stream(spark, source, out, file_glob=glob)
