"""Continuous ingest of received sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import new_run_dir
from storelens.sources import feeds as FD
from storelens.sources.tables import SALES_FEEDS
from storelens.streaming.common import BATCH, batch_path, earlier_batches, run_available, table_source


def ingest_batch(spark: SparkSession, out_dir: str):
    """foreachBatch body: parse the files that no earlier batch has seen (by name and body
    digest) and write their records, typed lines and quarantined ones by status.  The first
    delivery of every file in the batch is noted under the batch id, parsed or not."""
    seen_root = f"{out_dir}/deliveries"

    def process(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(seen_root, batch_id)
        FD.first_delivery_ids(batch).write.mode("overwrite").parquet(path)
        new = ids = spark.read.parquet(path)
        seen = earlier_batches(spark, seen_root, None, batch_id)
        if seen is not None:
            new = ids.join(seen.select("file_name", "_digest"), ["file_name", "_digest"], "left_anti")
        FD.write_sales_records(FD.first_deliveries(batch, new), batch_path(f"{out_dir}/records", batch_id), already_first=True)

    return process


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed lines of all files, each under the id of its earliest delivery.

    A file is parsed from the delivery that was read first; where an earlier one came in a
    later batch, the lines get its id.
    """
    same = spark.read.parquet(f"{out_dir}/deliveries").groupBy("file_name", "_digest").agg(
        F.min_by("feed_id", BATCH).alias("feed_id"), F.min_by("feed_id", F.struct("received_at", "feed_id")).alias("earliest"))
    lines = FD.read_lines(spark, f"{out_dir}/records").join(
        same.where("feed_id != earliest").select("feed_id", "earliest"), "feed_id", "left")
    return lines.withColumn("feed_id", F.coalesce("earliest", "feed_id")).select(*FD.LINE_COLUMNS)


def run_sales_feed_stream_ingest(spark: SparkSession, source: str, out_dir: str,
                                 max_files_per_trigger: int | None = None,
                                 file_glob: str | None = None) -> DataFrame:
    """Load the feed files arriving in the folder ``source``; a rerun skips what the
    checkpoint shows as done and the registry shows as already loaded."""
    reader = spark.readStream.schema(SALES_FEEDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    run_available(reader.parquet(source), ingest_batch(spark, out_dir), f"{out_dir}/_checkpoint",
                  "sales_feed_stream_ingest")
    return read_lines(spark, out_dir)


def sales_feed_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales-file ingest as a stream over the table's folder; the lines written so far."""
    out = out_dir or new_run_dir(spark, "sales_feed_stream_ingest")
    source, glob = table_source(spark, data_dir, "sales_feeds")
    return run_sales_feed_stream_ingest(spark, source, out, file_glob=glob)
