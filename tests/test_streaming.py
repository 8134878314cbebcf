"""Streams fed in several files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from storelens.operators import purchases as P
from storelens.plans.purchases import year_month_sales
from storelens.sources import feeds as FD
from storelens.sources.tables import read_table, table_path
from storelens.streaming import feeds as FS
from storelens.streaming import purchases as PS
from storelens.streaming.feeds import run_sales_feed_stream_ingest
from storelens.streaming.purchases import run_purchase_stream_ingest, run_year_month_sales_stream
from tests.helpers import assert_same_rows, rows_of


def _split(data_dir: str, name: str, order: str, parts: int) -> list:
    """The table cut into ``parts`` pieces in ``order`` (the order rows would arrive in)."""
    table = pq.read_table(table_path(data_dir, name))
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _stage(pieces, folder, i):
    """Let piece ``i`` arrive in the stream's folder as a new file."""
    pq.write_table(pieces[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def test_purchase_stream_restarts_equal_batch(spark, sf001, tmp_out):
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    paths = _split(sf001, "purchase_history", "ingested_at", 4)
    out = os.path.join(tmp_out, "out")
    for i in range(2):
        _stage(paths, src, i)
    run_purchase_stream_ingest(spark, src, out, max_files_per_trigger=1)
    for i in range(2, 4):
        _stage(paths, src, i)
    streamed = run_purchase_stream_ingest(spark, src, out, max_files_per_trigger=1)
    run_purchase_stream_ingest(spark, src, out)   # nothing new: no change
    batch = P.clean_purchases(read_table(spark, sf001, "purchase_history"))
    assert_same_rows(rows_of(streamed), rows_of(batch))

    ym_out = os.path.join(tmp_out, "ym")
    monthly = run_year_month_sales_stream(spark, src, ym_out, max_files_per_trigger=2)
    assert_same_rows(rows_of(monthly), rows_of(year_month_sales(spark, sf001)), ordered=True)


def test_feed_stream_restarts_equal_batch(spark, sf001, tmp_out):
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    paths = _split(sf001, "sales_feeds", "received_at", 3)
    out = os.path.join(tmp_out, "out")
    _stage(paths, src, 0)
    run_sales_feed_stream_ingest(spark, src, out)
    _stage(paths, src, 1)
    _stage(paths, src, 2)
    streamed = run_sales_feed_stream_ingest(spark, src, out, max_files_per_trigger=1)
    path = os.path.join(tmp_out, "batch")
    FD.write_sales_records(read_table(spark, sf001, "sales_feeds"), path)
    assert_same_rows(rows_of(streamed), rows_of(FD.read_lines(spark, path)))


def test_streams_read_a_table_kept_as_a_folder(spark, sf0001, tmp_path):
    for name in ("purchase_history", "sales_feeds"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    for job in (PS.purchase_stream_ingest, PS.year_month_sales_stream, FS.sales_feed_stream_ingest):
        one, many = job(spark, sf0001), job(spark, folder)
        assert many.count() > 0
        if job is not FS.sales_feed_stream_ingest:  # which delivery of a file comes first may differ
            assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_streams_do_not_depend_on_the_order_of_files(spark, sf001, tmp_out):
    """The newest files are read first, each in a batch of its own."""
    for name, order, run in [("purchase_history", "ingested_at", run_purchase_stream_ingest), ("sales_feeds", "received_at", run_sales_feed_stream_ingest)]:
        src, out = os.path.join(tmp_out, name), os.path.join(tmp_out, name + "_out")
        os.makedirs(src)
        pieces = _split(sf001, name, order, 3)
        for i in (2, 1, 0):
            _stage(pieces, src, i)
            streamed = run(spark, src, out)
        if name == "purchase_history":
            batch = P.clean_purchases(read_table(spark, sf001, name))
        else:
            FD.write_sales_records(read_table(spark, sf001, name), os.path.join(tmp_out, "all"))
            batch = FD.read_lines(spark, os.path.join(tmp_out, "all"))
        assert_same_rows(rows_of(streamed), rows_of(batch))
