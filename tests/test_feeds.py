"""Sales-file parsing against Python's own csv, json and XML parsers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from storelens.sources import feeds as FD
from storelens.sources.tables import SALES_FEEDS, read_table

MISSING = set(FD.MISSING_TOKENS)


def expected_records(feed) -> dict:
    out = {}
    if feed["format"] in ("csv", "tsv"):
        if feed["format"] == "csv":
            rows = list(csv.reader(io.StringIO(feed["body"], newline="")))
        else:
            rows = [line.split("\t") for line in feed["body"].replace("\r\n", "\n").split("\n")]
        rows = [r for r in rows if r and r != [""]]
        header = rows[0]
        for i, r in enumerate(rows[1:], 1):
            out[i] = dict(zip(header, r)) if len(r) == len(header) else None
    elif feed["format"] == "json":
        for i, o in enumerate(json.loads(feed["body"]), 1):
            out[i] = o
    elif feed["format"] == "jsonl":
        for i, line in enumerate([x for x in feed["body"].split("\n") if x.strip()], 1):
            try:
                out[i] = json.loads(line)
            except ValueError:
                out[i] = None
    else:
        for i, item in enumerate(ET.fromstring(feed["body"].encode()).findall("SalesItem"), 1):
            out[i] = {c.tag: (c.text or "") for c in item}
    return out


def _text(v):
    if v is None:
        return None
    v = str(v)
    return None if v in MISSING else v


def _check_feeds(spark, feeds_df):
    got = {(r.feed_id, r.record_no): r for r in FD.typed_lines(FD.parse_records(feeds_df)).collect()}
    n = 0
    for feed in feeds_df.collect():
        for no, rec in expected_records(feed.asDict()).items():
            n += 1
            g = got[(feed.feed_id, no)]
            if rec is None:
                assert g.reject_reason == "unreadable", (feed.feed_id, no)
                continue
            assert g.product_name == _text(rec.get("ProductName"))
            for field, col in [("OrderID", "order_id"), ("ProductID", "product_id"), ("UnitPrice", "unit_price"),
                               ("Quantity", "quantity"), ("Discount", "discount")]:
                v = _text(rec.get(field))
                try:
                    num = None if v is None else float(v)
                except ValueError:
                    assert g.reject_reason == "not_a_number"
                    break
                if g.reject_reason is None:
                    assert (getattr(g, col) is None) == (num is None)
                    if num is not None:
                        assert getattr(g, col) == pytest.approx(num)
    assert n == len(got)


def test_parse_matches_python_parsers(spark, sf0001):
    _check_feeds(spark, read_table(spark, sf0001, "sales_feeds"))


def test_parse_odd_tables(spark):
    _check_feeds(spark, read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "sales_feeds"))


def test_made_up_files(spark):
    ts = dt.datetime(2024, 1, 1)
    hdr = "OrderID,ProductID,ProductName,UnitPrice,Quantity,Discount"
    files = [
        (1, "a.csv", "csv", ts, hdr + '\r\n1,2,"Tea, ""green""",1.5,NA,0\r\n\r\n3,4,"two\nlines",N/A,2,\n5,6\n'),
        (2, "b.tsv", "tsv", ts, hdr.replace(",", "\t") + "\n7\t8\tnull\tNaN\t3\t0.1\n"),
        (3, "c.json", "json", ts, '[{"OrderID": "9", "Quantity": "4"}, {"OrderID": 10, "UnitPrice": "x"}]'),
        (4, "d.jsonl", "jsonl", ts, '{"OrderID": 11}\n\n{"OrderID": 12, "Produc\n'),
        (5, "e.xml", "xml", ts, "<SalesBatch><SalesItem><OrderID>13</OrderID><ProductName>A &amp; B</ProductName>"
                                "</SalesItem></SalesBatch>"),
    ]
    feeds = spark.createDataFrame(files, SALES_FEEDS)
    got = {(r.feed_id, r.record_no): r for r in FD.typed_lines(FD.parse_records(feeds)).collect()}
    assert got[(1, 1)].product_name == 'Tea, "green"' and got[(1, 1)].quantity is None
    assert got[(1, 2)].product_name == "two\nlines" and got[(1, 2)].discount is None
    assert got[(1, 3)].reject_reason == "unreadable"
    assert got[(2, 1)].product_name is None and got[(2, 1)].unit_price is None and got[(2, 1)].discount == 0.1
    assert got[(3, 1)].order_id == 9 and got[(3, 1)].quantity == 4
    assert got[(3, 2)].reject_reason == "not_a_number"
    assert got[(4, 1)].order_id == 11 and got[(4, 2)].reject_reason == "unreadable"
    assert got[(5, 1)].product_name == "A & B"
    assert len(got) == 9


def test_repeated_delivery_read_once(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    body = "OrderID,ProductID,ProductName,UnitPrice,Quantity,Discount\n1,2,x,1.0,1,0\n"
    feeds = spark.createDataFrame([(7, "f.csv", "csv", late, body), (3, "f.csv", "csv", early, body),
                                   (5, "f.csv", "csv", early, body)], SALES_FEEDS)
    assert [r.feed_id for r in FD.first_deliveries(feeds).collect()] == [3]


def test_folder_readers_match_feed_parser(spark, sf0001, tmp_path):
    """Files written out from the feed table read back to the same records."""
    from storelens.sources.readers import read_csv_folder, read_json_folder, read_xml_folder
    feeds = read_table(spark, sf0001, "sales_feeds").collect()
    for fmt in ("csv", "json", "jsonl", "xml"):
        d = tmp_path / fmt
        d.mkdir()
        for f in feeds:
            if f.format == fmt:
                (d / f"{f.feed_id}.{fmt}").write_text(f.body, encoding="utf-8")
    parsed = FD.parse_records(read_table(spark, sf0001, "sales_feeds"))

    def fields(df):
        return sorted((tuple(r) for r in df.select(*FD.FIELDS).collect()),
                      key=lambda t: tuple((v is None, v or "") for v in t))

    def expected(fmt, missing_null=True):
        rows = parsed.filter(f"format = '{fmt}' AND _ok").select(*FD.FIELDS)
        if missing_null:
            rows = rows.select(*[F.when(~rows[c].isin(*FD.MISSING_TOKENS), rows[c]).alias(c)
                                 for c in FD.FIELDS])
        return fields(rows)

    assert fields(read_csv_folder(spark, str(tmp_path / "csv"))) == expected("csv")
    assert fields(read_json_folder(spark, str(tmp_path / "json"))) == expected("json")
    assert fields(read_xml_folder(spark, str(tmp_path / "xml"))) == expected("xml", missing_null=False)


def test_batch_ingest_skips_loaded_files(spark, sf0001, tmp_path):
    from storelens.plans import sales
    out = str(tmp_path / "ingest")
    first = sorted(tuple(r) for r in sales.sales_feed_ingest(spark, sf0001, out).collect())
    again = sorted(tuple(r) for r in sales.sales_feed_ingest(spark, sf0001, out).collect())
    assert first == again
    assert spark.read.parquet(f"{out}/loaded").select("run").distinct().count() <= 2
    expected = FD.typed_lines(FD.parse_records(FD.first_deliveries(read_table(spark, sf0001, "sales_feeds"))))
    assert len(first) == expected.filter("reject_reason IS NULL").count()


def test_feed_quarantine_summary_counts_bad_records(spark):
    ts = dt.datetime(2024, 1, 1)
    hdr = "OrderID,ProductID,ProductName,UnitPrice,Quantity,Discount"
    feeds = spark.createDataFrame([
        (1, "a.csv", "csv", ts, hdr + "\n1,2,x,abc,1,0\n3,4\n5,6,y,1.0,2,0\n"),
        (2, "b.jsonl", "jsonl", ts, '{"OrderID": 1}\n{"Order\n'),
    ], SALES_FEEDS)
    got = {(r.format, r.reject_reason): (r.records, r.files) for r in FD.quarantine_summary(feeds).collect()}
    assert got == {("csv", "not_a_number"): (1, 1), ("csv", "unreadable"): (1, 1), ("jsonl", "unreadable"): (1, 1)}


def test_unreadable_records_are_quarantined_and_good_neighbours_kept(spark):
    # Damaged files made up for this test.
    rows = [(1, "a.json", "json", '[{"OrderID": 1, "ProductID": 2}, 7, {"OrderID": 3}]'),
            (2, "b.json", "json", '[{"OrderID": 1'),
            (3, "c.xml", "xml", "<SalesBatch><SalesItem><OrderID>1</OrderID></SalesItem>"),
            (4, "d.xml", "xml", "<SalesBatch><SalesItem><OrderID>9</OrderID></SalesItem></SalesBatch>")]
    df = spark.createDataFrame(rows, "feed_id long, file_name string, format string, body string")
    got = {(r.feed_id, r.record_no): (r._ok, r.OrderID) for r in FD.parse_records(df).collect()}
    assert got == {(1, 1): (True, "1"), (1, 2): (False, None), (1, 3): (True, "3"), (2, 1): (False, None),
                   (3, 1): (False, None), (4, 1): (True, "9")}


def body_of(fmt, rows):
    """A made-up file whose rows are lists of six field texts."""
    if fmt in ("csv", "tsv"):
        sep = "," if fmt == "csv" else "\t"
        return "\n".join(sep.join(r) for r in [FD.FIELDS, *rows])
    items = [dict(zip(FD.FIELDS, r)) for r in rows]
    if fmt == "xml":
        return "<SalesBatch>" + "".join("<SalesItem>" + "".join(f"<{k}>{v}</{k}>" for k, v in i.items()) + "</SalesItem>" for i in items) + "</SalesBatch>"
    return json.dumps(items) if fmt == "json" else "\n".join(map(json.dumps, items))


@pytest.mark.parametrize("fmt", ["csv", "tsv", "json", "jsonl", "xml"])
def test_numbers_that_fit_no_type_are_quarantined_alone(spark, fmt):
    """Deliberately damaged numbers, each between good records."""
    good, wide, long_id = ["1", "2", "n", "3.5", "4", "0.1"], ["1", "2", "n", "3.5", "99999999999", "0.1"], ["9" * 30, "2", "n", "3.5", "4", "0.1"]
    feeds = spark.createDataFrame([(1, "f", fmt, dt.datetime(2024, 1, 1), body_of(fmt, [good, wide, good, long_id, good]))], SALES_FEEDS)
    got = {r.record_no: (r.reject_reason, r.quantity) for r in FD.sales_records(feeds).collect()}
    assert got == {1: (None, 4), 2: ("not_a_number", None), 3: (None, 4), 4: ("not_a_number", 4), 5: (None, 4)}


def test_an_unclosed_quote_spoils_its_own_record_only(spark):
    """Deliberately damaged quotes; a well-formed field with a line break stays whole."""
    lines = ['1,2,"a ""b"", c",1,1,0', '2,2,"open,1,1,0', '3,2,"two\nlines",1,1,0', '4,2,x,1,1,"0', '5,2,in"ch,1,1,0', '6,2,"end",1,1,"0"']
    body = "\r\n".join([",".join(FD.FIELDS), *lines, ""])
    feeds = spark.createDataFrame([(1, "f", "csv", dt.datetime(2024, 1, 1), body)], SALES_FEEDS)
    got = {r.record_no: (r.reject_reason, r.order_id, r.product_name) for r in FD.sales_records(feeds).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: None, 2: "unreadable", 3: None, 4: "unreadable", 5: "unreadable", 6: None}
    assert got[1][1:] == (1, 'a "b", c') and got[3][1:] == (3, "two\nlines") and got[6][1:] == (6, "end")


def test_column_types_are_found_from_all_values(spark, tmp_path):
    from storelens.sources.readers import read_typed_csv
    header = "id,n,big,real,flag,word,none\n"
    (tmp_path / "a.csv").write_text(header + '1,5,3000000000,1,true,a,NA\nNA,N/A,null,NaN,,"x, ""y""",\n')
    (tmp_path / "b.csv").write_text(header + "2,-7,4,2.5e3,FALSE,12,null\n")
    got = read_typed_csv(spark, str(tmp_path))
    assert [t for _, t in got.dtypes] == ["bigint", "int", "bigint", "double", "boolean", "string", "string"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, 5, 3000000000, 1.0, True, "a", None), (None, None, None, None, None, 'x, "y"', None), (2, -7, 4, 2500.0, False, "12", None)], key=str)
