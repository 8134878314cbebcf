"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import base64
import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions.codec import decode_base64, encode_base64, is_base64
from storelens.functions.dates import month_label, parse_dmy
from storelens.functions.money import line_amount, net_line_value
from storelens.functions.text import blind_equals, compose_unicode, full_name, normalize_email, trim_ws


def test_parse_dmy(spark):
    cases = {"5/8/2022": dt.date(2022, 8, 5), "05/08/2022": dt.date(2022, 8, 5), " 9/10/2023\t": dt.date(2023, 10, 9),
             "29/2/2024": dt.date(2024, 2, 29), "29/2/2023": None, "31/2/2022": None, "12/13/2022": None,
             "15/08/22": None, "2022-08-05": None, "n/a": None, "": None, "1/1/02022": None, "001/1/2022": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string")
    got = {r.d: r.p for r in df.select("d", parse_dmy("d").alias("p")).collect()}
    assert got == {**cases, None: None}


def test_month_labels(spark):
    df = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    assert [r.l for r in df.select(month_label(F.col("m")).alias("l")).collect()] == \
        ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def test_base64(spark):
    raw = bytes(range(120))
    text = base64.b64encode(raw).decode()
    wrapped = "\r\n".join(text[i:i + 76] for i in range(0, len(text), 76))
    # made up for the test: valid, wrapped, unpadded, bad alphabet, '=' inside, NULL
    rows = [(1, text), (2, wrapped), (3, "aGVsbG8"), (4, "!!!!"), (5, "aG=sbG8="), (6, None), (7, "")]
    df = spark.createDataFrame(rows, "id int, a string")
    out = {r.id: r for r in df.select("id", is_base64(F.col("a")).alias("ok"),
                                      decode_base64(F.col("a"), b"?").alias("b")).select(
        "id", "ok", "b", encode_base64(F.col("b")).alias("e")).collect()}
    assert out[1].ok and bytes(out[1].b) == raw and out[1].e == text
    assert out[2].ok and bytes(out[2].b) == raw and out[2].e == text
    assert [out[i].ok for i in (3, 4, 5, 6)] == [False] * 4
    assert bytes(out[4].b) == b"?" and out[7].ok and bytes(out[7].b) == b""


def test_text_helpers(spark):
    nfd = unicodedata.normalize("NFD", "Ánh Dương")
    df = spark.createDataFrame([("Ann", None, "  A@X.com\t", nfd), (" Bo", "Le", None, "plain")],
                               "f string, l string, e string, m string")
    rows = df.select(full_name("f", "l").alias("n"), normalize_email("e").alias("e"),
                     compose_unicode("m").alias("m"), trim_ws("f").alias("t")).collect()
    assert [r.n for r in rows] == [None, " Bo Le"]
    assert [r.e for r in rows] == ["a@x.com", None]
    assert rows[0].m == unicodedata.normalize("NFC", nfd) and rows[1].m == "plain"
    assert [r.t for r in rows] == ["Ann", "Bo"]
    titles = spark.createDataFrame([("CAFÉ X",), ("Cafe X",), ("CAFE Y",)], "t string")
    assert titles.filter(blind_equals("t", "cafe x")).count() == 2


def test_exact_money(spark):
    df = spark.createDataFrame([(0.1, 3, 0.2, 19.99), (None, 1, 0.0, None), (2.5, 2, 1.0, 0.01)],
                               "up double, q int, d double, p double")
    rows = df.select(net_line_value("up", "q", "d").alias("net"), line_amount("q", "p").alias("amt")).collect()
    assert rows[0].net == Decimal("0.2400") and rows[0].amt == Decimal("59.97")
    assert rows[1].net is None and rows[1].amt is None
    assert rows[2].net == Decimal("0.0000") and rows[2].amt == Decimal("0.02")
