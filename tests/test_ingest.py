"""Purchase ingest against a brute-force pandas version of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

import pandas as pd

from storelens.operators import purchases as P
from storelens.sources.tables import PURCHASE_HISTORY, read_table
from tests.helpers import assert_same_rows

DMY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")


def _day(s):
    if not isinstance(s, str):
        return None
    m = DMY.match(s.strip())
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def _t(v):
    return v.strip() if isinstance(v, str) else None


def brute_force(rows: list[dict]):
    clean = {}
    rejected = 0
    for r in rows:
        day = _day(r["invoice_date"])
        q, p = r["quantity"], r["price"]
        if day is None or q is None or q < 1 or p is None or p < 0:
            rejected += 1
            continue
        g = (_t(r["gender"]) or "").lower()
        gender = {"female": "Female", "f": "Female", "male": "Male", "m": "Male"}.get(g)
        pay = {"cash": "Cash", "credit card": "Credit Card", "debit card": "Debit Card"}.get((_t(r["payment_method"]) or "").lower())
        age = r["age"] if r["age"] is not None and 0 <= r["age"] <= 120 else None
        cat = unicodedata.normalize("NFC", _t(r["category"])) if _t(r["category"]) is not None else None
        mall = unicodedata.normalize("NFC", _t(r["shopping_mall"])) if _t(r["shopping_mall"]) is not None else None
        key = (_t(r["invoice_no"]), _t(r["customer_id"]), gender, age, cat, q, p, pay, day, day.month, day.year, mall)
        ts = r["ingested_at"]
        clean[key] = min(clean.get(key, ts), ts)
    return [(*k, v) for k, v in clean.items()], rejected


def test_ingest_matches_brute_force_on_odd_rows(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = read_table(spark, d, "purchase_history")
    exp, rejected = brute_force([r.asDict() for r in raw.collect()])
    got = [tuple(r) for r in P.clean_purchases(raw).collect()]
    assert_same_rows(got, exp)
    assert P.quarantine_rows(raw).count() == rejected


def test_ingest_rules_on_made_up_rows(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    t1 = dt.datetime(2024, 1, 2, 10, 0, 0)
    nfd = unicodedata.normalize("NFD", "Ánh Dương Center")
    rows = [
        ("I1", "C1", " female", 30, "Books ", 2, 10.5, "CREDIT CARD ", "5/8/2022", nfd, t1),
        ("I1", "C1", "F", 30, "Books", 2, 10.5, "credit card", "05/08/2022", "Ánh Dương Center", t0),  # same line, earlier
        ("I2", "C2", "x", 131, "Toys", 1, 0.0, "Voucher", "31/2/2022", "Mall", t0),   # impossible day
        ("I3", "C3", "M", 7, None, 0, 3.0, "Cash", "1/1/2022", "Mall", t0),            # quantity 0
        ("I4", "C4", "MALE", 40, "Toys", 1, -1.0, "Cash", "1/1/2022", "Mall", t0),     # negative price
        ("I5", "C5", None, None, "Toys", 1, 2.0, None, "2022-01-01", None, t0),        # ISO date
        ("I6", "C6", "Male", 230, "Toys", 1, 2.0, "Debit Card\t", " 9/10/2023 ", None, t0),
    ]
    raw = spark.createDataFrame(rows, PURCHASE_HISTORY)
    got = {r["invoice_no"]: r for r in P.clean_purchases(raw).collect()}
    assert sorted(got) == ["I1", "I6"]
    assert got["I1"]["ingested_at"] == t0 and got["I1"]["gender"] == "Female"
    assert got["I1"]["shopping_mall"] == "Ánh Dương Center" and got["I1"]["payment_method"] == "Credit Card"
    assert got["I6"]["age"] is None and got["I6"]["payment_method"] == "Debit Card"
    assert got["I6"]["invoice_day"] == dt.date(2023, 10, 9)
    reasons = {r["invoice_no"]: r["reject_reason"] for r in P.quarantine_rows(raw).collect()}
    assert reasons == {"I2": "invalid_date", "I3": "bad_quantity", "I4": "bad_price", "I5": "invalid_date"}
