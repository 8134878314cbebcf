"""Key-based edits, label encoding and model features on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.functions.dates import split_date_parts
from storelens.operators import records as RC
from storelens.operators import regression as RG
from storelens.plans import regression as PR

STUDENTS = "id long, code string, name string, age int, avatar string, intro string"


def test_update_and_delete_by_key(spark):
    stored = spark.createDataFrame([(1, "SV1", "An", 20, None, None), (2, "SV2", "Binh", 21, "aGk=", "x")], STUDENTS)
    updates = spark.createDataFrame([(2, "SV2", None, 22, None, "y"), (9, "SV9", "Ghost", 1, None, None)], STUDENTS)
    got = {r.id: tuple(r) for r in RC.update_by_key(stored, updates).collect()}
    assert got == {1: (1, "SV1", "An", 20, None, None), 2: (2, "SV2", None, 22, None, "y")}
    keys = spark.createDataFrame([(1,), (7,)], "id long")
    assert [r.id for r in RC.delete_by_key(stored, keys).collect()] == [2]


def test_label_encode_sorted_ranks(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("a",)], "g string")
    got = [r.g for r in RG.label_encode(df, ["g"]).collect()]
    assert got == [1, 0, None, 2, 0]


def test_split_date_parts_are_text(spark):
    df = spark.createDataFrame([("5/8/2022",), ("05/08/2022",)], "d string")
    assert [tuple(r) for r in df.select(*split_date_parts("d")).collect()] == [("5", "8", "2022"), ("05", "08", "2022")]


def test_purchase_features(spark, sf001):
    feats = PR.purchase_features(spark, sf001)
    # ids, the date and its day part are dropped; month and year stay as text
    assert {"customer_id", "invoice_no", "invoice_day", "day"}.isdisjoint(feats.columns)
    assert {"month", "year", "gender", "category", "payment_method", "shopping_mall"} <= set(feats.columns)
    codes = feats.select("gender").distinct().collect()
    assert {r.gender for r in codes} <= {0, 1, None}
    assert dict(feats.dtypes)["month"] == "string"
