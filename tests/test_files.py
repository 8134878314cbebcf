"""Readers of folders of files that Spark has no reader for."""

from __future__ import annotations

import sqlite3

from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources import files


def test_each_database_file_has_a_task_and_large_ones_come_in_parts(spark, tmp_path):
    for i in range(40):
        con = sqlite3.connect(tmp_path / f"part {i}.db")
        con.execute("CREATE TABLE item (id INTEGER, name TEXT)")
        con.executemany("INSERT INTO item VALUES (?, ?)", [(i * 100_000 + k, None if k % 7 else "x") for k in range(25_000 if i == 3 else i)])
        con.commit()
        con.close()
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    got = files.read_sqlite_table(spark, str(tmp_path), "item", schema)
    tasks = got.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("file_name").alias("files"), F.count("*").alias("n")).collect()
    assert {t.files for t in tasks} == {1} and len(tasks) == 39
    assert sum(t.n for t in tasks) == 25_000 + sum(range(40)) - 3 == got.select("id").distinct().count()
    assert got.where("name = 'x'").count() == got.where("id % 100000 % 7 = 0").count()
