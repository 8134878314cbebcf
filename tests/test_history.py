"""Versions of records against a sequential replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from storelens.operators.changes import CHUNK_WIDTH, VALUE_COLUMNS, apply_changes
from storelens.operators.history import record_versions
from storelens.plans import students
from storelens.sources.tables import STUDENT, STUDENT_CHANGES, read_table
from tests.helpers import assert_same_rows, rows_of


def versions(stored, changes):
    """Apply changes one at a time and note each version as it begins and ends."""
    now, done, count = {}, [], {}

    def begin(i, seq, values):
        count[i] = count.get(i, 0) + 1
        now[i] = [i, count[i], seq, None, *values]

    def end(i, seq):
        row = now.pop(i)
        row[3] = seq
        done.append(tuple(row))

    for r in stored:
        begin(r["id"], None, [r[c] for c in VALUE_COLUMNS])
    for c in sorted(changes, key=lambda r: r["seq"]):
        i, fields = c["id"], c["fields"] or []
        if c["op"] == "insert" and i not in now:
            begin(i, c["seq"], [c[f] if f in fields else None for f in VALUE_COLUMNS])
        elif c["op"] == "delete" and i in now:
            end(i, c["seq"])
        elif c["op"] == "update" and i in now:
            old = now[i][4:]
            new = [c[f] if f in fields else v for f, v in zip(VALUE_COLUMNS, old)]
            if new != old:
                end(i, c["seq"])
                begin(i, c["seq"], new)
    return done + [tuple(r) for r in now.values()]


def check(spark, stored, changes, width=CHUNK_WIDTH):
    got = rows_of(record_versions(stored, changes, chunk_width=width))
    assert_same_rows(got, versions(stored.collect(), changes.collect()))
    held = [(r[0], *r[4:]) for r in got if r[3] is None]
    assert_same_rows(held, rows_of(apply_changes(stored, changes)))


@pytest.mark.parametrize("width", [CHUNK_WIDTH, 7])
def test_versions_on_data(spark, sf001, width):
    check(spark, read_table(spark, sf001, "student").select("id", *VALUE_COLUMNS), read_table(spark, sf001, "student_changes"), width)


@pytest.mark.parametrize("width", [CHUNK_WIDTH, 10])
def test_one_record_with_most_changes(spark, width):
    """Made-up changes: two thirds of them hit record 1, which is deleted and inserted again at times."""
    rng = random.Random(5)
    stored = spark.createDataFrame([(i, f"SV{i}", "An", 20, None, "x") for i in range(1, 6)], STUDENT)
    changes = [(seq, seq // 9, rng.choice(["insert", "update", "update", "update", "delete"]), rng.choice([1, 1, rng.randrange(8)]),
                rng.sample(["name", "age", "intro"], rng.randrange(3)), None, rng.choice(["An", "Em", None]), rng.choice([20, 21]),
                None, rng.choice(["x", None]), dt.datetime(2024, 1, 1)) for seq in range(1, 300)]
    check(spark, stored, spark.createDataFrame(changes, STUDENT_CHANGES), width)
    check(spark, stored, spark.createDataFrame([], STUDENT_CHANGES), width)


def test_open_versions_are_the_current_table(spark, sf001, tmp_out):
    current = students.student_change_apply(spark, sf001, tmp_out)
    held = students.student_record_history(spark, sf001).where("to_seq IS NULL").select(*current.columns)
    assert_same_rows(rows_of(held), rows_of(current))
