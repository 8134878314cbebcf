"""The change-feed replay against a plain sequential replay in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.operators import changes as CH
from storelens.plans import students as ST
from storelens.sources.tables import STUDENT, STUDENT_CHANGES, read_table
from tests.helpers import assert_same_rows

COLS = ["code", "name", "age", "avatar", "intro"]


def sequential(stored, changes):
    """Apply changes one at a time in seq order; return (table, per-batch counts)."""
    table = {r["id"]: {c: r[c] for c in COLS} for r in stored}
    counts = {}
    for ch in sorted(changes, key=lambda r: r["seq"]):
        b = counts.setdefault(ch["batch_id"], [0, 0, 0])
        fields = ch["fields"] or []
        if ch["op"] == "insert":
            if ch["id"] not in table:
                table[ch["id"]] = {c: (ch[c] if c in fields else None) for c in COLS}
                b[0] += 1
        elif ch["op"] == "update":
            if ch["id"] in table:
                rec = table[ch["id"]]
                if any(rec[c] != ch[c] for c in fields):
                    b[1] += 1
                for c in fields:
                    rec[c] = ch[c]
        elif ch["op"] == "delete":
            if ch["id"] in table:
                del table[ch["id"]]
                b[2] += 1
    rows = [(i, *[v[c] for c in COLS]) for i, v in table.items()]
    return rows, [(k, *v) for k, v in counts.items()]


def _check(spark, stored_df, changes_df, chunk_width=CH.CHUNK_WIDTH):
    events = CH.replay(stored_df, changes_df, chunk_width=chunk_width)
    got_table = [tuple(r) for r in CH.final_table(events).collect()]
    got_counts = [tuple(r) for r in CH.batch_counts(events, changes_df).collect()]
    exp_table, exp_counts = sequential([r.asDict() for r in stored_df.collect()],
                                       [r.asDict() for r in changes_df.collect()])
    assert_same_rows(got_table, exp_table)
    assert_same_rows(got_counts, exp_counts)
    by_aggregation = [tuple(r) for r in CH.apply_changes(stored_df, changes_df).collect()]
    assert_same_rows(by_aggregation, exp_table)


@pytest.mark.parametrize("chunk_width", [CH.CHUNK_WIDTH, 3])
def test_replay_matches_sequential_on_data(spark, sf001, chunk_width):
    _check(spark, read_table(spark, sf001, "student").select("id", *COLS),
           read_table(spark, sf001, "student_changes"), chunk_width)


@pytest.mark.parametrize("chunk_width", [CH.CHUNK_WIDTH, 2, 5])
def test_replay_edge_cases(spark, chunk_width):
    ts = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([
        (1, "SV1", "An", 20, None, None), (2, "SV2", "Binh", 21, "aGk=", "x"), (3, "sv3", " Chi ", None, None, "")],
        STUDENT)
    changes = spark.createDataFrame([
        (1, 1, "insert", 1, ["code", "name"], "SV9", "Dup", None, None, None, ts),     # id exists: rejected
        (2, 1, "update", 9, ["name"], None, "Ghost", None, None, None, ts),            # unknown id: nothing
        (3, 1, "update", 2, ["name", "age"], None, "Binh", 21, None, None, ts),        # same values: counts 0
        (4, 1, "update", 2, ["avatar"], None, None, None, None, None, ts),             # set to NULL
        (5, 2, "delete", 3, [], None, None, None, None, None, ts),
        (6, 2, "insert", 3, ["code"], "SV3b", None, None, None, None, ts),             # re-insert after delete
        (7, 2, "update", 3, ["age"], None, None, 30, None, None, ts),
        (8, 2, "delete", 4, [], None, None, None, None, None, ts),                     # unknown id
        (9, 3, "insert", 5, ["code", "name", "age"], "SV5", "Em", 22, None, None, ts),
        (10, 3, "delete", 5, [], None, None, None, None, None, ts),
        (11, 3, "insert", 5, ["name"], None, "Em2", None, None, None, ts),
        (12, 3, "update", 1, ["intro", "age"], None, None, 20, None, "hi", ts),
    ], STUDENT_CHANGES)
    _check(spark, stored.select("id", *COLS), changes, chunk_width)


def test_apply_job_resumes_without_reapplying(spark, sf001, tmp_out):
    first = ST.apply_student_changes(spark, sf001, tmp_out)
    again = ST.apply_student_changes(spark, sf001, tmp_out)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    exp, _ = sequential([r.asDict() for r in read_table(spark, sf001, "student").collect()],
                        [r.asDict() for r in read_table(spark, sf001, "student_changes").collect()])
    assert_same_rows([tuple(r) for r in first.select("id", *COLS).collect()], exp)


def test_effects_without_values_agree(spark, sf001):
    stored = read_table(spark, sf001, "student").select("id", *COLS)
    changes = read_table(spark, sf001, "student_changes")
    full = {(r.id, r.seq): r.effect for r in CH.replay(stored, changes).select("id", "seq", "effect").collect()}
    light = {(r.id, r.seq): r.effect for r in CH.replay(stored, changes, values=False).select("id", "seq", "effect").collect()}
    assert full == light


def test_a_batch_that_arrives_late_takes_its_place(spark, sf001, tmp_path):
    """Batches arrive out of order over four runs; the end equals applying all in order."""
    read_table(spark, sf001, "student").write.parquet(str(tmp_path / "student.parquet"))
    changes = read_table(spark, sf001, "student_changes").selectExpr("* EXCEPT (batch_id)", "seq DIV 10 AS batch_id").select(*STUDENT_CHANGES.names)
    batches = sorted(r[0] for r in changes.select("batch_id").distinct().collect())
    late = {batches[2], batches[len(batches) // 2]}
    first = [b for b in batches[:-2] if b not in late]
    for arrived in (first, [batches[len(batches) // 2]], [batches[2]], batches[-2:]):
        changes.filter(changes.batch_id.isin(arrived)).write.mode("append").parquet(str(tmp_path / "student_changes.parquet"))
        got = ST.apply_student_changes(spark, str(tmp_path), str(tmp_path / "out"))
    exp, _ = sequential([r.asDict() for r in read_table(spark, sf001, "student").collect()], [r.asDict() for r in changes.collect()])
    assert_same_rows([tuple(r) for r in got.select("id", *COLS).collect()], exp)
