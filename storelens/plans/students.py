"""Student-record jobs: filters, ordered listings, pages, edits and the change feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storelens.functions.codec import decode_base64, encode_base64, is_base64
from storelens.operators import changes as CH
from storelens.operators import records as RC
from storelens.operators.history import record_versions
from storelens.session import new_run_dir
from storelens.sources.tables import read_table


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student")


def filter_range(spark: SparkSession, data_dir: str, low: int = 22, high: int = 26) -> DataFrame:
    """Students with low <= age <= high."""
    return RC.filter_range(_students(spark, data_dir), "age", low, high).select(*RC.STUDENT_COLUMNS)


def filter_equals(spark: SparkSession, data_dir: str, code: str = "sv0000001") -> DataFrame:
    """Students whose code equals ``code`` ignoring case and accents."""
    return RC.filter_equals(_students(spark, data_dir), "code", code).select(*RC.STUDENT_COLUMNS)


def filter_sort(spark: SparkSession, data_dir: str, low: int = 22, high: int = 26) -> DataFrame:
    """Students within an age range, oldest first, numbered from 1."""
    return RC.filter_sort(_students(spark, data_dir), low, high)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student by age (NULLs first), then id, numbered from 1."""
    return RC.sort_rows(_students(spark, data_dir))


def page_rows(spark: SparkSession, data_dir: str, size: int = 3, offset: int = 3) -> DataFrame:
    """One page of students by id: positions offset+1 to offset+size."""
    return RC.page_rows(_students(spark, data_dir), size, offset)


def paginate_all(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Every student by id with its page number, in one pass."""
    return RC.paginate_all(_students(spark, data_dir), size)


def _snapshot(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` as a new snapshot folder (the input stays readable) and read it back."""
    path = out_dir or new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def update_where(spark: SparkSession, data_dir: str, code: str = "sv0000001",
                 new_name: str | None = "Renamed Student", out_dir: str | None = None) -> DataFrame:
    """Students with a code (case and accents ignored) renamed; written as a new snapshot."""
    updated = RC.update_where(_students(spark, data_dir), "code", code, "name", new_name)
    return _snapshot(spark, updated.select(*RC.STUDENT_COLUMNS), "update_where", out_dir)


def insert_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the insert changes as new records with ids after the current largest."""
    stored = _students(spark, data_dir)
    changes = read_table(spark, data_dir, "student_changes").filter(F.col("op") == "insert")
    named = lambda c: F.coalesce(F.array_contains("fields", F.lit(c)), F.lit(False))
    new = changes.select("seq", *[F.when(named(c), F.col(c)).alias(c) for c in CH.VALUE_COLUMNS])
    out = RC.insert_rows(stored, new, [F.asc("seq")])
    return _snapshot(spark, out.select(*RC.STUDENT_COLUMNS), "insert_rows", out_dir)


def base64_roundtrip(spark: SparkSession, data_dir: str, default: bytes | None = None) -> DataFrame:
    """Student avatars decoded from base64, flagged when invalid, and re-encoded on one line."""
    s = _students(spark, data_dir)
    decoded = decode_base64(F.col("avatar"), default)
    return s.select("id", is_base64(F.col("avatar")).alias("valid"), decoded.alias("avatar_bytes")) \
        .select("id", "valid", F.length("avatar_bytes").cast("int").alias("byte_length"), "avatar_bytes",
                encode_base64(F.col("avatar_bytes")).alias("reencoded"))


# --- change feed ---------------------------------------------------------------------------

def _log(spark: SparkSession, out_dir: str) -> list:
    """Committed runs in order, each with its snapshot and the batches it was the first to apply."""
    try:
        return spark.read.schema("run int, upto_batch long, path string, batches array<long>").json(f"{out_dir}/_commits") \
            .orderBy("run").collect()
    except AnalysisException:
        return []


def apply_student_changes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply the pending batches of the change feed and write a new snapshot.

    The output folder keeps every snapshot and a commit log with the batches that each run
    applied.  A run starts from the latest snapshot before the oldest new batch, or from the
    stored table, and applies all batches after it: so a batch that arrives late takes its
    place in the order, no batch counts twice, and a run that stopped part-way is ignored.
    Rejected and ineffective changes are written beside the snapshot with their seq.
    """
    log = _log(spark, out_dir)
    changes = read_table(spark, data_dir, "student_changes")
    # One number for each batch ever applied: a batch is a delivery of many changes.
    applied = {b: entry["run"] for entry in log for b in entry["batches"]}
    new = sorted(r[0] for r in changes.select("batch_id").distinct().collect() if r[0] not in applied)
    stored = _students(spark, data_dir).select(*RC.STUDENT_COLUMNS)
    if not new:
        return spark.read.parquet(log[-1]["path"]) if log else _snapshot(
            spark, stored, "student_change_apply", f"{out_dir}/snapshot-initial-{uuid.uuid4().hex[:12]}")
    # A later run may have put a batch in front of a snapshot, which is then out of date.
    usable = [e for e in log if e["upto_batch"] < new[0]
              and not any(b <= e["upto_batch"] and run > e["run"] for b, run in applied.items())]
    base = stored
    if usable:
        base = spark.read.parquet(usable[-1]["path"])
        changes = changes.filter(F.col("batch_id") > usable[-1]["upto_batch"])
    run, upto = len(log) + 1, max([*applied, *new])
    path = f"{out_dir}/snapshot-{run}"
    CH.apply_changes(base, changes).select(*RC.STUDENT_COLUMNS).write.mode("overwrite").parquet(path)
    CH.rejected_changes(CH.replay(CH.touched(base, changes), changes, values=False)) \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected-{run}")
    spark.createDataFrame([(run, int(upto), path, new)], "run int, upto_batch long, path string, batches array<long>") \
        .coalesce(1).write.mode("append").json(f"{out_dir}/_commits")
    return spark.read.parquet(path)


def student_change_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the student change feed and return the new table (see apply_student_changes)."""
    out = out_dir or new_run_dir(spark, "student_change_apply")
    return apply_student_changes(spark, data_dir, out).select(*RC.STUDENT_COLUMNS)


def student_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, changed and deleted by each batch of the change feed."""
    changes = read_table(spark, data_dir, "student_changes")
    events = CH.replay(CH.touched(_students(spark, data_dir).select(*RC.STUDENT_COLUMNS), changes), changes)
    return CH.batch_counts(events, changes)


def student_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every student record, with the changes that began and ended it."""
    return record_versions(_students(spark, data_dir).select(*RC.STUDENT_COLUMNS), read_table(spark, data_dir, "student_changes"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

FILTER_RANGE_SQL = "SELECT id, code, name, age, avatar, intro FROM student WHERE age BETWEEN 22 AND 26"
FILTER_EQUALS_SQL = (
    "SELECT id, code, name, age, avatar, intro FROM student "
    "WHERE lower(strip_accents(code)) = lower(strip_accents('sv0000001'))")
FILTER_SORT_SQL = (
    "SELECT row_number() OVER (ORDER BY age DESC, id) AS position, id, code, name, age FROM student "
    "WHERE age BETWEEN 22 AND 26")
SORT_ROWS_SQL = (
    "SELECT row_number() OVER (ORDER BY age ASC NULLS FIRST, id) AS position, id, code, name, age FROM student")
PAGE_ROWS_SQL = (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY id) AS position, id, code, name, age FROM student) "
    "WHERE position > 3 AND position <= 6")
PAGINATE_ALL_SQL = (
    "SELECT CAST((position - 1) // 3 AS BIGINT) AS page, position, id, code, name FROM "
    "(SELECT row_number() OVER (ORDER BY id) AS position, id, code, name FROM student)")
UPDATE_WHERE_SQL = (
    "SELECT id, code, CASE WHEN lower(strip_accents(code)) = lower(strip_accents('sv0000001')) "
    "THEN 'Renamed Student' ELSE name END AS name, age, avatar, intro FROM student")
INSERT_ROWS_SQL = (
    "SELECT id, code, name, age, avatar, intro FROM student UNION ALL "
    "SELECT (SELECT COALESCE(max(id), 0) FROM student) + row_number() OVER (ORDER BY seq) AS id, "
    "CASE WHEN list_contains(fields, 'code') THEN code END, CASE WHEN list_contains(fields, 'name') THEN name END, "
    "CASE WHEN list_contains(fields, 'age') THEN age END, CASE WHEN list_contains(fields, 'avatar') THEN avatar END, "
    "CASE WHEN list_contains(fields, 'intro') THEN intro END FROM student_changes WHERE op = 'insert'")
