"""Replay of a record change feed (insert / update / delete) onto a table.

Changes apply one at a time in ``seq`` order and each sees the earlier ones.  Only
changes to the same id interact, so the replay is an ordered scan per id (cut into
bounded chunks of seq values, see ``replay``):

* whether the record exists before a change is the last insert/delete state seen
  earlier (the stored table counts as an insert before every change);
* an insert is accepted only when the record does not exist, an update or delete
  only when it does;
* the value a column holds before a change is the last value set to it earlier,
  by the stored row, an accepted insert or an applied update.

Values are carried as one-field structs so that "set to NULL" differs from "not set".
The final table and the per-batch counts are aggregations over the replayed events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ["code", "name", "age", "avatar", "intro"]
_BEFORE_ALL = -(2 ** 62)


CHUNK_WIDTH = 1 << 16  # seq values per replay chunk: bounds the rows one window task sees


def _carry_in(events: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per (key, chunk): the last non-NULL ``value`` of all earlier chunks of the key.

    One summary row per (key, chunk) holds the chunk's last value; a window over those
    summaries (few per key) carries it forward."""
    ends = events.groupBy(key, "_chunk").agg(
        F.max_by(value, F.when(value.isNotNull(), F.col("seq"))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(key, "_chunk", F.last("_end", ignorenulls=True).over(earlier).alias(name))


def touched(stored: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The stored records that the feed names; no other record needs a replay."""
    return stored.join(changes.select(key).distinct(), key, "left_semi")


def replay(stored: DataFrame, changes: DataFrame, key: str = "id",
           columns: list[str] = VALUE_COLUMNS, chunk_width: int = CHUNK_WIDTH,
           values: bool = True) -> DataFrame:
    """One row per stored record and per change, with ``effect`` and, per column,
    ``set_<c>`` (struct or NULL) and ``prev_<c>`` (value held before the event).

    effect is one of ``stored``, ``insert``, ``rejected_insert``, ``update``,
    ``missing_update``, ``delete``, ``missing_delete``.

    A record's history is cut into chunks of ``chunk_width`` seq values.  Windows run
    per (id, chunk), so a record with a huge number of changes is spread over many
    tasks; the state entering a chunk comes from per-chunk summaries (``_carry_in``).
    With ``values=False`` only the effects are worked out (no set_/prev_ columns).
    """
    base = stored.select(
        F.col(key), F.lit(_BEFORE_ALL).cast("long").alias("seq"), F.lit(None).cast("long").alias("batch_id"),
        F.lit("stored").alias("op"), F.lit(None).cast("array<string>").alias("fields"),
        *[F.col(c) for c in columns])
    events = base.unionByName(changes.select(key, "seq", "batch_id", "op", "fields", *columns)) \
        .withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk_width)))
    w_before = Window.partitionBy(key, "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    state = (F.when(F.col("op").isin("stored", "insert"), F.lit(True))
             .when(F.col("op") == "delete", F.lit(False)))
    events = events.join(_carry_in(events, key, state, "_carry_state"), [key, "_chunk"])
    exists_before = F.coalesce(F.last(state, ignorenulls=True).over(w_before), F.col("_carry_state"), F.lit(False))
    events = events.withColumn("_exists", exists_before)
    effect = (F.when(F.col("op") == "stored", F.lit("stored"))
              .when(F.col("op") == "insert",
                    F.when(F.col("_exists"), F.lit("rejected_insert")).otherwise(F.lit("insert")))
              .when(F.col("op") == "update",
                    F.when(F.col("_exists"), F.lit("update")).otherwise(F.lit("missing_update")))
              .when(F.col("op") == "delete",
                    F.when(F.col("_exists"), F.lit("delete")).otherwise(F.lit("missing_delete"))))
    events = events.withColumn("effect", effect)
    if not values:
        return events.drop("_chunk", "_carry_state")
    named = lambda c: F.coalesce(F.array_contains(F.col("fields"), F.lit(c)), F.lit(False))
    sets = {}
    for c in columns:
        wrapped = F.struct(F.col(c).alias("v"))
        null_wrapped = F.struct(F.lit(None).cast(events.schema[c].dataType).alias("v"))
        sets[c] = (F.when(F.col("effect") == "stored", wrapped)
                   .when(F.col("effect") == "insert", F.when(named(c), wrapped).otherwise(null_wrapped))
                   .when((F.col("effect") == "update") & named(c), wrapped))
    events = events.select("*", *[sets[c].alias(f"set_{c}") for c in columns])
    ends = events.groupBy(key, "_chunk").agg(*[
        F.max_by(F.col(f"set_{c}"), F.when(F.col(f"set_{c}").isNotNull(), F.col("seq"))).alias(f"_end_{c}")
        for c in columns])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(key, "_chunk", *[F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                         for c in columns])
    events = events.join(carry, [key, "_chunk"])
    events = events.select("*", *[
        F.coalesce(F.last(f"set_{c}", ignorenulls=True).over(w_before), F.col(f"_carry_{c}")).alias(f"prev_{c}")
        for c in columns])
    return events.drop("_chunk", "_carry_state", *[f"_carry_{c}" for c in columns])


def final_table(events: DataFrame, key: str = "id", columns: list[str] = VALUE_COLUMNS) -> DataFrame:
    """The table after every change: per id the last existence state and last set values."""
    alive = (F.when(F.col("effect").isin("stored", "insert", "rejected_insert"), F.lit(True))
             .when(F.col("effect") == "delete", F.lit(False)))
    aggs = [F.max_by(alive, F.when(alive.isNotNull(), F.col("seq"))).alias("_alive")]
    aggs += [F.max_by(F.col(f"set_{c}"), F.when(F.col(f"set_{c}").isNotNull(), F.col("seq"))).alias(f"_v_{c}")
             for c in columns]
    last = events.groupBy(key).agg(*aggs).filter(F.col("_alive"))
    return last.select(key, *[F.col(f"_v_{c}.v").alias(c) for c in columns])


def rejected_changes(events: DataFrame) -> DataFrame:
    """Changes that could not apply: inserts of existing ids (rejected), and updates or
    deletes of missing ids (no effect)."""
    return (events.filter(F.col("effect").isin("rejected_insert", "missing_update", "missing_delete"))
            .select("seq", "batch_id", "op", "id", "effect"))


def altered(columns: list[str] = VALUE_COLUMNS) -> Column:
    """Whether a replayed update sets any column to another value (NULLs count as equal)."""
    out = F.lit(False)
    for c in columns:
        named = F.coalesce(F.array_contains(F.col("fields"), F.lit(c)), F.lit(False))
        out = out | (named & ~F.col(f"prev_{c}.v").eqNullSafe(F.col(c)))
    return out


def batch_counts(events: DataFrame, batches: DataFrame, columns: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Per batch_id: accepted inserts, updates that altered a stored value (NULL-safe),
    and deletes that removed a record; every batch appears, with zeros."""
    changed = events.filter(F.col("batch_id").isNotNull()).select(
        "batch_id",
        (F.col("effect") == "insert").cast("long").alias("ins"),
        ((F.col("effect") == "update") & altered(columns)).cast("long").alias("upd"),
        (F.col("effect") == "delete").cast("long").alias("dele"))
    per = changed.groupBy("batch_id").agg(F.sum("ins").alias("inserted"), F.sum("upd").alias("updated"),
                                          F.sum("dele").alias("deleted"))
    return (batches.select("batch_id").distinct().join(per, "batch_id", "left")
            .select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ["inserted", "updated", "deleted"]]))


def apply_changes(stored: DataFrame, changes: DataFrame, key: str = "id",
                  columns: list[str] = VALUE_COLUMNS) -> DataFrame:
    """The table after every change, from aggregations only (no per-id window), so a
    record with a very large number of changes is still split over many tasks.

    For each id: after the last delete, the first insert starts the final record's
    life (every later insert is rejected, because the record exists); with no delete,
    the stored row starts it, or else the first insert.  Every update after that start
    applies, so a column's final value is the last update naming it, if that update
    came after the start, and otherwise the value the start gave it.
    """
    named = lambda c: F.coalesce(F.array_contains(F.col("fields"), F.lit(c)), F.lit(False))
    last_delete = changes.groupBy(key).agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_last_del"))
    after = F.col("seq") > F.coalesce(F.col("_last_del"), F.lit(_BEFORE_ALL))
    starts = F.when((F.col("op") == "insert") & after, F.col("seq"))
    insert_values = F.struct(F.col("fields").alias("fields"), *[F.col(c) for c in columns])
    aggs = [F.first("_last_del").alias("_last_del"),
            F.min(starts).alias("_ins_seq"),
            F.min_by(insert_values, starts).alias("_ins")]
    for c in columns:
        upd = F.when((F.col("op") == "update") & named(c), F.col("seq"))
        aggs += [F.max(upd).alias(f"_u_seq_{c}"), F.max_by(F.struct(F.col(c).alias("v")), upd).alias(f"_u_{c}")]
    per_id = changes.join(last_delete, key).groupBy(key).agg(*aggs)
    base = stored.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_stored"))
    both = base.join(per_id, key, "full_outer")
    from_stored = F.col("_last_del").isNull() & F.coalesce(F.col("_stored"), F.lit(False))
    alive = from_stored | F.col("_ins_seq").isNotNull()
    start_seq = F.when(from_stored, F.lit(_BEFORE_ALL)).otherwise(F.col("_ins_seq"))
    out = []
    for c in columns:
        start_value = F.when(from_stored, F.col(f"_s_{c}")).otherwise(
            F.when(F.coalesce(F.array_contains(F.col("_ins.fields"), F.lit(c)), F.lit(False)), F.col(f"_ins.{c}")))
        updated = F.col(f"_u_seq_{c}").isNotNull() & (F.col(f"_u_seq_{c}") > start_seq)
        out.append(F.when(updated, F.col(f"_u_{c}.v")).otherwise(start_value).alias(c))
    return both.filter(alive).select(key, *out)
