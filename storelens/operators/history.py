"""Every version of each record, from the replay of its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.changes import CHUNK_WIDTH, VALUE_COLUMNS, altered, replay, touched


def record_versions(stored: DataFrame, changes: DataFrame, columns: list[str] = VALUE_COLUMNS,
                    chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """One row per version of a record: ``version`` from 1, the seq of the changes that began
    and ended it, and its values.

    Stored records, accepted inserts and updates that alter a value begin versions; the next
    altering update or delete ends them.  ``from_seq`` is NULL for stored records and ``to_seq``
    for versions that still hold.  Numbers and ends are found within chunks of ``chunk_width``
    seq values; a summary of each chunk joins them up, so one record may have any number of changes.
    """
    events = replay(touched(stored, changes), changes, columns=columns, chunk_width=chunk_width)
    begins = F.col("effect").isin("stored", "insert", "update")
    turns = (events.where(F.col("effect").isin("stored", "insert", "delete") | ((F.col("effect") == "update") & altered(columns)))
             .select("id", "seq", begins.alias("begins"), F.floor(F.col("seq") / F.lit(chunk_width)).alias("chunk"),
                     (F.col("effect") == "stored").alias("stored"),
                     *[F.coalesce(f"set_{c}", f"prev_{c}")["v"].alias(c) for c in columns]))
    chunks = Window.partitionBy("id").orderBy("chunk")
    joints = turns.groupBy("id", "chunk").agg(F.min("seq").alias("first"), F.count_if("begins").alias("n")).select(
        "id", "chunk", F.lead("first").over(chunks).alias("next_first"),
        F.coalesce(F.sum("n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy("id", "chunk").orderBy("seq")
    own = F.sum(F.col("begins").cast("int")).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = (turns.withColumns({"own": own, "following": F.lead("seq").over(within)}).where("begins")
                .join(joints, ["id", "chunk"])
                .select("id", (F.col("before") + F.col("own")).cast("int").alias("version"),
                        F.when(~F.col("stored"), F.col("seq")).alias("from_seq"),
                        F.coalesce("following", "next_first").alias("to_seq"), *columns))
    untouched = stored.join(changes.select("id"), "id", "left_anti").select(
        "id", F.lit(1).alias("version"), F.lit(None).cast("long").alias("from_seq"), F.lit(None).cast("long").alias("to_seq"), *columns)
    return versions.unionByName(untouched)
