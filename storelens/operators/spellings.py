"""Names stored under several spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import spelling_key


def column_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of the columns with the most frequent spelling of its name.

    Spellings of a name differ only in case, accents, white space at the ends or entities such
    as ``&amp;``.  Rows are counted per stored value first; only distinct values are compared.
    """
    values = (df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
              .dropna().groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_lines"))
              .withColumn("name", spelling_key("value")))
    names = values.groupBy("column_name", "name").agg(
        F.min(F.struct((-F.col("n_lines")).alias("less"), "value")).alias("main"), F.count(F.lit(1)).alias("n_spellings"))
    return values.join(names, ["column_name", "name"]).select(
        "column_name", "value", "n_lines", F.col("main.value").alias("main_value"), "n_spellings")
