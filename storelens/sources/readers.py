"""Folders of sales files on storage, read with Spark's own readers.

The feed table holds file bodies in a column (see ``feeds``); when the same files sit
in a folder instead, these readers apply the same rules: RFC 4180 quoting with doubled
quotes, a header row, and NA, N/A, null, NaN and empty text as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.feeds import FIELDS, MISSING_TOKENS

TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])


def _missing_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_csv_folder(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Header CSV (or, with ``sep='\\t'``, TSV) files of sales lines; every column text."""
    reader = spark.read.option("header", True).option("sep", sep).option("multiLine", True)
    if sep == ",":
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        reader = reader.option("quote", "\u0000")
    return _missing_to_null(reader.schema(TEXT_SCHEMA).csv(folder))


WHOLE = r"^[+-]?[0-9]+$"
REAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Column types from narrow to wide, each with the text values it can hold.
TYPES = {
    "boolean": lambda c: F.lower(c).isin("true", "false"),
    "int": lambda c: c.rlike(WHOLE) & c.try_cast("int").isNotNull(),
    "bigint": lambda c: c.rlike(WHOLE) & c.try_cast("bigint").isNotNull(),
    "double": lambda c: c.rlike(REAL),
}


def find_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type that holds every value of each text column, from one pass over all rows.

    A column without values stays text.  Whole numbers in columns named ``id`` or ``*_id`` are
    bigint even where all fit an int, so that an id's type doesn't change as files are added.
    """
    kinds = list(TYPES)
    checks = [F.coalesce(F.bool_and(F.when(F.col(f"`{c}`").isNotNull(), TYPES[t](F.col(f"`{c}`")))), F.lit(False)).alias(f"{i}_{t}")
              for i, c in enumerate(text.columns) for t in kinds]
    found = text.agg(*checks).first()
    types = {c: next((t for t in kinds if found[f"{i}_{t}"]), "string") for i, c in enumerate(text.columns)}
    return {c: "bigint" if t == "int" and (c.lower() == "id" or c.lower().endswith("_id")) else t for c, t in types.items()}


def read_typed_csv(spark: SparkSession, folder: str, line_breaks: bool = True) -> DataFrame:
    """Comma-separated files with one header into a table whose column types are found from the data.

    NA, N/A, null, NaN and empty fields are missing: they are NULL and say nothing about the
    type.  All rows count, so the types don't depend on which file holds which row.  Files whose
    fields never hold line breaks can be split between tasks: say so with ``line_breaks=False``.
    """
    text = _missing_to_null(spark.read.options(header=True, multiLine=line_breaks, quote='"', escape='"').csv(folder))
    return text.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in find_types(text).items()])


def read_json_folder(spark: SparkSession, folder: str, whole_documents: bool = True) -> DataFrame:
    """JSON files: one array per file (``whole_documents``) or JSON Lines; values as text."""
    return _missing_to_null(spark.read.option("multiLine", whole_documents)
                            .option("primitivesAsString", True).schema(TEXT_SCHEMA).json(folder))


def read_xml_folder(spark: SparkSession, folder: str, row_tag: str = "SalesItem") -> DataFrame:
    """XML files: one row per ``row_tag`` element, children as text columns."""
    return spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False) \
        .schema(TEXT_SCHEMA).xml(folder)
