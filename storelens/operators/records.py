"""Record lists: range and key filters, ordered listings with positions, pages, edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.text import blind_equals
from storelens.operators.positions import with_position

STUDENT_COLUMNS = ["id", "code", "name", "age", "avatar", "intro"]
LIST_COLUMNS = ["position", "id", "code", "name", "age"]


def filter_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with low <= column <= high; NULLs are left out."""
    return df.filter(F.col(column).between(low, high))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose text column equals value ignoring case and accents."""
    return df.filter(blind_equals(column, value))


def filter_sort(df: DataFrame, low: int = 22, high: int = 26) -> DataFrame:
    """Students with low <= age <= high, oldest first (ties by id), numbered from 1."""
    kept = filter_range(df, "age", low, high).select(*LIST_COLUMNS[1:])
    return with_position(kept, [F.desc("age"), F.asc("id")]).select(*LIST_COLUMNS)


def sort_rows(df: DataFrame) -> DataFrame:
    """Every student, youngest first with NULL ages first, ties by id, numbered from 1."""
    return with_position(df.select(*LIST_COLUMNS[1:]), [F.asc_nulls_first("age"), F.asc("id")]).select(*LIST_COLUMNS)


def page_rows(df: DataFrame, size: int = 3, offset: int = 3) -> DataFrame:
    """Students by id, positions offset+1 .. offset+size.

    Only the first offset + size rows are kept in order, in each task and then over all.
    """
    first = df.select(*LIST_COLUMNS[1:]).orderBy("id").limit(offset + size)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy("id")).cast("long"))
    return numbered.filter(F.col("position") > offset).select(*LIST_COLUMNS)


def paginate_all(df: DataFrame, size: int = 3) -> DataFrame:
    """Every student by id with page = (position - 1) div size, in one pass."""
    numbered = with_position(df.select("id", "code", "name"), [F.asc("id")])
    page = F.floor((F.col("position") - 1) / F.lit(size)).cast("long")
    return numbered.select(page.alias("page"), "position", "id", "code", "name")


def load_order(df: DataFrame, first: list[str]) -> list[str]:
    """Sort keys: the given columns, then every other column in table order."""
    return first + [c for c in df.columns if c not in first]


def head_rows(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first n rows ordered by ``keys`` (each ascending, NULLs first), positions 1..n.

    Planned as a top-n: every task keeps its best n rows, so nothing is fully sorted.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      *df.columns)


def tail_rows(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The last n rows ordered by ``keys``, still ascending; position counts in the whole
    order.  The total is a scalar subquery; the rows come from a reversed top-n."""
    reverse = [F.col(k).desc_nulls_last() for k in keys]
    total = df.select(F.count(F.lit(1))).scalar()
    bottom = df.orderBy(*reverse).limit(n)
    from_end = F.row_number().over(Window.orderBy(*reverse))
    out = bottom.select((total - from_end + F.lit(1)).cast("long").alias("position"), *df.columns)
    return out.orderBy("position")


def update_where(df: DataFrame, column: str, value: str, target: str, new_value) -> DataFrame:
    """Set ``target`` to ``new_value`` on rows whose ``column`` equals ``value`` ignoring
    case and accents; every other row and column is unchanged."""
    hit = blind_equals(column, value)
    new = F.lit(new_value).cast(df.schema[target].dataType)
    return df.withColumn(target, F.when(hit, new).otherwise(F.col(target)))


def insert_rows(stored: DataFrame, new_rows: DataFrame, order: list[Column],
                id_col: str = "id") -> DataFrame:
    """Append ``new_rows`` (without ids) after ``stored``; the i-th new row, in ``order``,
    gets the largest stored id + i.  Missing columns are NULL."""
    top = stored.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = with_position(new_rows, order, name="_i")
    appended = numbered.withColumn(id_col, (top + F.col("_i")).cast(stored.schema[id_col].dataType))
    appended = appended.select(*[F.col(c) if c in appended.columns
                                 else F.lit(None).cast(stored.schema[c].dataType).alias(c)
                                 for c in stored.columns])
    return stored.unionByName(appended)


def update_by_key(stored: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Replace every non-key column of the rows whose key appears in ``updates``; NULL
    values overwrite; keys not stored change nothing.  Update keys must be distinct."""
    cols = [c for c in stored.columns if c != key]
    new = updates.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_hit"))
    joined = stored.join(new, key, "left")
    return joined.select(key, *[F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                                for c in cols]).select(*stored.columns)


def delete_by_key(stored: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Every stored row whose key is not in ``keys`` (a hard delete, as an anti-join)."""
    return stored.join(keys.select(key), key, "left_anti").select(*stored.columns)
