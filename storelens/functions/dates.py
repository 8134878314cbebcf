"""Parsing of invoice dates written as day/month/year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.text import trim_ws

# day and month of one or two digits, a four-digit year
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_dmy(c: Column | str) -> Column:
    """A day/month/year text as a date; NULL when absent, malformed or not a real day.

    Surrounding white space is ignored and zero padding is allowed (``5/8/2022`` and
    ``05/08/2022`` are the same day).  ``31/2/2022``, ``12/13/2022``, two-digit years
    and ISO text give NULL.  The parser is strict, so impossible days never roll over.
    """
    s = trim_ws(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(DMY_PATTERN), F.try_to_date(s, "d/M/yyyy"))


def month_label(month: Column) -> Column:
    """English three-letter month name (Jan ... Dec) of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMM")


def split_date_parts(c: Column | str) -> list[Column]:
    """day, month and year of a day/month/year text, as *text* pieces split on '/'."""
    col = F.col(c) if isinstance(c, str) else c
    return [F.split_part(col, F.lit("/"), F.lit(i)).alias(n) for i, n in ((1, "day"), (2, "month"), (3, "year"))]
