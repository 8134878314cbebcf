"""Text expressions: trimming, names, accent- and case-blind comparison, Unicode forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which 'cafe x' equals 'CAFÉ X': blind to case and accents.
CASE_ACCENT_BLIND = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def blind_equals(c: Column | str, value: str | Column) -> Column:
    """Equality that ignores case and accents; the stored spelling is left as it is."""
    other = value if isinstance(value, Column) else F.lit(value)
    return F.collate(_col(c), CASE_ACCENT_BLIND) == F.collate(other, CASE_ACCENT_BLIND)


def contains_literal(c: Column | str, term: str) -> Column:
    """Whether ``c`` contains ``term`` as plain text (no pattern characters)."""
    return F.instr(_col(c), term) > 0


def normalize_email(c: Column | str = "email") -> Column:
    """Trimmed and lower-cased, for matching; NULL stays NULL."""
    return F.lower(trim_ws(c))


def id_text(c: Column | str = "customer_id") -> Column:
    """An integer id written in decimal."""
    return _col(c).cast("string")


def compose_unicode(c: Column | str) -> Column:
    """NFC form of a text column, inside the JVM.

    Spark SQL has no normalisation function, but Spark ships ICU4J (it backs the
    collations), whose static ``Normalizer.compose(text, false)`` gives NFC; ``reflect``
    calls it per value.  Pure-ASCII values and NULLs skip the call.
    """
    col = _col(c)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                               col, F.lit(False))
    return F.when(col.isNull() | col.rlike(r"^[\x00-\x7F]*$"), col).otherwise(composed)


def spelling_key(c: Column | str) -> Column:
    """What all spellings of a name share: entities decoded, ends trimmed, no case, no accents."""
    text = _col(c)
    for entity, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):  # the last could make new ones
        text = F.replace(text, F.lit(entity), F.lit(sign))
    text = F.lower(F.upper(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))
    apart = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False))
    return F.regexp_replace(apart, r"\p{M}+", "")
