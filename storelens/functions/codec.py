"""Base64 text to bytes and back, with validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# standard alphabet, length a multiple of four, '=' padding only at the end
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def strip_line_breaks(c: Column) -> Column:
    return F.regexp_replace(c, r"[\r\n]", "")


def is_base64(c: Column) -> Column:
    """True when the text (line breaks removed) is standard padded base64; false for NULL."""
    return F.coalesce(strip_line_breaks(c).rlike(BASE64_PATTERN), F.lit(False))


def decode_base64(c: Column, default: bytes | None = None) -> Column:
    """Decoded bytes of valid base64 text, else ``default``."""
    fallback = F.lit(default).cast("binary") if default is not None else F.lit(None).cast("binary")
    return F.when(is_base64(c), F.unbase64(strip_line_breaks(c))).otherwise(fallback)


def encode_base64(b: Column) -> Column:
    """Standard padded base64 on one line (Spark's encoder breaks lines every 76 characters)."""
    return strip_line_breaks(F.base64(b))
