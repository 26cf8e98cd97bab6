"""Byte values as text, without failing on bytes that are not UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8 (an empty value is)."""
    return F.is_valid_utf8(value.cast("string"))


def utf8_or_null(value: Column) -> Column:
    """The bytes decoded as UTF-8, or NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(text, "UTF-8")
