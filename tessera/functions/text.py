"""Whitespace tokenization, evaluated inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as whitespace: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# U+200B (zero-width space) is not among them.  Java regex syntax.
WHITESPACE_RUN = (
    "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)

# The same set for DuckDB (RE2) in reference SQL.
WHITESPACE_RUN_RE2 = (
    "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)


def token_array(text: Column) -> Column:
    """The whitespace-separated tokens of ``text`` as an array, without empty strings."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda t: t != F.lit(""))
