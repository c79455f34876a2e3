"""Strict text-to-number parsing as Column expressions.

Spark's own casts are lenient in ways the feeds must not be: they accept
decimals for some types, trim only some characters, and under non-ANSI
settings silently wrap or null.  These helpers validate the text with a
regular expression first, then use ``try_cast`` so out-of-range values
become null on every setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, with white space around.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

_TYPES = {32: "int", 64: "bigint"}


def utf8_text(col: Column) -> Column:
    """Binary payload as text; null when the bytes are not valid UTF-8."""
    text = col.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def is_int_text(text: Column) -> Column:
    """True when ``text`` is a signed ASCII integer, white space allowed around it."""
    return text.rlike(INT_PATTERN)


def strict_int(text: Column, bits: int = 64) -> Column:
    """Parse a signed decimal integer of ``bits`` (32 or 64); null if malformed or out of range."""
    return F.when(is_int_text(text), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast(_TYPES[bits]))


def field(text: Column, n: int) -> Column:
    """The ``n``-th (1-based) comma-separated field of ``text``, or null if absent."""
    return F.get(F.split(text, ",", -1), n - 1)
