"""Lenient conversions of text to numbers, and text cleaning.

Survey data arrives as text from CSV files and JSON documents.  These helpers
turn such text into typed columns the way the analysis expects: blanks around
a value are ignored, ``NaN`` and unreadable text become NULL, and integer
columns accept decimal text, truncating toward zero (``-7.8`` gives ``-7``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal numbers. A plain cast would also take ``7d`` and ``0x1p3``.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_blanks(c: Column) -> Column:
    """Remove spaces and tabs around a text value; empty text becomes NULL."""
    return F.nullif(F.btrim(c, F.lit(" \t")), F.lit(""))


def to_double(c: Column) -> Column:
    """Text (or number) to DOUBLE; NaN and unreadable text give NULL."""
    return F.when(c.cast("string").rlike(DECIMAL), c.try_cast("double"))


def to_integral(c: Column, kind: str = "int") -> Column:
    """Text (or number) to an integer type, truncating decimals toward zero."""
    direct = c.try_cast(kind)
    return F.coalesce(direct, to_double(c).try_cast(kind))


def utf8_text(c: Column) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))
