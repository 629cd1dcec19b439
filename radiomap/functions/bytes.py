"""Byte-level access to BINARY columns through their hexadecimal text.

``hex(payload)`` is computed once per row; a byte or a nibble at any offset
is then a ``substring`` and a base-16 ``conv``, all inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pos(offset) -> Column:
    return offset if isinstance(offset, Column) else F.lit(offset)


def byte_at(hexed: Column, offset) -> Column:
    """Unsigned value (0-255) of the byte at 0-based ``offset``; NULL past the end."""
    return F.conv(F.substring(hexed, _pos(offset) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def nibble_at(hexed: Column, offset, index: int) -> Column:
    """Value (0-15) of nibble ``index`` (0 = high) of the byte at ``offset``."""
    return F.conv(F.substring(hexed, _pos(offset) * 2 + 1 + index, F.lit(1)), 16, 10).cast("int")


def signed_byte(value: Column) -> Column:
    """Two's-complement reading of an unsigned byte value."""
    return (value + 128) % 256 - 128


def flag(status: Column, mask: int) -> Column:
    return (status.bitwiseAND(F.lit(mask))) != 0
