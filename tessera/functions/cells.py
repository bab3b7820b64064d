"""Column expressions for wide-column cells: row-key prefixes, integer cells, byte encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer cell is ASCII: an optional sign, then decimal digits only.
INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_prefix(row_key: Column | str, sep: str = "#") -> Column:
    """The part of a composite row key before its first separator (the whole key if none)."""
    return F.substring_index(_col(row_key), sep, 1)


def utf8_text(value: Column | str) -> Column:
    """Cell bytes decoded as UTF-8, with invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def int_from_ascii(value: Column | str) -> Column:
    """The 32-bit integer a cell holds as ASCII text, or null when it holds anything else.

    Digits only, with an optional sign; spaces, line ends, dots, non-ASCII digits and
    values outside the signed 32-bit range give null. Leading zeros are allowed.
    """
    text = utf8_text(value)
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))


def be32_hex(total: Column | str) -> Column:
    """A 32-bit integer as 4-byte big-endian two's complement, in upper-case hex."""
    return F.lpad(F.hex(_col(total).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def be32_bytes(total: Column | str) -> Column:
    """A 32-bit integer as its 4 big-endian bytes."""
    return F.unhex(be32_hex(total))


def bytes_hex(value: Column | str) -> Column:
    """Bytes as upper-case hex."""
    return F.hex(_col(value))
