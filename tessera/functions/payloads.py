"""Parsing of ``key,number`` message payloads.

A payload splits at commas. The key is the first field exactly (spaces and case kept,
possibly empty). The number is the second field with spaces and tabs trimmed, accepted
only as a finite decimal: optional sign, digits, optional fraction, optional exponent.
Later fields are ignored. Null, a single field, an empty number or any other number text
(``NaN``, hex, ``1.5.2``) makes the payload malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A number is summed in two parts: an exact decimal of up to 15 integer and 12 fraction digits,
# whose total does not depend on the order, and the double that this leaves over. The second part
# is zero for everyday numbers and carries those too large or too small for the first.
EXACT_TYPE = "decimal(27,12)"
EXACT_LIMIT = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_key(payload: Column | str) -> Column:
    """The first comma-separated field, or null for a payload without a comma."""
    p = _col(payload)
    return F.when(F.instr(p, ",") > 0, F.substring_index(p, ",", 1))


def payload_number_text(payload: Column | str) -> Column:
    """The second comma-separated field with spaces and tabs trimmed, or null."""
    fields = F.split(_col(payload), ",", -1)
    return F.btrim(F.get(fields, 1), F.lit(" \t"))


def payload_number(payload: Column | str) -> Column:
    """The payload's number as a finite double, or null when the payload is malformed."""
    text = payload_number_text(payload)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def exact(value: Column | str) -> Column:
    """The part of a parsed number that is summed as an exact decimal."""
    x = _col(value)
    return F.when(F.abs(x) < EXACT_LIMIT, x).otherwise(0.0).cast(EXACT_TYPE)


def remainder(value: Column | str, part: Column | str | None = None) -> Column:
    """What :func:`exact` leaves over, as a double; ``part`` is its result, if that is a column already."""
    return _col(value) - (exact(value) if part is None else _col(part)).cast("double")


def number_text(value: Column | str) -> Column:
    """A double written as decimal text that parses back to exactly the same double."""
    return _col(value).cast("string")
