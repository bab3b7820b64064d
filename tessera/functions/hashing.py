"""Seeded pseudo-random values that are pure functions of (seed, field, id).

Each value comes from the first 32 bits of the MD5 of ``"<seed>:<field>:<id>"``, so it is
the same on every run, partitioning and engine; DuckDB can compute the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_int(seed: int, field: str, ident: Column | str, modulus: int) -> Column:
    """A pseudo-random integer in ``[0, modulus)`` for each id."""
    ident = F.col(ident) if isinstance(ident, str) else ident
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), ident.cast("string"))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(word, F.lit(modulus)).cast("int")


def letter(index: Column) -> Column:
    """The lower-case letter with a 0-based alphabet index."""
    return F.char(F.lit(97) + index)
