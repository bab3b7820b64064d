"""Token expressions.

A token is a maximal run of characters other than the five separators below. Vertical
tab and no-break space are not separators, so they stay inside tokens; case, punctuation
and Unicode are kept exactly, and words compare by code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators: space, tab, line feed, carriage return, form feed.
SEPARATOR_CLASS = "[ \\t\\n\\r\\f]"
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def tokens(text: Column | str) -> Column:
    """``array<string>`` of the tokens of a text column; null text gives no tokens."""
    return F.coalesce(F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                           F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))
