"""Text fields of a reading: the free-space count and the location tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading white space, optional sign, then decimal digits; the rest is ignored.
LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_int(text) -> Column:
    """The count as the export reads it: the leading integer of the text, else null.

    "12.9" and "12abc" give 12, "1e3" gives 1, "0x1A" gives 0; "", "n/a" and values
    outside the 64-bit range give null.
    """
    return F.regexp_extract(_col(text), LEADING_INTEGER, 1).try_cast("long")


def location_token(location, index: int) -> Column:
    """Token ``index`` (0-based) of the location split on each single space; null if absent.

    No trimming and empty tokens are kept, so "1.3  103.8" gives "1.3" and "".
    """
    return F.get(F.split(_col(location), " ", -1), index)


def text_or_empty(c) -> Column:
    """Text with null written as ""."""
    return F.coalesce(_col(c), F.lit(""))
