"""Text comparison as the source database does it: case-insensitive, trailing blanks ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose(c: Column | str) -> Column:
    """Text in lower case without trailing blanks: equal for texts that the source takes for equal."""
    return F.lower(F.rtrim(c))


def loose_equals(c: Column, value: str) -> Column:
    """``c = value`` ignoring letter case and trailing blanks (never leading ones)."""
    return loose(c) == F.lit(value.rstrip(" ").lower())
