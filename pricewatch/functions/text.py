"""Character classes and whitespace handling shared by the column functions.

Java's ``\\s`` misses the no-break and other Unicode spaces that Python's
``str.split``/``str.strip`` treat as white space, so every pattern uses the
class below: ASCII white space, the separators U+001C..U+001F and U+0085,
and every Unicode space separator (``\\p{Z}``). The same text works in
Java regular expressions and in RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
NOT_WS = r"[^\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip_ws(col: Column) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(col, rf"\A{WS}+|{WS}+\z", "")


def squash_ws(col: Column) -> Column:
    """Collapse white-space runs to one space and trim."""
    return strip_ws(F.regexp_replace(col, rf"{WS}+", " "))


def is_ascii_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col.rlike(r"\A[0-9]+\z")


def digits_to_long(col: Column) -> Column:
    """The number an all-digit text spells, or null (also on 64-bit overflow)."""
    return F.when(is_ascii_digits(col), col.try_cast("bigint"))


def words(col: Column) -> Column:
    """Words of a text split on white-space runs after trimming."""
    return F.split(strip_ws(col), f"{WS}+")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
