"""Strict parsing of delimited text, as built-in column expressions.

Everything here stays inside Spark's generated code: no Python UDFs. Regular
expressions are anchored with ``\\A`` and ``\\z`` because ``$`` would also
match before a trailing newline.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str, min_len: int = 1, max_len: int = 18) -> Column:
    """True when the text is only ASCII digits, ``min_len`` to ``max_len`` of them."""
    return col_of(c).rlike(rf"\A[0-9]{{{min_len},{max_len}}}\z")


def strict_int(c: Column | str, max_len: int = 9) -> Column:
    """Text of 1 to ``max_len`` ASCII digits as an integer, else null.

    Nine digits always fit a 32-bit integer; use ``max_len=18`` with
    ``strict_long`` for 64-bit values.
    """
    c = col_of(c)
    return F.when(is_digits(c, 1, max_len), c.cast("int"))


def strict_long(c: Column | str, max_len: int = 18) -> Column:
    """Text of 1 to ``max_len`` ASCII digits as a 64-bit integer, else null."""
    c = col_of(c)
    return F.when(is_digits(c, 1, max_len), c.cast("bigint"))


def fields(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(col_of(c), re.escape(sep), -1)


def field(tokens: Column, pos: int) -> Column:
    """Element ``pos`` (0-based) of an array, null when out of range."""
    return F.get(tokens, pos)


def strip_trailing(c: Column | str, ch: str) -> Column:
    """Remove every trailing occurrence of the character ``ch``."""
    return F.regexp_replace(col_of(c), re.escape(ch) + r"+\z", "")


def key_prefix(c: Column | str, sep: str = ".") -> Column:
    """Text before the first ``sep``, or the whole text when it has none."""
    return F.substring_index(col_of(c), sep, 1)
