"""Text column expressions.

White space means the characters space, tab, line feed, carriage return,
form feed and vertical tab (Java's ``\\s``); Spark's own ``trim`` only strips
spaces, so these helpers use regular expressions instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[ \t\n\r\f\x0B]"
NON_WS = r"[^ \t\n\r\f\x0B]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_visible_char(c) -> Column:
    """True when the text holds at least one non-white-space character."""
    return F.coalesce(_col(c).rlike(NON_WS), F.lit(False))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def tokens(c) -> Column:
    """Array of maximal non-white-space runs, kept as written."""
    return F.regexp_extract_all(_col(c), F.lit(f"{NON_WS}+"), 0)


def split_exact(c, sep: str) -> Column:
    """Split on a literal separator, keeping trailing empty fields."""
    return F.split(_col(c), re.escape(sep), -1)


def drop_trailing(c, sep: str) -> Column:
    """Remove any run of the separator at the end of the text."""
    return F.regexp_replace(_col(c), f"(?:{re.escape(sep)})+$", "")


def split_fields(c, sep: str, drop_trailing_separators: bool = False) -> Column:
    """Split text into fields on a literal separator.

    With ``drop_trailing_separators`` the trailing separators are removed
    first, which mirrors how JVM ``String.split`` drops trailing empty
    fields; without it, ``a,b,`` has three fields.
    """
    c = _col(c)
    if drop_trailing_separators:
        c = drop_trailing(c, sep)
    return split_exact(c, sep)


def field(arr: Column, n: int) -> Column:
    """1-based field of an array, null when the array is shorter."""
    return F.try_element_at(arr, F.lit(n))


def number(c) -> Column:
    """A plain number (digits, point, exponent) as a double; null for all else, such as '4d', 'NaN' or 'Infinity'."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def utf8(c) -> Column:
    """Decode a binary column as UTF-8 text."""
    return F.decode(_col(c), "UTF-8")
