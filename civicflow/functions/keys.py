"""Serving-key expressions.

Yearly rows are keyed ``AA_YYYY``: the area code left-padded with zeros to at
least two characters, an underscore, then the year. Codes are never cut, so
area 123 keys as ``123_2019`` and a scan for area 12 looks for ``12_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(area: Column | str) -> Column:
    """Area code as decimal text, left-padded with zeros to at least two characters."""
    s = _col(area).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(2)), "0")


def plain_code(area: Column | str) -> Column:
    """Area code as plain decimal text, unpadded (area 0 gives '0')."""
    return _col(area).cast("string")


def compose_key(area: Column | str, year: Column | str) -> Column:
    """``AA_YYYY`` from an area code and a year; NULL when either part is NULL."""
    digits = _col(year).cast("string")
    return F.concat(pad_code(area), F.lit(KEY_SEPARATOR), F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), "0"))


def key_code(key: Column | str) -> Column:
    """The area part of a key: the text before the first underscore."""
    return F.substring_index(_col(key), KEY_SEPARATOR, 1)


def key_year(key: Column | str) -> Column:
    """The year part of a key as an int: the text after the last underscore, NULL if unreadable."""
    return F.substring_index(_col(key), KEY_SEPARATOR, -1).try_cast("int")


def strip_prefix(text: Column | str, prefix: str) -> Column:
    """Drop as many leading characters as ``prefix`` has, without checking them."""
    return F.substring(_col(text), len(prefix) + 1, 1 << 30)
