"""Column expressions that read exported text into typed values.

Every export lands as text, exactly as the portal wrote it. These helpers turn
that text into typed columns with one set of rules, shared by the ingest jobs,
the rollups and the quality report, so that a value is read the same way
everywhere. All of them are plain Catalyst expressions: they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A date, optionally followed by 'T' or a blank and a time of day without zone.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

# Flag spellings, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Whole-number target types and the SQL type each is cast to.
WHOLE_TYPES = {"tinyint": "tinyint", "smallint": "smallint", "int": "int", "bigint": "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(text: Column | str) -> Column:
    """True when the text is NULL or empty after trimming blanks."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == "")


def read_whole(text: Column | str, to: str = "tinyint") -> Column:
    """Read decimal text as a whole number of type ``to``.

    The text is trimmed and must be a decimal number; its fraction is dropped
    toward zero ('12.7' gives 12, '-0.5' gives 0). Empty text, anything that is
    not a number, and values outside the range of ``to`` give NULL.
    """
    t = F.trim(_col(text))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast(WHOLE_TYPES[to]))


def read_area(text: Column | str) -> Column:
    """Read an area code: a whole number in the tinyint range, else NULL."""
    return read_whole(text, "tinyint")


def read_double(text: Column | str) -> Column:
    """Read trimmed decimal text as a double; anything else is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def read_timestamp(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd[(T| )HH:mm[:ss[.fraction]]]`` text as a zone-less timestamp.

    Other layouts, such as ``MM/dd/yyyy hh:mm:ss AM``, and impossible dates are
    NULL. The result is ``timestamp_ntz`` so that the session time zone can
    never move a row into another year.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def read_flag(text: Column | str) -> Column:
    """Read a yes/no flag: true/t/yes/y/1 or false/f/no/n/0 in any case, else NULL."""
    t = F.lower(F.trim(_col(text)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def year_of(ts: Column | str) -> Column:
    """Calendar year of a timestamp, as an int."""
    return F.year(_col(ts))


def read_typed(text: Column | str, kind: str) -> Column:
    """Read text as ``kind``: string, timestamp, boolean, double or a whole type."""
    if kind == "string":
        return _col(text)
    if kind == "timestamp":
        return read_timestamp(text)
    if kind == "boolean":
        return read_flag(text)
    if kind == "double":
        return read_double(text)
    return read_whole(text, kind)
