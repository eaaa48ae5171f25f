"""Lenient parsing of raw text into typed columns.

Raw files carry numbers, dates and flags as text exactly as the sender wrote
them. These expressions never fail: a value that does not read cleanly
becomes NULL and the row stays, so cleaning can decide what to do with it.
All of them are plain Catalyst expressions and stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional
# exponent, with surrounding white space allowed.
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Exact ISO calendar date text.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"

# Accepted spellings of a boolean flag, compared case-insensitively after
# trimming white space.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A character that decimal-number text can't hold.
NOT_IN_NUMBERS = r"[^0-9.eE+ \t\n\r\f\x0b-]"


def _is_decimal(c: Column) -> Column:
    """Whether text that casts to a double is a decimal number.

    Spark's string-to-double cast also accepts NaN, Infinity, hexadecimal
    and Java type suffixes such as ``1d``; all of those contain a letter
    other than ``e``. The cast itself rejects every malformed arrangement of
    digits, point, sign, exponent letter and white space, so a search for any
    other character gives exactly the decimal-number pattern ``DECIMAL_TEXT``.
    It stands beside the cast and not around it, so that it runs once per value.
    """
    return ~c.rlike(NOT_IN_NUMBERS)


def parse_double(c: Column | str) -> Column:
    """Finite decimal-number text as double; junk, NaN and overflow are NULL."""
    c = _col(c)
    d = c.try_cast("double")
    return F.when((F.abs(d) < F.lit(float("inf"))) & _is_decimal(c), d).cast("double")


def parse_int(c: Column | str) -> Column:
    """Decimal-number text truncated toward zero to int.

    ``'3.7'`` gives 3 and ``'1.200'`` gives 1; junk, empty text and values
    outside the 32-bit range are NULL.
    """
    c = _col(c)
    d = c.try_cast("double")
    in_range = (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))
    return F.when(in_range & _is_decimal(c), d.cast("int")).cast("int")


def parse_bool(c: Column | str) -> Column:
    """Flag text as boolean: true/t/yes/y/1 and false/f/no/n/0, else NULL."""
    word = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .cast("boolean")
    )


def parse_iso_date(c: Column | str) -> Column:
    """Exact ``yyyy-MM-dd`` text of a real calendar date, else NULL."""
    c = _col(c)
    # The pattern leaves the cast no other spelling to accept; a date format would cost three times as much.
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))
