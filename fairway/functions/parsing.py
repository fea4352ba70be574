"""Lenient and strict parsing of feed values.

Feeds deliver numbers as text ("71.0", " -1.25 ", "WD", "nan", "") and doubles
that may be NaN.  Staging keeps keys strict and turns every unreadable measure
into NULL, so downstream aggregates simply skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  Anything else is not a number here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


# Characters removed around text values: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(col: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) around a string."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def finite(col: Column) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    return F.when(~F.isnan(col) & (F.abs(col) < F.lit(_INF)), col)


def nan_to_null(col: Column) -> Column:
    """Turn a NaN double into NULL, leaving other values unchanged."""
    return F.when(~F.isnan(col), col)


def lenient_double(col: Column) -> Column:
    """Text to double: the trimmed text if it reads as a finite decimal, else NULL."""
    text = strip_space(col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return finite(value)


def whole_number(col: Column) -> Column:
    """Text to int when it reads as a number without fractional part ('123.0' -> 123)."""
    value = lenient_double(col)
    return F.when(
        (value == F.floor(value)) & value.between(-2147483648.0, 2147483647.0),
        value.cast("int"),
    )


def flag_is_one(col: Column) -> Column:
    """0/1 flag to boolean; NULL stays NULL."""
    return col == F.lit(1)
