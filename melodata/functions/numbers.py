"""Typed readings of catalogue values that land as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000

# A decimal number with optional sign, fraction and exponent: '215000', '215000.0', '1e5', '-.5'.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Accepted spellings of a boolean, compared after trimming and lower-casing.
TRUE_SPELLINGS = ("true", "1")
FALSE_SPELLINGS = ("false", "0")


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def decimal_value(text: Column) -> Column:
    """Text read as a finite double; anything that is not a decimal number gives NULL.

    NaN, infinities and overflowing exponents are not numbers here.
    """
    t = strip_blanks(text)
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def integer_value(text: Column, type_name: str = "int") -> Column:
    """Text read as a whole number of the given type, NULL when not an integer or out of range."""
    t = strip_blanks(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def boolean_value(text: Column) -> Column:
    """'true'/'1' and 'false'/'0' in any case, blanks trimmed; anything else is NULL."""
    t = F.lower(strip_blanks(text))
    return F.when(t.isin(*TRUE_SPELLINGS), F.lit(True)).when(
        t.isin(*FALSE_SPELLINGS), F.lit(False)
    )


def duration_ms_value(text: Column) -> Column:
    """A track length in milliseconds from its text, NULL when not a number."""
    return decimal_value(text)


def ms_to_minutes(ms: Column) -> Column:
    """Milliseconds to minutes, without rounding."""
    return ms / F.lit(MS_PER_MINUTE)


def duration_minutes(text: Column) -> Column:
    """Track minutes from the duration_ms text, NULL when not a number."""
    return ms_to_minutes(duration_ms_value(text))
