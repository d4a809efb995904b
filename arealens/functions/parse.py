"""Parsers that turn delivered text into typed values.

All parsers are plain Catalyst expressions (regex guards plus ``try_`` casts), so they stay inside
whole-stage code generation and never raise on bad input: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# An ISO calendar date written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The first run of five consecutive ASCII digits.
AREA_KEY_PATTERN = r"([0-9]{5})"
# The ordered income segment levels, lowest first.
INCOME_SEGMENT_LEVELS = ["Low", "Medium", "High"]


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(c: Column) -> Column:
    """Read text as a double: trimmed, optional sign, fraction and exponent; anything else is NULL.

    Thousands separators (``61,250``), trailing letters (``12.5d``), ``NaN`` and empty text give NULL.
    """
    t = strip_outer_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_iso_date(c: Column) -> Column:
    """Read text written exactly as a valid ``YYYY-MM-DD`` date as midnight (timestamp without zone)."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")).cast("timestamp_ntz")


def area_key(c: Column) -> Column:
    """First run of five consecutive digits in the text, else NULL. No zero padding happens."""
    return F.nullif(F.regexp_extract(c, AREA_KEY_PATTERN, 1), F.lit(""))


def ordered_level(c: Column, levels: list[str] = INCOME_SEGMENT_LEVELS) -> Column:
    """Keep the text when it is exactly one of ``levels`` (case and spaces matter), else NULL."""
    return F.when(c.isin(levels), c)


def level_rank(c: Column, levels: list[str] = INCOME_SEGMENT_LEVELS) -> Column:
    """1-based position of the text among ``levels``, else NULL."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), c)
    return F.when(pos > 0, pos.cast("int"))

