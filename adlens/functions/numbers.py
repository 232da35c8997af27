"""Lenient number parsing for raw log fields: text that is not a valid number becomes 0.

The accepted forms are those of the JVM parsers the log format was written for: an int
must fully match ``[+-]?[0-9]+`` and fit in 32 bits; a double is a decimal numeral with
an optional sign, fraction, exponent and one trailing f/F/d/D, or NaN / Infinity with an
optional sign, and characters up to U+0020 around it are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = "^[+-]?[0-9]+\\z"
# Characters up to U+0020 that may surround a double.
_EDGE = "[\\x00-\\x20]*"
DOUBLE_PATTERN = ("^" + _EDGE + "[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))"
                  + _EDGE + "\\z")

# Each check is one regular expression plus one cast, so the 85 typed columns of a line stay
# small enough for whole-stage code generation. The pattern admits exactly the accepted forms;
# the cast then yields the value (null for an int beyond 32 bits).


def int_is_valid(text: Column) -> Column:
    return F.coalesce(text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def parse_int(text: Column) -> Column:
    """The int value of ``text``, or 0 when it is not a valid 32-bit int."""
    return F.coalesce(F.when(text.rlike(INT_PATTERN), text.try_cast("int")), F.lit(0))


def double_is_valid(text: Column) -> Column:
    return F.coalesce(text.rlike(DOUBLE_PATTERN), F.lit(False))


def parse_double(text: Column) -> Column:
    """The double value of ``text``, or 0.0 when it is not a valid double."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double")).otherwise(F.lit(0.0))
