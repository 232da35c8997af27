"""String predicates and helpers with the exact semantics the log jobs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters the JVM treats as whitespace (Character.isWhitespace), as a regex class that
# both Java regexes and RE2 accept. It includes U+3000, the ideographic (full-width) space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]"
)
BLANK_PATTERN = f"^{WHITESPACE_CLASS}*\\z"  # "$" would also match before a last line break, such as U+0085


def is_blank(c: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def not_blank(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(BLANK_PATTERN)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as the JVM counts it (a supplementary character counts 2)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def split_keep_all(c: Column, pattern: str) -> Column:
    """Split at every match of ``pattern``, keeping all empty fields, trailing ones included."""
    return F.split(c, pattern, -1)


def split_drop_trailing(c: Column, pattern: str) -> Column:
    """Split like the JVM's one-argument ``String.split``: trailing empty fields are dropped.

    A text that is nothing but separators gives one empty field when empty and no field
    otherwise, which is also what the JVM gives.
    """
    stripped = F.regexp_replace(c, f"(?:{pattern})+$", "")
    parts = F.split(stripped, pattern, -1)
    return F.when(c == "", F.array(F.lit(""))).when(stripped == "", F.array().cast("array<string>")).otherwise(parts)
