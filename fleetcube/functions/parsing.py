"""Column functions that turn raw log text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or NaN, with
# blanks around it. Text such as "fast", "12.5d" or "0x1p3" is not a number.
NUMBER_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan))\s*$"


def strip_non_ascii(line: Column) -> Column:
    """Delete every character outside 7-bit ASCII and keep the rest of the line."""
    return F.regexp_replace(line, r"[^\x00-\x7F]", "")


def split_fields(line: Column) -> Column:
    """Split on every comma; quotes mean nothing and empty trailing fields stay."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null past the end."""
    return F.get(fields, index)


def parse_number(text: Column) -> Column:
    """Parse a decimal number (NaN and exponents included); other text is null."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def parse_report_time(text: Column, time_format: str) -> Column:
    """Parse a report time in the given layout; anything else, trailing text included, is null."""
    return F.try_to_timestamp(text, F.lit(time_format))


def is_blank(text: Column) -> Column:
    """True for an empty line or one holding only blanks."""
    return text.rlike(r"^\s*$")
