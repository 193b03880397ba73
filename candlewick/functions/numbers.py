"""Column functions that read numbers out of feed text and round feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the feeds write scores: optional sign, digits with an optional
# fraction, optional exponent. NaN, infinities and hex forms are not numbers here.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A whole number written in decimal digits, such as a SIC code.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def read_double(c: Column) -> Column:
    """Reads decimal text as a double; anything that is not a decimal number is null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def read_int(c: Column) -> Column:
    """Reads integer text as an int; other text, and values out of range, are null."""
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def round_half_even_long(c: Column) -> Column:
    """Rounds a double half to even into a 64-bit integer: 2.5 gives 2, 3.5 gives 4."""
    return F.bround(c, 0).try_cast("long")


def round_half_up_long(c: Column) -> Column:
    """Rounds a double half up (away from zero) into a 64-bit integer."""
    return F.round(c, 0).try_cast("long")


def ratio_minus_one(num: Column, den: Column) -> Column:
    """num / den - 1, null when den is 0 or either side is null."""
    return F.when(den != 0, num / den - F.lit(1.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)
