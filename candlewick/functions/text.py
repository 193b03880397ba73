"""Column functions over feed text: blank detection, list splitting, location parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text made only of these characters counts as blank: the Unicode White_Space class
# (tab, no-break space and the other Unicode spaces included) plus the information
# separators U+001C to U+001F, which Python's str.isspace also treats as space.
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"

# Separator of the exchange names in a market's primary_exchanges text.
EXCHANGE_SEPARATOR = ", "

# Separator between state and country in a company location.
LOCATION_SEPARATOR = "; "


def is_blank(c: Column) -> Column:
    """True for empty or whitespace-only text, null for null."""
    return c.rlike(BLANK_PATTERN)


def blank_to_null(c: Column) -> Column:
    """Blank text becomes null; any other text is kept exactly, untrimmed."""
    return F.when(~is_blank(c), c)


def split_exchanges(c: Column) -> Column:
    """Splits an exchange list on comma-space. Pieces stay untrimmed and a trailing
    empty piece is kept; null stays null."""
    return F.split(c, EXCHANGE_SEPARATOR, -1)


def country_from_location(c: Column) -> Column:
    """The text after the last semicolon-space, or the whole text when there is none."""
    return F.element_at(F.split(c, LOCATION_SEPARATOR, -1), -1)
