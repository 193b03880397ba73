"""Column-level functions: text cleaning, number reading, feed time and calendar parts."""

from candlewick.functions.numbers import (
    ratio_minus_one,
    read_double,
    read_int,
    round_half_even_long,
    round_half_up_long,
    safe_ratio,
)
from candlewick.functions.text import blank_to_null, country_from_location, is_blank, split_exchanges
from candlewick.functions.time import (
    batch_date_of,
    calendar_columns,
    crawl_of,
    parse_published,
    period_start,
    request_window,
    time_id_of,
)

__all__ = [
    "batch_date_of",
    "blank_to_null",
    "calendar_columns",
    "country_from_location",
    "crawl_of",
    "is_blank",
    "parse_published",
    "period_start",
    "ratio_minus_one",
    "read_double",
    "read_int",
    "request_window",
    "round_half_even_long",
    "round_half_up_long",
    "safe_ratio",
    "split_exchanges",
    "time_id_of",
]
