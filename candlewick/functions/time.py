"""Column functions over feed paths, feed time text and calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed file path ends in DATASET/yyyy_MM_dd/SHARD/NAME.json; the dated folder is the
# batch date of every record in the file.
BATCH_FOLDER_PATTERN = r"([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$"
BATCH_FOLDER_FORMAT = "yyyy_MM_dd"

# Publication time of a news article, e.g. 20250620T131500, always UTC.
PUBLISHED_PATTERN = r"^[0-9]{8}T[0-9]{6}$"
PUBLISHED_FORMAT = "yyyyMMdd'T'HHmmss"

# News request windows: the time-of-day suffixes of time_from and time_to.
WINDOW_BOUNDS = {
    "full": ("T0000", "T2359"),
    "am": ("T0000", "T1200"),
    "pm": ("T1201", "T2359"),
}

PERIODS = ("day", "week", "month")


def batch_date_of(path: Column) -> Column:
    """The batch date named by the yyyy_MM_dd folder of a landed file path."""
    folder = F.regexp_extract(path, BATCH_FOLDER_PATTERN, 1)
    return F.when(folder != "", F.try_to_timestamp(folder, F.lit(BATCH_FOLDER_FORMAT))).cast("date")


def crawl_of(path: Column) -> Column:
    """The folder of a landed file: everything before the last slash. One folder is one crawl."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def time_id_of(d: Column) -> Column:
    """The warehouse date key, yyyymmdd as a number; stable whatever the load order."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def parse_published(c: Column) -> Column:
    """Reads yyyyMMdd'T'HHmmss as a UTC timestamp; text that does not match exactly is null.
    The session time zone must be UTC."""
    return F.when(c.rlike(PUBLISHED_PATTERN), F.try_to_timestamp(c, F.lit(PUBLISHED_FORMAT)))


def request_window(time_from: Column, time_to: Column) -> Column:
    """Tags a news request as full, am or pm from the times of day of its window."""
    out = F.lit(None).cast("string")
    for name, (start, end) in reversed(list(WINDOW_BOUNDS.items())):
        out = F.when(time_from.endswith(start) & time_to.endswith(end), F.lit(name)).otherwise(out)
    return out


def calendar_columns(d: Column) -> list[Column]:
    """English weekday and month names, the quarter as text and the year of a date."""
    return [
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month"),
        F.quarter(d).cast("string").alias("quarter"),
        F.year(d).alias("year"),
    ]


def period_start(d: Column, period: str) -> Column:
    """The first day of the period holding a date: the date, its Monday or its month's first day."""
    if period == "day":
        return d.cast("date")
    if period == "week":
        return F.date_trunc("week", d).cast("date")
    if period == "month":
        return F.trunc(d, "month")
    raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
