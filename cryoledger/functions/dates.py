"""Timestamp parsing and calendar arithmetic on naive (zone-free) timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a collection date in the draw exports, with the pattern that parses each.
COLLECTION_DATE_FORMS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
)


def parse_collection_date(text: Column) -> Column:
    """Parse collection-date text to ``timestamp_ntz``; text of any other form fails the job.

    Each form is recognised by a pattern first, so the parse never guesses and the session
    time zone plays no part.
    """
    out = F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
    for pattern, fmt in COLLECTION_DATE_FORMS:
        out = out.when(text.rlike(pattern), F.to_timestamp_ntz(text, F.lit(fmt)))
    return out.otherwise(
        F.raise_error(F.concat(F.lit("unparseable collection date: "), text))
    )


def as_of_timestamp(as_of: str | dt.datetime | dt.date) -> Column:
    """A reference time as a ``timestamp_ntz`` literal (no zone conversion)."""
    if isinstance(as_of, dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        text = as_of.strftime("%Y-%m-%d")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def lookback_start(as_of: Column, days: int) -> Column:
    """Midnight of the date ``days`` before the date of ``as_of`` (inclusive lower bound)."""
    return F.date_sub(F.to_date(as_of), days).cast("timestamp_ntz")


def month_end(ts: Column) -> Column:
    """Last day of the timestamp's calendar month, as a date."""
    return F.last_day(ts)
