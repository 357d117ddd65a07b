"""Timestamp parsing and differences.

The session time zone is UTC (see ``usagelens.session``), so a zoneless text
timestamp is read as UTC and ``date_trunc`` truncates in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss', optional trailing 'Z'.
EVENT_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$"

# ISO text with an optional fraction of up to six digits and a mandatory 'Z'.
ISO_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Parse event-time text in the accepted forms; anything else is NULL.

    A real calendar date and time is required: month 13, day 30 of February
    or hour 24 give NULL rather than an error.
    """
    plain = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(
        text.rlike(EVENT_TIME_TEXT),
        F.try_to_timestamp(plain, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def parse_iso_utc(text: Column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss[.ffffff]Z' as UTC; anything else is NULL."""
    plain = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(
        text.rlike(ISO_UTC_TEXT),
        F.try_to_timestamp(plain, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down (for end >= start)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(ts)
