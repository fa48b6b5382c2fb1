"""Placement time: strip the zone suffix, parse to an instant, truncate in UTC.

Every function here returns the same instant whatever the session time zone
is: parsing reads the text with an explicit UTC offset, and truncation works on
microseconds since the epoch rather than on local calendar fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal zone marker that raw time text carries.
UTC_SUFFIX = " UTC"

# Readable time text after the suffix is removed: a date, optionally followed by
# a space or 'T', the time of day, and 1 to 9 fraction digits.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_utc_suffix(text: Column | str) -> Column:
    """Remove every literal ' UTC' (case-sensitive, anywhere); null stays null."""
    return F.replace(_col(text), F.lit(UTC_SUFFIX), F.lit(""))


def parse_timestamp(text: Column | str) -> Column:
    """Raw time text to a UTC timestamp, null when the text is not a real time.

    The suffix ' UTC' is removed first.  Accepted: ``YYYY-MM-DD``,
    ``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SS``, each with an optional
    fraction of 1 to 9 digits, of which digits past the sixth are cut.  An
    impossible date or time, an offset, a zone name or any other text gives
    null.  One pattern check guards Spark's string-to-timestamp cast, which
    reads the text with an explicit ``Z`` (UTC) and rejects impossible dates
    and times (null under ``try_cast``).
    """
    s = strip_utc_suffix(text)
    with_time = F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00"))).otherwise(s)
    parsed = F.concat(with_time, F.lit("Z")).try_cast("timestamp")
    return F.when(s.rlike(TIME_TEXT_PATTERN), parsed)


def utc_floor(ts: Column | str, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole multiple of ``unit_micros`` since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour a timestamp falls in."""
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column | str) -> Column:
    """The UTC minute a timestamp falls in."""
    return utc_floor(ts, MICROS_PER_MINUTE)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def utc_literal(text: str) -> Column:
    """A timestamp literal read as UTC, independent of the session zone."""
    return parse_timestamp(F.lit(text))
