"""Event-time rule and UTC calendar arithmetic.

An event time is accepted only in the ISO shape ``YYYY-MM-DD``, optionally
followed by ``T`` or a space and ``HH:MM[:SS[.ffffff]]``, optionally followed by
``Z`` or ``+HH:MM``/``-HH:MM``; text without an offset is UTC. Anything else,
and any text that names no real instant (such as February 30), is null. Date,
hour and week are computed from epoch microseconds, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, optional time, optional offset; whole string.
ISO_EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

# The usual shape: full seconds, optional fraction, no offset.
COMMON_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# 1970-01-05, day 4 of the epoch, was a Monday.
EPOCH_MONDAY = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """Instant named by an ISO event-time text, or null when it is not one."""
    t = _col(text)
    pattern = F.lit(ISO_EVENT_TIME)
    date_part = F.regexp_extract(t, ISO_EVENT_TIME, 1)
    hour_minute = F.regexp_extract(t, ISO_EVENT_TIME, 2)
    seconds = F.regexp_extract(t, ISO_EVENT_TIME, 3)
    offset = F.regexp_extract(t, ISO_EVENT_TIME, 4)
    canonical = F.concat(
        date_part,
        F.lit("T"),
        F.when(hour_minute == "", F.lit("00:00")).otherwise(hour_minute),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.when(offset == "", F.lit("+00:00")).otherwise(offset),
    )
    # Most producers send full seconds and no offset; that shape skips the rewrite.
    common = F.regexp_like(t, F.lit(COMMON_EVENT_TIME))
    return F.when(common, F.concat(t, F.lit("+00:00")).try_cast("timestamp")).when(
        F.regexp_like(t, pattern), canonical.try_cast("timestamp")
    )


def _unix_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant as ``YYYY-MM-DD`` text (null with it)."""
    return F.date_from_unix_date(_unix_day(_col(ts))).cast("string")


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def week_monday(ts: Column | str) -> Column:
    """Monday (UTC) of the Monday-to-Sunday week holding an instant, as a date."""
    day = _unix_day(_col(ts))
    return F.date_from_unix_date(day - F.pmod(day - F.lit(EPOCH_MONDAY), F.lit(7)))
