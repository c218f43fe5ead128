"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


# Date, time from the hour on, optional fraction and a zone, in the basic or the extended form.
_ISO_WITH_ZONE = (
    r"^(\d{4})-?(\d{2})-?(\d{2})[Tt ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?([Zz]|[+-]\d{2}(?::?\d{2})?)$"
)


def iso_instant(text: Column) -> Column:
    """The instant of an ISO-8601 date-time with a zone; NULL for any other text."""
    year, month, day, hour, minute, second, fraction, zone = (
        F.regexp_extract(text, _ISO_WITH_ZONE, group) for group in range(1, 9)
    )
    date = F.concat_ws("-", year, month, day)
    time = F.concat_ws(":", hour, F.lpad(minute, 2, "0"), F.lpad(second, 2, "0"))
    full = F.concat(date, F.lit("T"), time, F.lit("."), F.rpad(fraction, 6, "0"), F.upper(zone))
    return F.when(text.rlike(_ISO_WITH_ZONE), full.try_cast("timestamp"))
