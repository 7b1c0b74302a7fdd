"""UTC calendar arithmetic on instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_minute(ts: Column) -> Column:
    """The instant truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MINUTE_US)) * F.lit(_MINUTE_US))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)), F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)
