"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``unix_timestamp``, ``date_trunc`` and ``date_format`` interpret naive timestamps in the
session time zone, which shifts values that fall in a daylight-saving gap. These helpers use only
interval arithmetic, so their results are independent of the time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# After a power loss, sensor clocks reset to a date well before this cutoff.
FIRST_PLAUSIBLE_DAY = date(2010, 1, 1)

_EPOCH = date(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. Dates are interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_to_whole_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to a whole number of units, truncating toward zero."""
    return call_function("div", interval, lit(unit))


def interval_to_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to a fractional number of units."""
    return interval_to_whole_units(interval, MICROSECOND) / (unit // MICROSECOND)


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return interval_to_whole_units(
        _to_column(timestamp) - timestamp_ntz_literal(_EPOCH), MICROSECOND
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return interval_to_whole_units(
        _to_column(timestamp) - timestamp_ntz_literal(date.min), width
    )


def time_bucket_start(bucket: Column | str, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return timestamp_ntz_literal(date.min) + lit(width) * _to_column(bucket)


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def is_plausible_timestamp(timestamp: Column | str) -> Column:
    """Check whether a timestamp is recent enough to rule out a sensor clock reset."""
    return _to_column(timestamp) >= timestamp_ntz_literal(FIRST_PLAUSIBLE_DAY)
