"""Conversions between epoch seconds and UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, date_from_unix_date, expr, floor, lit

from vidlake.functions.numbers import floor_div

HOUR = 3_600
DAY = 86_400

# Start of each year, in epoch seconds.
YEAR_1 = -62_135_596_800
YEAR_2100 = 4_102_444_800
YEAR_10000 = 253_402_300_800

# 2100-12-25 05:30:00, the sentinel end timestamp for current user versions.
OPEN_END_EPOCH = 4_133_395_800


def to_utc(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``. Raises on overflow, so validate the range first."""
    return _origin() + epoch.cast("interval second")


def open_end() -> Column:
    """Return the sentinel end timestamp for current versions."""
    return to_utc(lit(OPEN_END_EPOCH))


def epoch_floor(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch seconds, rounding down."""
    return floor(_exact_epoch(timestamp)).cast("bigint")


def epoch_ceil(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch seconds, rounding up."""
    return ceil(_exact_epoch(timestamp)).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return (_exact_epoch(timestamp) * 1_000_000).cast("bigint")


def epoch_day(epoch: Column) -> Column:
    """Convert epoch seconds to days since 1970-01-01 UTC."""
    return floor_div(epoch, DAY)


def day_to_date(day: Column) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return date_from_unix_date(day.cast("int"))


def is_plausible(epoch: Column) -> Column:
    """Check whether epoch seconds fall within 1970-2099, which rules out millisecond timestamps."""
    return epoch.between(0, YEAR_2100 - 1)


def _origin() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _exact_epoch(timestamp: Column) -> Column:
    return (timestamp - _origin()).cast("decimal(18,6)")
