"""Time columns that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the range a Spark timestamp can hold.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone is."""
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL outside years 1 to 9999 instead of an error."""
    in_range = ms.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(in_range, F.timestamp_millis(ms))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 text in UTC with microseconds and the offset +00:00."""
    as_utc_wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(as_utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
