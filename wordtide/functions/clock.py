"""Window, local time and time attribute functions, all independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The trend tables use 30-second windows, timestamped in Seoul local time.
TREND_WINDOW = timedelta(seconds=30)
TREND_ZONE = "Asia/Seoul"

# Format of a post's creation time, e.g. "Fri May 31 14:57:54 +0000 2024".
CREATED_AT_PATTERN = (
    r"\A[A-Za-z]{3} ([A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
)
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_to_interval(micros: Column, size: timedelta) -> Column:
    if size <= timedelta(0):
        raise ValueError(f"A window must be longer than zero, not {size}")
    return micros - F.pmod(micros, F.lit(to_micros(size)))


def window_start(timestamp: Column, size: timedelta) -> Column:
    """Return the start of the half-open, epoch-aligned window containing the timestamp."""
    return F.timestamp_micros(_floor_to_interval(F.unix_micros(timestamp), size))


def shift(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _ntz_to_micros(local_time: Column) -> Column:
    # Avoid timestamp_diff and date_trunc, which depend on the session time zone and its DST gaps.
    seconds = (local_time - _ntz_epoch()).cast("decimal(19,6)")
    return (seconds * to_micros(SECOND)).cast("bigint")


def _micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _ntz_epoch())


def to_local_time(timestamp: Column, zone: str = TREND_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(zone), _micros_to_ntz(F.unix_micros(timestamp))
    )


def period_start(local_time: Column, size: timedelta) -> Column:
    """Truncate a local time to the start of its period, e.g. ten minutes, an hour or a day."""
    return _micros_to_ntz(_floor_to_interval(_ntz_to_micros(local_time), size))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since 1970-01-01 UTC."""
    return (_floor_to_interval(F.unix_micros(timestamp), HOUR) / to_micros(HOUR)).cast(
        "int"
    )


def local_epoch_hour(local_time: Column) -> Column:
    """Return the number of whole hours since 1970-01-01 in local time."""
    return (
        _floor_to_interval(_ntz_to_micros(local_time), HOUR) / to_micros(HOUR)
    ).cast("int")


def parse_created_at(text: Column) -> Column:
    """Parse a post's creation time, ignoring the weekday and applying the UTC offset.

    Returns null for invalid input.
    """
    without_weekday = F.regexp_extract(text, CREATED_AT_PATTERN, 1)
    return F.try_to_timestamp(without_weekday, F.lit(CREATED_AT_FORMAT))


def to_time_attribute(timestamp: Column) -> Column:
    """Format a timestamp as a message attribute: a string of epoch milliseconds, rounded down."""
    return F.unix_millis(timestamp).cast("string")


def from_time_attribute(text: Column, *, before_epoch: bool = False) -> Column:
    """Parse a time attribute of 1 to 13 digits into a timestamp; return null for anything else.

    Unknown publishers use "-1" for a missing time, so negative values require ``before_epoch``.
    """
    is_valid = text.rlike(r"\A-?[0-9]{1,15}\z" if before_epoch else r"\A[0-9]{1,13}\z")
    return F.timestamp_millis(F.when(is_valid, text).cast("bigint"))


def synthetic_time_before(
    anchor: Column, key: Column, max_offset: timedelta = 2 * HOUR
) -> Column:
    """Generate a timestamp up to ``max_offset`` before ``anchor``, for lines with no event time.

    The offset is a hash of the key rather than a random number, so a retried task assigns each
    line to the same window.
    """
    digest = F.conv(F.substring(F.md5(key.cast("string")), 1, 15), 16, 10).cast(
        "bigint"
    )
    return F.timestamp_millis(
        F.unix_millis(anchor) - digest % (to_micros(max_offset) // 1000)
    )
