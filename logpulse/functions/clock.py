"""Time window and calendar date expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
# A day lasts 25 hours when daylight saving time ends.
MAX_DAY_SECONDS = DAY + HOUR
DAYS_PER_WEEK = 7
MICROS_PER_SECOND = 1_000_000

# Time zone that defines the service's day boundaries.
SERVICE_ZONE = "+08:00"


def window_start(ts: Column | str, seconds: int, zone: str | None = None) -> Column:
    """Return the start of the tumbling window containing `ts`. Windows are aligned to `zone` (UTC by default)."""
    epoch = unix_seconds(ts)
    return timestamp_seconds(
        epoch - pmod(_to_local_seconds(ts, zone) if zone else epoch, lit(seconds))
    )


def truncate_to_minute(ts: Column | str) -> Column:
    return window_start(ts, MINUTE)


def truncate_to_hour(ts: Column | str, zone: str | None = None) -> Column:
    return window_start(ts, HOUR, zone)


def to_local_date(ts: Column | str, zone: str = SERVICE_ZONE) -> Column:
    """Return the calendar date of `ts` in `zone`."""
    return date_from_unix_date(floor(_to_local_seconds(ts, zone) / DAY).cast("int"))


def truncate_to_week(day: Column | str) -> Column:
    """Return the Monday that starts the week containing `day`."""
    return date_sub(day, weekday(day))


def day_start(day: Column | str, zone: str = SERVICE_ZONE) -> Column:
    """Return the timestamp at which `day` starts in `zone`."""
    return to_utc_timestamp(timestamp_seconds(unix_date(day).cast("long") * DAY), zone)


def day_window_starts(
    day: Column | str, seconds: int, zone: str = SERVICE_ZONE
) -> Column:
    """Return an array of the start timestamps of all windows in `day`."""
    start = unix_seconds(day_start(day, zone))
    end = unix_seconds(day_start(date_add(day, 1), zone))
    return transform(sequence(start, end - 1, lit(seconds)), timestamp_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def _to_local_seconds(ts: Column | str, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(ts, zone))
